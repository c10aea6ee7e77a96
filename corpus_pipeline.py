"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  ``run`` writes every stage's result to shared storage
and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import near_duplicates, packing, phrase_index, quality_rules, text, toxicity
from tessera.llm.tokens import tokenizer_path
from tessera.sources.storage import materialize, run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that fail the base rules or stand out from their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that score as toxic, by a model trained on the labelled ones."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat ten words in a row of a benchmark item."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in as few sequences as possible."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the corpus of a data folder."""
    docs = text.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_dir(spark, "pipeline"))
    return docs
