"""Line tables from folders of plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize, run_dir


def load_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(folder, source_file, line_in_file, value)``, one row per line of every file.

    A line ends at a line feed, a carriage return or both; everything else
    stays as it is.  ``line_in_file`` counts from 0 without gaps, however the
    files are split for reading: each split numbers its own lines, and the
    line counts of the splits before it in the file are added.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    lines = materialize(lines, run_dir(spark, "text-lines"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("id").alias("first")).select(
        "file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # the path comes as a URL, in which a plus sign stands for itself
    names = F.transform(F.split("file", "/"), lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    return lines.join(splits, ["file", "block"]).select(
        F.element_at(names, -2).alias("folder"), F.element_at(names, -1).alias("source_file"),
        (F.col("id") + F.col("shift")).alias("line_in_file"), "value")


def line_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Text files as a landing table with ``columns``, for jobs that read lines.

    ``line_no`` follows from file name and place in the file, so samples that
    hash it are the same in every run; ``received_at`` is the file's time.
    """
    lines = load_text_files(spark, path)
    files = lines.groupBy("folder", "source_file").agg(F.max("line_in_file").alias("last"))
    before = Window.orderBy("folder", "source_file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("folder", "source_file", F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0)).alias("n"))
    table = lines.join(files, ["folder", "source_file"]).withColumn("line_no", F.col("line_in_file") + F.col("n"))
    if "received_at" in columns:
        times = spark.read.format("binaryFile").load(path).select(
            F.element_at(F.split("path", "/"), -2).alias("folder"),
            F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("modificationTime").alias("received_at"))
        table = table.join(times, ["folder", "source_file"])
    return table.select(*columns)
