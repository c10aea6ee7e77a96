"""Streaming jobs over the landing tables, run until the available input is drained.

Each function streams one table (its landing folder, or its single file),
writes to a new run folder (or ``out_dir``) with its checkpoint beside the
output, waits for the ``availableNow`` trigger to finish and returns the
result read back from the sink.  Calling the underlying
:mod:`tessera.streaming` functions with the same output and checkpoint
folders resumes a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as tx
from tessera.plans import topics
from tessera.sources import ingest
from tessera.sources.storage import materialize, path_exists, run_dir, stream_source
from tessera.sources.tables import MATRIX_ROWS, NEW_HEADLINES, FLIGHT_LINES, RATING_LINES
from tessera.streaming import jobs
from tessera.streaming import ridge as ridge_stream


def _source(spark: SparkSession, root: str, name: str, schema, max_files: int | None):
    return jobs.read_stream(spark, stream_source(spark, root, name), schema, max_files)


def stream_ingest_ratings(spark: SparkSession, root: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream rating lines into the typed ratings table, exactly once."""
    out = out_dir or run_dir(spark, "stream_ingest_ratings")
    lines = _source(spark, root, "rating_lines", RATING_LINES, max_files_per_trigger)
    jobs.run(jobs.ingest_ratings(lines, f"{out}/ratings", f"{out}/_checkpoint"))
    return spark.read.schema(ingest.RATINGS).parquet(f"{out}/ratings")


def stream_ingest_flights(spark: SparkSession, root: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream flight lines into the flights table and the quarantine, exactly once."""
    out = out_dir or run_dir(spark, "stream_ingest_flights")
    lines = _source(spark, root, "flight_lines", FLIGHT_LINES, max_files_per_trigger)
    jobs.run(jobs.ingest_flights(lines, f"{out}/flights", f"{out}/_checkpoint"))
    good, _ = ingest.read_flight_outcomes(spark, f"{out}/flights")
    return good


def stream_flight_report_by_file(spark: SparkSession, root: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Total, valid and bad flight lines per landing file, kept current as files land."""
    out = out_dir or run_dir(spark, "stream_flight_report_by_file")
    lines = _source(spark, root, "flight_lines", FLIGHT_LINES, max_files_per_trigger)
    jobs.run(jobs.flight_report_by_file(lines, f"{out}/report", f"{out}/_checkpoint"))
    return jobs.read_flight_report_by_file(spark, f"{out}/report")


def stream_item_rating_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-item rating count and mean, maintained as rating lines stream in."""
    out = out_dir or run_dir(spark, "stream_item_rating_totals")
    lines = _source(spark, root, "rating_lines", RATING_LINES, max_files_per_trigger)
    jobs.run(jobs.item_rating_totals(lines, f"{out}/totals", f"{out}/_checkpoint"))
    return jobs.read_item_rating_totals(spark, f"{out}/totals")


def stream_daily_rating_counts(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings and distinct raters per UTC day of the rating time, late lines included."""
    out = out_dir or run_dir(spark, "stream_daily_rating_counts")
    lines = _source(spark, root, "rating_lines", RATING_LINES, max_files_per_trigger)
    jobs.run(jobs.daily_rating_counts(lines, f"{out}/counts", f"{out}/_checkpoint"))
    return jobs.read_daily_rating_counts(spark, f"{out}/counts")


def stream_ridge_fit(spark: SparkSession, root: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Least-squares coefficients kept current over a stream of matrix rows."""
    out = out_dir or run_dir(spark, "stream_ridge_fit")
    rows = _source(spark, root, "matrix_rows", MATRIX_ROWS, max_files_per_trigger)
    jobs.run(ridge_stream.ridge_fit(rows, f"{out}/coefficients", f"{out}/_checkpoint"))
    return ridge_stream.read_latest(spark, f"{out}/coefficients")


def _stored(spark: SparkSession, path: str, build) -> DataFrame:
    """The table that an earlier run wrote completely to ``path``, or else a new one."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return materialize(build(), path)


def stream_infer_topics_formula(spark: SparkSession, root: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Label unseen headlines as they arrive, with the stand-in model built once."""
    out = out_dir or run_dir(spark, "stream_infer_topics_formula")
    vectors = _stored(spark, f"{out}/model/vectors", lambda: topics.stand_in_vectors(spark, root))
    labels = _stored(spark, f"{out}/model/topics", lambda: topics.topic_labels_formula(spark, root))

    def label(batch: DataFrame) -> DataFrame:
        toks = tx.tokenize_lines(batch, "text", "query_id")
        return topics.infer_with(toks, vectors, tx.FORMULA_DIM, topics.STAND_IN_CENTERS, labels)

    queries = _source(spark, root, "new_headlines", NEW_HEADLINES, max_files_per_trigger)
    jobs.run(jobs.per_batch(queries, label, f"{out}/labels", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/labels").select("query_id", "cluster_id", "topic")


ITEM_RATING_TOTALS_SQL = """
WITH ratings AS (
  SELECT CAST(p[2] AS INTEGER) AS item_id, CAST(p[3] AS DOUBLE) AS rating
  FROM (SELECT string_split(value, '::') AS p FROM rating_lines))
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY item_id
"""

DAILY_RATING_COUNTS_SQL = """
WITH ratings AS (
  SELECT CAST(p[1] AS INTEGER) AS user_id, CAST(array_to_string(p[4:], '::') AS BIGINT) AS ts
  FROM (SELECT string_split(value, '::') AS p FROM rating_lines))
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, count(*) AS ratings,
       count(DISTINCT user_id) AS users
FROM ratings GROUP BY 1
"""
