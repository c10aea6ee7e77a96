"""Incremental versions of the jobs, on Structured Streaming.

Every job reads landing files as a file stream with a declared schema and
keeps its progress (source offsets, state) in a checkpoint folder, so a
restart resumes after the last committed micro-batch: nothing is lost and
nothing is processed twice.

Sinks are exactly-once in one of two ways:

* the parquet file sink, whose commit log lists the files of each batch
  (readers that read the sink folder only see committed files);
* ``foreachBatch`` writing each batch to a folder named by its batch id with
  overwrite, so a batch replayed after a crash replaces its own output.

Aggregations keep their running state in the state store of the checkpoint.
Results are read back with the ``read_*`` helpers, which resolve the latest
value per key where the sink is a change log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources import ingest


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of parquet landing files with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- ingestion

def ingest_ratings(lines: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None
                   ) -> StreamingQuery:
    """Append typed ratings to ``out``; a malformed line stops the stream."""
    writer = (ingest.parse_ratings(lines).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append").option("path", out))
    return _start(writer, available_now, processing_time)


def ingest_flights(lines: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None
                   ) -> StreamingQuery:
    """Append valid flights and quarantined lines to ``out``, partitioned by status."""
    both = ingest.split_flights_for_write(ingest.flag_flights(lines))
    writer = (both.writeStream.format("parquet").partitionBy("status")
              .option("checkpointLocation", checkpoint).outputMode("append").option("path", out))
    return _start(writer, available_now, processing_time)


# ---------------------------------------------------------------- change logs

def _changelog_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def item_rating_totals(lines: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Running count and rating sum per item; changed items are logged per batch.

    The totals live in the state store (one row per item), so late lines
    simply update their item.  ``update`` mode emits only the items a batch
    touched.
    """
    totals = ingest.parse_ratings(lines).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(out)))
    return _start(writer, available_now, processing_time)


def read_item_rating_totals(spark: SparkSession, out: str) -> DataFrame:
    """Latest totals per item from the change log: ``(item_id, ratings, mean_rating)``."""
    log = spark.read.parquet(out)
    latest = log.groupBy("item_id").agg(
        F.max_by(F.struct("ratings", "rating_sum"), "batch_id").alias("t"))
    return latest.select("item_id", F.col("t.ratings").alias("ratings"),
                         (F.col("t.rating_sum") / F.col("t.ratings")).alias("mean_rating"))


def flight_report_by_file(lines: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None
                          ) -> StreamingQuery:
    """Running total and valid line counts per landing file, as flight lines arrive.

    One state row per file; a file whose lines keep arriving (or arrive late)
    is updated in place, so a broken delivery shows while it lands.
    """
    counts = ingest.flag_flights(lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(out)))
    return _start(writer, available_now, processing_time)


def read_flight_report_by_file(spark: SparkSession, out: str) -> DataFrame:
    """``(source_file, total_lines, valid_lines, bad_lines, bad_pct)``, latest per file."""
    log = spark.read.parquet(out)
    latest = log.groupBy("source_file").agg(
        F.max_by(F.struct("total_lines", "valid_lines"), "batch_id").alias("t"))
    total, valid = F.col("t.total_lines"), F.col("t.valid_lines")
    return latest.select(
        "source_file", total.alias("total_lines"), valid.alias("valid_lines"),
        (total - valid).alias("bad_lines"),
        (F.try_divide((total - valid).cast("double"), total.cast("double")) * 100)
        .alias("bad_pct"))


def daily_rating_counts(lines: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None
                        ) -> StreamingQuery:
    """Running line counts per (UTC day of ``ts``, user); changed keys are logged.

    Keeping the count per (day, user) in state gives both figures of a day
    without a distinct-count aggregate (which streaming does not support):
    ratings is the sum of the counts and users the number of keys.  No
    watermark drops late lines: a line weeks late still lands on its day.
    """
    # Whole days since the epoch, floored, so the UTC day does not depend on
    # the session time zone and negative times fall in 1969.
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int"))
    parsed = ingest.parse_ratings(lines).select(day.alias("day"), "user_id")
    counts = parsed.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("lines"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(out)))
    return _start(writer, available_now, processing_time)


def read_daily_rating_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(day, ratings, users)`` from the latest count of every (day, user)."""
    log = spark.read.parquet(out)
    latest = log.groupBy("day", "user_id").agg(F.max_by("lines", "batch_id").alias("lines"))
    return latest.groupBy("day").agg(F.sum("lines").alias("ratings"),
                                     F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------- per-batch jobs

def per_batch(stream: DataFrame, job: Callable[[DataFrame], DataFrame], out: str,
              checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Apply a batch job to every micro-batch; each batch's output is written once.

    Output lands in ``out/batch_id=<n>``, overwritten if the batch is replayed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        job(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now, processing_time)
