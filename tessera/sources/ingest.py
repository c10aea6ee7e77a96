"""Parsing of landing lines into typed tables.

Three line formats arrive:

* ratings, ``user::item::rating::ts``: every line must parse, else the job
  fails (a bad rating line means a broken export, not a bad record);
* the item catalogue, ``item::title::genres``: every line must parse and item
  ids must be unique, else the job fails;
* flights, 17 comma-separated fields: bad lines are normal (headers, cancelled
  flights, truncated lines), so they are set aside in a quarantine and the
  valid ones are typed.

Parsing is a projection over the scan: no shuffle, whole-stage code generation,
no Python.  Checks that must fail the job raise inside the same pass that
reads the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import (
    fail_unless,
    field,
    parse_decimal,
    parse_int,
    parse_long,
)

RATINGS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

CATALOG = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

FLIGHT_COLUMNS = [
    "line_no", "day_of_month", "day_of_week", "carrier", "tail_number", "flight_number",
    "origin_id", "origin", "dest_id", "dest", "sched_dep", "actual_dep", "dep_delay",
    "sched_arr", "actual_arr", "arr_delay", "sched_elapsed", "distance",
]

# Field positions (from 0) of the 17-field flight line.
_TEXT_FIELDS = {"carrier": 2, "tail_number": 3, "origin_id": 5, "origin": 6,
                "dest_id": 7, "dest": 8}
_DECIMAL_FIELDS = {"sched_dep": 9, "actual_dep": 10, "dep_delay": 11, "sched_arr": 12,
                   "actual_arr": 13, "arr_delay": 14, "sched_elapsed": 15}
_INT_FIELDS = {"flight_number": 4, "distance": 16}


# ---------------------------------------------------------------- ratings

def _rating_fields(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    # The split is computed once in its own projection; the optimizer keeps
    # it there because several fields read it.
    split = lines.select("line_no", "value", *keep, F.split(F.col("value"), "::", 4).alias("_parts"))
    parts = F.col("_parts")
    return split.select(
        "line_no",
        F.size(parts).alias("_n"),
        parse_int(field(parts, 0)).alias("user_id"),
        parse_int(field(parts, 1)).alias("item_id"),
        parse_decimal(field(parts, 2)).alias("rating"),
        parse_long(field(parts, 3)).alias("ts"),
        "value",
        *keep,
    )


def _rating_ok() -> Column:
    return ((F.col("_n") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("rating").isNotNull() & F.col("ts").isNotNull())


def parse_ratings(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ratings ``(line_no, user_id, item_id, rating, ts)``; any bad line fails the job.

    Columns of ``lines`` named in ``keep`` come along.

    ``value`` is split on ``::`` into at most four fields.  Ids are 32-bit
    integers written as sign and digits, the rating a finite decimal, ``ts``
    a 64-bit integer.  Repeated lines and repeated (user, item) pairs are kept.
    The check runs wherever a parsed field is read; counting lines without
    reading any field needs no parsing and does not check them.
    """
    parsed = _rating_fields(lines, keep).withColumn("_ok", F.coalesce(_rating_ok(), F.lit(False)))
    message = F.concat(F.lit("malformed rating line "), F.col("line_no").cast("string"),
                       F.lit(": "), F.coalesce(F.col("value"), F.lit("<null>")))
    # Every typed field raises unless the whole line is valid, so any job that
    # reads any parsed field checks every line, and the line is parsed once.
    # (A check in a filter would be pushed below the parse and parse it twice.)
    checked = [F.when(F.col("_ok"), F.col(c)).otherwise(F.raise_error(message)).alias(c)
               for c in ("user_id", "item_id", "rating", "ts")]
    return parsed.select("line_no", *checked, *keep)


# ---------------------------------------------------------------- catalogue

def parse_catalog(lines: DataFrame) -> DataFrame:
    """Item catalogue ``(item_id, title, genres)`` from ``item::title::genres`` lines.

    The third field keeps any further ``::``.  A line with fewer than three
    fields or a bad id fails the job, and so does an item id on two lines.
    Title and genres are kept exactly as written.

    The uniqueness check is a count per item id; Spark aggregates it partially
    on the map side, so the check costs one small shuffle of distinct ids.
    """
    split = lines.select("line_no", "value", F.split(F.col("value"), "::", 3).alias("_parts"))
    parts = F.col("_parts")
    parsed = split.select(
        "line_no", "value",
        F.size(parts).alias("_n"),
        parse_int(field(parts, 0)).alias("item_id"),
        field(parts, 1).alias("title"),
        field(parts, 2).alias("genres"),
    )
    bad_line = F.concat(F.lit("malformed catalogue line "), F.col("line_no").cast("string"),
                        F.lit(": "), F.coalesce(F.col("value"), F.lit("<null>")))
    checked = parsed.filter(fail_unless((F.col("_n") == 3) & F.col("item_id").isNotNull(),
                                        bad_line))
    from pyspark.sql import Window

    # A window count per id keeps one pass and one shuffle by item_id; item ids
    # are meant to be unique, so no partition holds more than a handful of rows
    # unless the input is broken, in which case the job stops.
    w = Window.partitionBy("item_id")
    counted = checked.withColumn("_copies", F.count(F.lit(1)).over(w))
    repeated = F.concat(F.lit("item id on more than one catalogue line: "),
                        F.col("item_id").cast("string"))
    return (counted.filter(fail_unless(F.col("_copies") == 1, repeated))
            .select("item_id", "title", "genres"))


# ---------------------------------------------------------------- flights

def flag_flights(lines: DataFrame) -> DataFrame:
    """All flight lines with their typed fields and an ``is_valid`` flag.

    A line is valid when it has at least 17 comma-separated fields (later
    fields are ignored), day of month is an integer 1..31, day of week 1..7,
    flight number and distance are 32-bit integers and the seven time and
    delay fields are finite decimals.  Text fields may be empty and are kept
    exactly.  No quoting is recognised.
    """
    split = lines.select("line_no", "source_file", "value",
                         F.split(F.col("value"), ",", -1).alias("_parts"))
    parts = F.col("_parts")
    dom = parse_int(field(parts, 0))
    dow = parse_int(field(parts, 1))
    cols = [
        F.col("line_no"),
        F.col("source_file"),
        F.col("value"),
        dom.alias("day_of_month"),
        dow.alias("day_of_week"),
    ]
    cols += [field(parts, i).alias(name) for name, i in _TEXT_FIELDS.items()]
    cols += [parse_int(field(parts, i)).alias(name) for name, i in _INT_FIELDS.items()]
    cols += [parse_decimal(field(parts, i)).alias(name) for name, i in _DECIMAL_FIELDS.items()]
    typed = split.select(*cols, F.size(parts).alias("field_count"))
    ok = ((F.col("field_count") >= 17)
          & F.col("day_of_month").between(1, 31)
          & F.col("day_of_week").between(1, 7))
    for name in list(_INT_FIELDS) + list(_DECIMAL_FIELDS):
        ok = ok & F.col(name).isNotNull()
    return typed.withColumn("is_valid", F.coalesce(ok, F.lit(False)))


# Checks of a flight line in field order, as (reason, column, lowest, highest).
FLIGHT_CHECKS = [
    ("day of month", "day_of_month", 1, 31),
    ("day of week", "day_of_week", 1, 7),
    ("flight number", "flight_number", None, None),
    ("scheduled departure", "sched_dep", None, None),
    ("actual departure", "actual_dep", None, None),
    ("departure delay", "dep_delay", None, None),
    ("scheduled arrival", "sched_arr", None, None),
    ("actual arrival", "actual_arr", None, None),
    ("arrival delay", "arr_delay", None, None),
    ("scheduled elapsed time", "sched_elapsed", None, None),
    ("distance", "distance", None, None),
]


def bad_line_reason(flagged: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a bad flight line breaks (null when valid)."""
    reason = F.when(F.col("is_valid"), F.lit(None).cast("string")).when(
        F.col("value") == "", F.lit("empty line")).when(
        F.col("field_count") < 17, F.lit("fewer than 17 fields"))
    for name, column, low, high in FLIGHT_CHECKS:
        broken = F.col(column).isNull()
        if low is not None:
            broken = broken | ~F.col(column).between(low, high)
        reason = reason.when(broken, F.lit(name))
    return flagged.withColumn("reason", reason)


def valid_flights(flagged: DataFrame) -> DataFrame:
    """Typed rows of the valid flight lines, in the flights table layout."""
    return flagged.filter(F.col("is_valid")).select(*FLIGHT_COLUMNS)


def bad_flight_lines(flagged: DataFrame) -> DataFrame:
    """The quarantine: ``(line_no, source_file, value)`` of every bad line."""
    return flagged.filter(~F.col("is_valid")).select("line_no", "source_file", "value")


def parse_flights(lines: DataFrame) -> DataFrame:
    """Typed valid flights; bad lines are dropped (see :func:`flag_flights`)."""
    return valid_flights(flag_flights(lines))


def split_flights_for_write(flagged: DataFrame) -> DataFrame:
    """One frame holding both outcomes, for a single-pass write partitioned by status.

    Valid rows carry their typed fields; bad rows carry only the raw line.
    Written with ``partitionBy('status')`` the flights table and the quarantine
    come out of one scan of the landing lines.
    """
    typed = [F.when(F.col("is_valid"), F.col(c)).alias(c) for c in FLIGHT_COLUMNS[1:]]
    raw = [F.when(~F.col("is_valid"), F.col(c)).alias(c) for c in ("source_file", "value")]
    return flagged.select(
        "line_no", *typed,
        *[r.alias("raw_" + n) for r, n in zip(raw, ("source_file", "value"))],
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("bad")).alias("status"),
    )


def read_flight_outcomes(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid table and the quarantine written by :func:`split_flights_for_write`."""
    types = {"line_no": "bigint"} | dict.fromkeys(_TEXT_FIELDS, "string") | dict.fromkeys(_DECIMAL_FIELDS, "double")
    fields = ", ".join(f"{c} {types.get(c, 'int')}" for c in FLIGHT_COLUMNS)
    both = spark.read.schema(f"{fields}, raw_source_file string, raw_value string, status string").parquet(path)
    valid = both.filter(F.col("status") == "valid").select(*FLIGHT_COLUMNS)
    bad = both.filter(F.col("status") == "bad").select(
        "line_no", F.col("raw_source_file").alias("source_file"),
        F.col("raw_value").alias("value"))
    return valid, bad
