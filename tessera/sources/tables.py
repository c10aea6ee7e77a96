"""Explicit schemas of the raw landing tables and a reader for a folder of them.

Every table is read with a declared schema, never an inferred one, so a change
in the files fails loudly instead of silently changing types.  Each table sits
in ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.text_files import line_table

RATING_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

FLIGHT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

HEADLINE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

NEW_HEADLINES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("genre", T.StringType()),
])

MATRIX_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("x", T.ArrayType(T.DoubleType())),
    T.StructField("y", T.DoubleType()),
])

SCHEMAS = {
    "rating_lines": RATING_LINES,
    "catalog_lines": CATALOG_LINES,
    "flight_lines": FLIGHT_LINES,
    "headline_lines": HEADLINE_LINES,
    "new_headlines": NEW_HEADLINES,
    "rec_requests": REC_REQUESTS,
    "matrix_rows": MATRIX_ROWS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | dict[str, str], name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    ``root`` can also map table names to paths: of Parquet where the path ends
    in ``.parquet``, else of plain text files, whose lines make the table.
    """
    if isinstance(root, str):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if root[name].endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(root[name])
    return line_table(spark, root[name], SCHEMAS[name].names)
