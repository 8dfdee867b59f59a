"""Fixed-schema readers for the input tables.

Schemas are declared, never inferred, so that a reader only touches the
Parquet footers it needs and every job sees the same types.  Callers pass the
folder that holds ``<name>.parquet``; column pruning and predicate pushdown
reach the scan because jobs select and filter after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

BEHAVIOR_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])

PAIRS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.LongType()),
])

VIEW_COUNTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("view_count", T.LongType()),
])

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_feed": BEHAVIOR_FEED,
    "text_lines": TEXT_LINES,
    "pairs": PAIRS,
    "view_counts": VIEW_COUNTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


def behavior_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_feed")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pairs")


def view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_counts")
