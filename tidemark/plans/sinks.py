"""Results written as tables and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.hot_items import hot_items_hourly
from tidemark.session import new_work_dir


def sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly pane counts as a Parquet results table below the shared
    checkpoint folder and return the table as read back."""
    path = f"{new_work_dir(spark, 'sink_roundtrip')}/hot_items_hourly"
    hot_items_hourly(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
