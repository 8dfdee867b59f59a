"""Spark's own event-time aggregation: watermark, windowed count, append mode.

This is the plain Structured Streaming form of the hourly views: Spark keeps
one count per open (item, window) in its state store, emits each pane once
when the watermark passes the window end, and drops rows older than the
watermark.  Spark advances the watermark once per micro-batch, from the
greatest event time of the batches before, so rows of the same batch are
never late to each other; the ``watermarked`` jobs classify every row instead
and give the same result whatever the batch boundaries.  This form is cheaper
per row and is the one to use when per-batch lateness is acceptable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.behavior import is_view
from tidemark.functions.time import in_valid_range
from tidemark.session import new_work_dir, start_with_state_partitions

PANES = T.StructType([T.StructField("item_id", T.LongType()),
                      T.StructField("window_end", T.LongType()),
                      T.StructField("view_count", T.LongType())])


def hourly_views_appended(stream: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    """Streaming (item_id, window_end, view_count), each pane once when closed."""
    views = stream.where(in_valid_range("timestamp") & is_view()).select(
        "item_id", F.timestamp_seconds("timestamp").alias("event_time"))
    counts = (views.withWatermark("event_time", delay)
              .groupBy("item_id", F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("view_count")))
    return counts.select("item_id", F.unix_millis(F.col("window.end")).alias("window_end"),
                         "view_count")


def run_hourly_views_appended(spark: SparkSession, stream: DataFrame, work_dir: str,
                              max_batches: int | None = None) -> DataFrame:
    """Append closed panes to a Parquet table (exactly once) and return the table."""
    out = f"{work_dir}/panes"
    writer = (hourly_views_appended(stream).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", f"{work_dir}/checkpoint"))
    if max_batches is None:
        start_with_state_partitions(spark, writer.trigger(availableNow=True).start) \
            .awaitTermination()
    else:
        query = start_with_state_partitions(
            spark, writer.trigger(processingTime="0 seconds").start)
        try:
            while query.isActive:
                done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
                if len(done) >= max_batches:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()
    closed = spark.read.schema(PANES).parquet(out)
    if max_batches is not None:
        return closed
    # The input is complete: windows still open are in the state store.
    still_open = spark.read.format("statestore").load(f"{work_dir}/checkpoint").select(
        F.col("key.item_id"), F.unix_millis(F.col("key.window.end")).alias("window_end"),
        F.col("value.count").alias("view_count"))
    return closed.unionByName(still_open)


def hot_items_hourly_native(spark: SparkSession, tables_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Hourly item views with Spark's per-batch watermark and append output."""
    from tidemark.streaming.runner import ordered_stream
    work = work_dir or new_work_dir(spark, "hot_items_hourly_native")
    return run_hourly_views_appended(spark, ordered_stream(spark, tables_dir, "user_behavior"),
                                     work)
