"""Per-row event-time rendering and period alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import (MAX_RENDERABLE_S, MIN_RENDERABLE_S, epoch_ms,
                                     format_epoch_seconds, time_align)
from tidemark.sources.tables import user_behavior

MINUTE_MS = 60_000


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's time from epoch seconds: as a timestamp (null outside years
    0001 to 9999, such as clocks written in milliseconds) and in epoch ms."""
    rows = user_behavior(spark, tables_dir).where(F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    renderable = ts.between(F.lit(MIN_RENDERABLE_S), F.lit(MAX_RENDERABLE_S))
    return rows.select("seq", F.when(renderable, F.timestamp_seconds(ts)).alias("event_time"),
                       epoch_ms("timestamp").alias("event_ms"))


EVENT_TIMES_SQL = """
SELECT seq, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp("timestamp" * 1000000) END AS event_time,
       "timestamp" * 1000 AS event_ms
FROM user_behavior WHERE "timestamp" IS NOT NULL
"""


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event time as UTC 'yyyy-MM-dd HH:mm:ss' (null when it has no four-digit year)."""
    rows = user_behavior(spark, tables_dir)
    return rows.select("seq", format_epoch_seconds("timestamp").alias("event_time"))


FORMAT_EVENT_TIME_SQL = """
SELECT seq, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                 THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') END
         AS event_time
FROM user_behavior
"""


def event_time_alignment(spark: SparkSession, tables_dir: str,
                         period_ms: int = MINUTE_MS) -> DataFrame:
    """Each event's offset within its period, the period start and the next boundary (ms)."""
    rows = user_behavior(spark, tables_dir).where(F.col("timestamp").isNotNull())
    offset, start, nxt = time_align(epoch_ms("timestamp"), period_ms)
    return rows.select("seq", offset.alias("offset"), start.alias("period_start"),
                       nxt.alias("next_boundary"))


EVENT_TIME_ALIGNMENT_SQL = """
SELECT seq, (("timestamp" * 1000) % 60000 + 60000) % 60000 AS "offset",
       "timestamp" * 1000 - (("timestamp" * 1000) % 60000 + 60000) % 60000 AS period_start,
       "timestamp" * 1000 - (("timestamp" * 1000) % 60000 + 60000) % 60000 + 60000 AS next_boundary
FROM user_behavior WHERE "timestamp" IS NOT NULL
"""
