"""Windowed counts over event time.

Pane keys are computed as plain integer columns (window end in epoch ms) so
that aggregation stays a hash aggregate with a map-side partial step: only
one partial count per (item, window) and task crosses the network, however
hot an item is.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import window_end_ms


def tumbling_counts(df: DataFrame, *, keys: Sequence[str], ts: str, size_seconds: int,
                    count_col: str = "view_count", window_col: str = "window_end") -> DataFrame:
    """Rows per (keys, tumbling window); rows with a null time belong to no window."""
    return (df.where(F.col(ts).isNotNull())
              .groupBy(*keys, window_end_ms(ts, size_seconds).alias(window_col))
              .agg(F.count(F.lit(1)).alias(count_col)))


def sliding_counts(df: DataFrame, *, keys: Sequence[str], ts: str, size_seconds: int,
                   slide_seconds: int, count_col: str = "view_count",
                   window_col: str = "window_end") -> DataFrame:
    """Rows per (keys, sliding window).

    Rows are counted per (keys, slide) first.  Each slide then gives the windows of which it is
    the last slide with rows, and adds up the slides before it in them, so every window comes
    out once, complete, and the many windows are neither shuffled nor sorted.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per_slide = (df.where(F.col(ts).isNotNull())
                   .groupBy(*keys, (F.col(ts) - F.pmod(F.col(ts), F.lit(slide_seconds))).cast("long")
                            .alias("_slide_start"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    slides, earlier = Window.partitionBy(*keys).orderBy("_slide_start"), size_seconds - slide_seconds
    start = F.col("_slide_start")
    seen = per_slide.select(
        *keys, start, F.lead(start).over(slides).alias("_next"),
        F.collect_list(F.struct(start.alias("start"), F.col("_n").alias("n"))).over(slides.rangeBetween(-earlier, 0)).alias("_slides"))
    starts = F.sequence(start - earlier, F.least(start, F.col("_next") - size_seconds), F.lit(slide_seconds).cast("long"))
    windows = F.transform(starts, lambda first: F.struct(
        ((first + size_seconds) * 1000).alias("end"),
        F.aggregate(F.filter("_slides", lambda s: s["start"] >= first), F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("n")))
    return seen.select(*keys, F.explode(windows).alias("_window")).select(
        *keys, F.col("_window.end").alias(window_col), F.col("_window.n").alias(count_col))
