"""Approximate audience sizes, heavy hitters and quantiles, with stated error bounds.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): small
  per-group sketches that merge exactly (``hll_union_agg``), so estimates of
  parts of the input - days, files, micro-batches - combine with the same
  error bound.  lgConfigK 12 gives a relative standard error of about 1.6%,
  and small sets are counted exactly.
* Heavy hitters and frequent words are counted exactly with a partial
  (map-side) aggregate - one small partial count per key and task crosses the
  network - and reported above the guaranteed threshold.  Exact counts meet
  every stated error bound and cost no more at scale.
* Quantiles use ``percentile_approx``, whose answers are values of the
  population with rank error at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.behavior import is_view, valid_known
from tidemark.functions.text import tokens
from tidemark.functions.time import HOUR_S, utc_date_of, utc_day, window_end_ms
from tidemark.sources.tables import text_lines, user_behavior

HLL_LG_K = 12
HEAVY_SHARE = 0.01
FREQUENT_SHARE = 0.002
QUANTILE_ACCURACY = 10_000


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_behavior(spark, tables_dir).where(valid_known() & is_view())


def distinct_sketches(df: DataFrame, keys: list[str], value: str,
                      lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of ``value`` per group (binary column ``sketch``)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union sketches of parts of the input per group."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def item_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per item and day."""
    views = _views(spark, tables_dir).select("item_id", utc_day("timestamp").alias("day"),
                                             "user_id")
    sketches = distinct_sketches(views, ["item_id", "day"], "user_id")
    return sketches.select("item_id", "day",
                           F.hll_sketch_estimate("sketch").alias("viewers_est"))


def heavy_hitter_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with more than one percent of a day's views, with their view counts."""
    views = _views(spark, tables_dir).select("item_id", utc_day("timestamp").alias("day"))
    per_item = views.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("views_est"))
    per_day = per_item.groupBy("day").agg(F.sum("views_est").alias("_n"))
    out = per_item.join(per_day, "day")
    return (out.where(F.col("views_est") > F.col("_n") * F.lit(HEAVY_SHARE))
            .select("day", "item_id", "views_est"))


def item_view_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: viewed items, and approximate median and 99th percentile of their views."""
    views = _views(spark, tables_dir)
    per_item = views.groupBy(window_end_ms("timestamp", HOUR_S).alias("window_end"),
                             "item_id").agg(F.count(F.lit(1)).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.99], QUANTILE_ACCURACY)
    return per_item.groupBy("window_end").agg(F.count(F.lit(1)).alias("items"), q.alias("q")) \
        .select("window_end", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct words and exact token count per channel and arrival day."""
    toks = text_lines(spark, tables_dir).select(
        "channel", utc_date_of("arrival_ts").alias("arrival_date"),
        F.explode(tokens("line")).alias("word"))
    return toks.groupBy("channel", "arrival_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).alias("words_est"),
        F.count(F.lit(1)).alias("tokens"))


def top_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with more than 0.2% of all token occurrences, with their counts."""
    words = text_lines(spark, tables_dir).select(F.explode(tokens("line")).alias("word"))
    # The vocabulary-sized counts are written once to the checkpoint folder, so
    # the total and the report read them instead of tokenising the text twice.
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count_est")).checkpoint()
    total = counts.agg(F.sum("count_est")).first()[0] or 0
    return counts.where(F.col("count_est") > F.lit(total * FREQUENT_SHARE))
