"""Hot items: views per item per event-time window, and the most viewed items.

These are the clickstream popularity jobs.  A view is a row whose behaviour
is exactly 'pv'.  Plans are scan -> filter (pushed to Parquet) -> partial
count -> shuffle -> final count [-> per-window top N with a group limit].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.behavior import is_view, valid_known
from tidemark.functions.time import (HOUR_S, format_epoch_millis, in_valid_range,
                                     utc_day)
from tidemark.operators.ranking import top_n_by_count
from tidemark.operators.windows import sliding_counts, tumbling_counts
from tidemark.sources.tables import user_behavior

# Leaderboard layout: a rule of 36 '=' characters, then labels for the time,
# the item id and the view count (the default labels, in Chinese:
# "time", "item ID", "views").
REPORT_RULE = "=" * 36
TIME_LABEL = "时间: "
ITEM_LABEL = "商品ID="
VIEWS_LABEL = "浏览量="


# ---------------------------------------------------------------- operators

def views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clickstream rows that are views (behaviour exactly 'pv'), all columns."""
    return user_behavior(spark, tables_dir).where(is_view())


FILTER_BEHAVIOR_SQL = """
SELECT * FROM user_behavior WHERE behavior = 'pv'
"""


def item_views_per_window(behavior: DataFrame, size_seconds: int = HOUR_S) -> DataFrame:
    """(item_id, window_end, view_count) for every pane with a view.

    Views with a null time are skipped; every other view counts, however late
    and whatever its clock.  Replayed rows count again.
    """
    views = behavior.where(is_view() & F.col("timestamp").isNotNull()).select("item_id", "timestamp")
    return tumbling_counts(views, keys=["item_id"], ts="timestamp", size_seconds=size_seconds)


def top_items(pane_counts: DataFrame, n: int = 3, group: str = "window_end") -> DataFrame:
    """The ``n`` most viewed items per window, ties by item id ascending."""
    return (top_n_by_count(pane_counts, n, group=[group], item="item_id", count="view_count")
            .select(group, "rank", "item_id", "view_count"))


def leaderboard(ranked: DataFrame, *, time_label: str = TIME_LABEL, item_label: str = ITEM_LABEL,
                views_label: str = VIEWS_LABEL, first_index: int = 0) -> DataFrame:
    """One text leaderboard per window from ranked rows (window_end, rank, item_id, view_count).

    Each window holds at most N ranked rows, so collecting them per window is
    bounded.  Windows whose end cannot be written with a four-digit year get
    no report.
    """
    per_window = (ranked.groupBy("window_end")
                  .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "view_count")))
                       .alias("top")))
    when_text = format_epoch_millis("window_end")
    lines = F.transform(
        "top",
        lambda x, i: F.concat(F.lit("No"), (i + first_index).cast("string"), F.lit(":  "),
                              F.lit(item_label), x["item_id"].cast("string"), F.lit("  "),
                              F.lit(views_label), x["view_count"].cast("string"), F.lit("\n")))
    report = F.concat(F.lit(REPORT_RULE + "\n" + time_label), when_text, F.lit(".0\n"),
                      F.array_join(lines, ""), F.lit(REPORT_RULE + "\n\n"))
    return (per_window.select("window_end", report.alias("report"))
            .where(F.col("report").isNotNull()))


# --------------------------------------------------------------------- jobs
# Each job has its statement of the result in SQL beside it (``*_SQL``), run
# by the tests over the same Parquet tables with DuckDB.

def hot_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item per one-hour event-time window."""
    return item_views_per_window(user_behavior(spark, tables_dir), HOUR_S)


HOT_ITEMS_HOURLY_SQL = """
SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
       count(*) AS view_count
FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def hot_items_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed items in each one-hour window (flagship ranking)."""
    return top_items(hot_items_hourly(spark, tables_dir), 3)


HOT_ITEMS_TOP3_SQL = """
WITH c AS (
  SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         count(*) AS view_count
  FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM c)
SELECT window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
"""


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printed leaderboard per hour of the top three items."""
    return leaderboard(hot_items_top3(spark, tables_dir))


HOT_ITEMS_REPORT_SQL = """
WITH c AS (
  SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         count(*) AS view_count
  FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM c)
SELECT window_end,
       '====================================' || chr(10) || '时间: '
       || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || (rank - 1) || ':  商品ID=' || item_id || '  浏览量=' || view_count
                     || chr(10), '' ORDER BY rank)
       || '====================================' || chr(10) || chr(10) AS report
FROM r WHERE rank <= 3 AND window_end <= 253402300799999
GROUP BY window_end
"""


def hot_items_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item over one-hour windows sliding every five minutes."""
    behavior = user_behavior(spark, tables_dir)
    views = behavior.where(is_view() & F.col("timestamp").isNotNull()).select("item_id", "timestamp")
    return sliding_counts(views, keys=["item_id"], ts="timestamp", size_seconds=HOUR_S,
                          slide_seconds=300)


HOT_ITEMS_SLIDING_SQL = """
SELECT item_id, w.s + 3600000 AS window_end, count(*) AS view_count
FROM (SELECT item_id, "timestamp" * 1000 AS t FROM user_behavior
      WHERE behavior = 'pv' AND "timestamp" IS NOT NULL) v,
     LATERAL (SELECT (v.t - (v.t % 300000)) - k * 300000 AS s FROM range(12) r(k)) w
GROUP BY 1, 2
"""


def hot_items_daily_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed items on each UTC day (valid March 2026 times only)."""
    behavior = user_behavior(spark, tables_dir)
    views = behavior.where(is_view() & in_valid_range("timestamp"))
    daily = views.groupBy("item_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("view_count"))
    return (top_n_by_count(daily, 10, group=["day"], item="item_id", count="view_count")
            .select("day", "rank", "item_id", "view_count"))


HOT_ITEMS_DAILY_TOP10_SQL = """
WITH c AS (
  SELECT CAST(to_timestamp("timestamp") AS DATE) AS day, item_id, count(*) AS view_count
  FROM user_behavior
  WHERE behavior = 'pv' AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY view_count DESC, item_id) AS rank
  FROM c)
SELECT day, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 10
"""


def hot_categories_hourly_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed categories in each hour."""
    behavior = user_behavior(spark, tables_dir)
    views = behavior.where(valid_known() & is_view() & F.col("category_id").isNotNull())
    counts = tumbling_counts(views.select("category_id", "timestamp"), keys=["category_id"],
                             ts="timestamp", size_seconds=HOUR_S)
    return (top_n_by_count(counts, 3, group=["window_end"], item="category_id",
                           count="view_count")
            .select("window_end", "rank", "category_id", "view_count"))


HOT_CATEGORIES_HOURLY_TOP3_SQL = """
WITH c AS (
  SELECT category_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         count(*) AS view_count
  FROM user_behavior
  WHERE behavior = 'pv' AND category_id IS NOT NULL
    AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, category_id)
         AS rank
  FROM c)
SELECT window_end, rank::INTEGER AS rank, category_id, view_count FROM r WHERE rank <= 3
"""


def category_top_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed items of each category on each UTC day."""
    behavior = user_behavior(spark, tables_dir)
    views = behavior.where(valid_known() & is_view() & F.col("category_id").isNotNull())
    daily = views.groupBy("category_id", utc_day("timestamp").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("view_count"))
    return (top_n_by_count(daily, 10, group=["category_id", "day"], item="item_id",
                           count="view_count")
            .select("category_id", "day", "rank", "item_id", "view_count"))


CATEGORY_TOP_ITEMS_DAILY_SQL = """
WITH c AS (
  SELECT category_id, CAST(to_timestamp("timestamp") AS DATE) AS day, item_id,
         count(*) AS view_count
  FROM user_behavior
  WHERE behavior = 'pv' AND category_id IS NOT NULL
    AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id, day ORDER BY view_count DESC, item_id)
         AS rank
  FROM c)
SELECT category_id, day, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 10
"""

__all__ = [
    "views", "item_views_per_window", "top_items", "leaderboard", "hot_items_hourly", "hot_items_top3",
    "hot_items_report", "hot_items_sliding", "hot_items_daily_top10",
    "hot_categories_hourly_top3", "category_top_items_daily",
]
