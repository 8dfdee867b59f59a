"""Clickstream reports: funnels, conversion, activity, trends, sessions.

Rows take part when their event time lies in March 2026 (UTC) and their
behaviour is one of 'pv', 'cart', 'fav', 'buy' exactly; everything else is
set aside by ``behavior_clean``.  Distinct counts are computed by first
de-duplicating (group, behaviour, user) with a partial aggregate and then
counting, which avoids Spark's row-multiplying ``Expand`` for several
``count(distinct)`` columns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.behavior import BUY, CART, FAV, VIEW, valid_known
from tidemark.functions.time import HOUR_S, in_valid_range, utc_day, window_end_ms
from tidemark.operators.ranking import top_n
from tidemark.operators.sessions import SESSION, session_sums, sessionize
from tidemark.sources.tables import user_behavior

HOURS_IN_MARCH = 744
SESSION_GAP_S = 1_800


def _is(b: str):
    return F.col("behavior") == F.lit(b)


def _count_if(b: str, name: str):
    return F.count(F.when(_is(b), F.lit(1))).alias(name)


def known_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_behavior(spark, tables_dir).where(valid_known())


# --------------------------------------------------------------------- jobs

def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and day: distinct viewers, carters, favers, buyers and the buy rate."""
    rows = known_rows(spark, tables_dir).where(F.col("category_id").isNotNull())
    distinct_users = (rows.select("category_id", utc_day("timestamp").alias("day"), "behavior",
                                  "user_id")
                      .distinct())
    out = distinct_users.groupBy("category_id", "day").agg(
        _count_if(VIEW, "viewers"), _count_if(CART, "carters"), _count_if(FAV, "favers"),
        _count_if(BUY, "buyers"))
    rate = F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers"))
    return out.select("category_id", "day", "viewers", "carters", "favers", "buyers",
                      rate.cast("double").alias("buy_rate"))


CONVERSION_FUNNEL_DAILY_SQL = """
SELECT category_id, CAST(to_timestamp("timestamp") AS DATE) AS day,
       count(DISTINCT CASE WHEN behavior = 'pv' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN behavior = 'cart' THEN user_id END) AS carters,
       count(DISTINCT CASE WHEN behavior = 'fav' THEN user_id END) AS favers,
       count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END) AS buyers,
       CASE WHEN count(DISTINCT CASE WHEN behavior = 'pv' THEN user_id END) > 0
            THEN count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END)::DOUBLE
                 / count(DISTINCT CASE WHEN behavior = 'pv' THEN user_id END) END AS buy_rate
FROM user_behavior
WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
  AND behavior IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL
GROUP BY 1, 2
"""


def item_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the whole period: views, buys and buys per view."""
    rows = known_rows(spark, tables_dir).where(_is(VIEW) | _is(BUY))
    out = rows.groupBy("item_id").agg(_count_if(VIEW, "views"), _count_if(BUY, "buys"))
    rate = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return out.select("item_id", "views", "buys", rate.cast("double").alias("rate"))


ITEM_CONVERSION_RATE_SQL = """
SELECT item_id, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE
                 / count(*) FILTER (WHERE behavior = 'pv') END AS rate
FROM user_behavior
WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior IN ('pv', 'buy')
GROUP BY 1
"""


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: events of each behaviour and their sum."""
    rows = known_rows(spark, tables_dir)
    return rows.groupBy("user_id", utc_day("timestamp").alias("day")).agg(
        _count_if(VIEW, "views"), _count_if(CART, "carts"), _count_if(FAV, "favs"),
        _count_if(BUY, "buys"), F.count(F.lit(1)).alias("events"))


USER_DAILY_ACTIVITY_SQL = """
SELECT user_id, CAST(to_timestamp("timestamp") AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys, count(*) AS events
FROM user_behavior
WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
  AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2
"""


def hourly_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item_id, window_end, views) over valid, known-behaviour views."""
    views = known_rows(spark, tables_dir).where(_is(VIEW))
    return views.groupBy("item_id", window_end_ms("timestamp", HOUR_S).alias("window_end")).agg(
        F.count(F.lit(1)).alias("views"))


def trending_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the five items whose views grew most over the previous hour.

    The previous hour comes from ``lag`` over each item's hours; an item has
    at most one row per hour, so its window partition is small.
    """
    hourly = hourly_item_views(spark, tables_dir)
    w = Window.partitionBy("item_id").orderBy("window_end")
    prev_end = F.lag("window_end").over(w)
    prev_views = F.lag("views").over(w)
    with_prev = hourly.select(
        "item_id", "window_end", "views",
        F.when(prev_end == F.col("window_end") - F.lit(HOUR_S * 1000), prev_views)
         .otherwise(F.lit(0)).cast("long").alias("previous_views"))
    growth = with_prev.withColumn("growth", F.col("views") - F.col("previous_views"))
    ranked = top_n(growth.where(F.col("growth") > 0), 5, group=["window_end"],
                   order=[F.col("growth").desc(), F.col("item_id").asc()])
    return ranked.select("window_end", "rank", "item_id", "views", "previous_views", "growth")


TRENDING_ITEMS_HOURLY_SQL = """
WITH h AS (
  SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         count(*) AS views
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior = 'pv'
  GROUP BY 1, 2),
g AS (
  SELECT h.item_id, h.window_end, h.views, coalesce(p.views, 0) AS previous_views,
         h.views - coalesce(p.views, 0) AS growth
  FROM h LEFT JOIN h p ON p.item_id = h.item_id AND p.window_end = h.window_end - 3600000),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY growth DESC, item_id) AS rank
  FROM g WHERE growth > 0)
SELECT window_end, rank::INTEGER AS rank, item_id, views, previous_views, growth
FROM r WHERE rank <= 5
"""


def item_distinct_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and hour: distinct viewers and views."""
    views = known_rows(spark, tables_dir).where(_is(VIEW))
    return views.groupBy("item_id", window_end_ms("timestamp", HOUR_S).alias("window_end")).agg(
        F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views"))


ITEM_DISTINCT_USERS_HOURLY_SQL = """
SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
       count(DISTINCT user_id) AS viewers, count(*) AS views
FROM user_behavior
WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior = 'pv'
GROUP BY 1, 2
"""


def user_burst_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the busiest minute (earliest on ties) and total events."""
    rows = known_rows(spark, tables_dir)
    per_minute = rows.groupBy("user_id", (F.col("timestamp") - F.pmod("timestamp", F.lit(60)))
                              .alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    # Count and minute in one number, the earlier minute greater: numbers are compared without a sort.
    best = per_minute.groupBy("user_id").agg(
        F.max(F.shiftleft("n", 32) - F.col("minute")).alias("best"), F.sum("n").alias("total_events"))
    minute = F.pmod(-F.col("best"), F.lit(1 << 32))
    return best.select("user_id", F.timestamp_seconds(minute).alias("peak_minute"),
                       F.shiftright(F.col("best") + minute, 32).alias("peak_events"),
                       F.col("total_events").cast("long").alias("total_events"))


USER_BURST_PEAKS_SQL = """
WITH m AS (
  SELECT user_id, "timestamp" - ("timestamp" % 60) AS minute, count(*) AS n
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
    AND behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, minute) AS rn,
         sum(n) OVER (PARTITION BY user_id) AS total
  FROM m)
SELECT user_id, make_timestamp(minute * 1000000) AS peak_minute, n AS peak_events,
       total::BIGINT AS total_events
FROM r WHERE rn = 1
"""


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-item pairs bought on at least two distinct timestamps."""
    buys = known_rows(spark, tables_dir).where(_is(BUY))
    occasions = buys.select("user_id", "item_id", "timestamp").distinct()
    out = occasions.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("timestamp").alias("first_buy"),
        F.max("timestamp").alias("last_buy"))
    return out.where(F.col("purchases") >= 2)


REPEAT_BUYERS_SQL = """
SELECT user_id, item_id, count(DISTINCT "timestamp") AS purchases,
       min("timestamp") AS first_buy, max("timestamp") AS last_buy
FROM user_behavior
WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior = 'buy'
GROUP BY 1, 2 HAVING count(DISTINCT "timestamp") >= 2
"""


def hourly_view_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item hours with views at least four standard deviations above the item's mean.

    Mean and population deviation are over all 744 hours of March, zero hours
    included.  With n hours, S1 = sum of views and S2 = sum of squared views,
    n * var * n = n*S2 - S1^2, so ``z >= 4`` is decided exactly in integers:
    views*n - S1 >= 0 and (views*n - S1)^2 >= 16 * (n*S2 - S1^2), evaluated as
    38-digit decimals so no hot item can overflow it.  Each item has at most
    744 hourly rows, so the per-item window is small.
    """
    hourly = hourly_item_views(spark, tables_dir)
    w = Window.partitionBy("item_id")
    dec = "decimal(38,0)"
    n = F.lit(HOURS_IN_MARCH).cast(dec)
    s1 = F.sum(F.col("views").cast(dec)).over(w)
    s2 = F.sum(F.col("views").cast(dec) * F.col("views").cast(dec)).over(w)
    stats = hourly.select("item_id", "window_end", "views", s1.alias("_s1"), s2.alias("_s2"))
    spread = (n * F.col("_s2") - F.col("_s1") * F.col("_s1"))          # n^2 * variance
    lead = F.col("views").cast(dec) * n - F.col("_s1")                  # n * (views - mean)
    outlier = (spread > 0) & (lead >= 0) & (lead * lead >= F.lit(16).cast(dec) * spread)
    mean = F.col("_s1").cast("double") / F.lit(float(HOURS_IN_MARCH))
    std = F.sqrt(spread.cast("double")) / F.lit(float(HOURS_IN_MARCH))
    return stats.where(outlier).select(
        "item_id", "window_end", "views", mean.alias("mean"), std.alias("std"),
        (lead.cast("double") / F.sqrt(spread.cast("double"))).alias("z"))


HOURLY_VIEW_ANOMALIES_SQL = """
WITH h AS (
  SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         count(*) AS views
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior = 'pv'
  GROUP BY 1, 2),
s AS (
  SELECT item_id, sum(views)::DOUBLE / 744 AS mean,
         sqrt(greatest(sum(views * views)::DOUBLE / 744 - (sum(views)::DOUBLE / 744) ^ 2, 0)) AS std
  FROM h GROUP BY 1)
SELECT h.item_id, h.window_end, h.views, s.mean, s.std, (h.views - s.mean) / s.std AS z
FROM h JOIN s USING (item_id)
WHERE s.std > 0 AND (h.views - s.mean) / s.std >= 4
"""


def sessions_of(rows: DataFrame, *, gap_seconds: int = SESSION_GAP_S,
                rows_per_bucket: int | None = None) -> DataFrame:
    """One row per user session: start, end (last row + gap), events, views, buys."""
    sums = {"events": F.lit(1), "views": _is(VIEW).cast("long"), "buys": _is(BUY).cast("long")}
    sessions = session_sums(rows.where(F.col("user_id").isNotNull()), sums, user="user_id", ts="timestamp", gap_seconds=gap_seconds,
                            rows_per_bucket=rows_per_bucket)
    return sessions.select("user_id", F.timestamp_seconds("first_ts").alias("session_start"),
                      F.timestamp_seconds(F.col("last_ts") + F.lit(gap_seconds))
                      .alias("session_end"),
                      "events", "views", "buys")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events grouped into sessions split by more than 30 minutes idle."""
    rows = user_behavior(spark, tables_dir).where(in_valid_range("timestamp"))
    return sessions_of(rows)


USER_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, seq, behavior, "timestamp",
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS prev_ts
  FROM user_behavior WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600),
n AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR "timestamp" - prev_ts > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS sno
  FROM r)
SELECT user_id, make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp((max("timestamp") + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, sno
"""


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions with a view, a cart, a purchase, and a view followed by a
    purchase of the same item."""
    rows = known_rows(spark, tables_dir).select("user_id", "seq", "item_id", "behavior",
                                                 "timestamp")
    numbered = sessionize(rows, user="user_id", ts="timestamp", gap_seconds=SESSION_GAP_S)
    per_item = numbered.groupBy("user_id", SESSION, "item_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.min(F.when(_is(VIEW), F.col("timestamp"))).alias("first_view"),
        F.max(F.when(_is(BUY), F.col("timestamp"))).alias("last_buy"),
        F.max(_is(VIEW).cast("int")).alias("v"), F.max(_is(CART).cast("int")).alias("c"),
        F.max(_is(BUY).cast("int")).alias("b"))
    per_session = per_item.groupBy("user_id", SESSION).agg(
        F.min("first_ts").alias("first_ts"), F.max("v").alias("v"), F.max("c").alias("c"),
        F.max("b").alias("b"),
        F.max((F.col("first_view") <= F.col("last_buy")).cast("int")).alias("vb"))
    return per_session.groupBy(utc_day("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("long").alias("with_view"),
        F.sum("c").cast("long").alias("with_cart"), F.sum("b").cast("long").alias("with_buy"),
        F.sum(F.coalesce(F.col("vb"), F.lit(0))).cast("long").alias("view_to_buy"))


SESSION_FUNNEL_SQL = """
WITH r AS (
  SELECT user_id, seq, item_id, behavior, "timestamp",
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS prev_ts
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
    AND behavior IN ('pv', 'cart', 'fav', 'buy')),
n AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR "timestamp" - prev_ts > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS sno
  FROM r),
i AS (
  SELECT user_id, sno, item_id, min("timestamp") AS first_ts,
         min("timestamp") FILTER (WHERE behavior = 'pv') AS first_view,
         max("timestamp") FILTER (WHERE behavior = 'buy') AS last_buy,
         bool_or(behavior = 'pv') AS v, bool_or(behavior = 'cart') AS c,
         bool_or(behavior = 'buy') AS b
  FROM n GROUP BY 1, 2, 3),
s AS (
  SELECT user_id, sno, min(first_ts) AS first_ts, bool_or(v) AS v, bool_or(c) AS c,
         bool_or(b) AS b, coalesce(bool_or(first_view <= last_buy), false) AS vb
  FROM i GROUP BY 1, 2)
SELECT CAST(to_timestamp(first_ts) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS with_view, count(*) FILTER (WHERE c) AS with_cart,
       count(*) FILTER (WHERE b) AS with_buy, count(*) FILTER (WHERE vb) AS view_to_buy
FROM s GROUP BY 1
"""
