"""What users do over time: active users, retention, paths between items and to purchases.

Rows take part when their event time lies in March 2026 (UTC) and their
behaviour is a known one.  A user has at most one row per day, and a user and
item at most one per second, before any window over them, so replays change
nothing and a crawler's window stays bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.behavior import BUY, CART, FAV, VIEW, is_view
from tidemark.functions.time import in_valid_range, utc_day
from tidemark.operators import scan
from tidemark.operators.ranking import top_n
from tidemark.plans.clickstream import known_rows
from tidemark.sources.tables import user_behavior

NEXT_VIEW_WITHIN_S = 1_800


def user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's active dates, once each."""
    return known_rows(spark, tables_dir).select("user_id", utc_day("timestamp").alias("day")).distinct()


# ------------------------------------------------------------- active users

def active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active on each day, in the 7 and the 30 days ending with it, and new users.

    A user enters the count of an n-day span on an active day and leaves it n
    days later unless active again before.  Summing entries less departures up
    to a day gives the exact distinct users without repeating rows n times.
    """
    by_user = Window.partitionBy("user_id").orderBy("day")
    days = user_days(spark, tables_dir).select(
        "day", F.lag("day").over(by_user).alias("before"), F.lead("day").over(by_user).alias("next"))

    def enters(n: int) -> Column:
        return (F.col("before").isNull() | (F.date_add("before", n) < F.col("day"))).cast("long")

    def leaves(n: int) -> Column:
        return -(F.col("next").isNull() | (F.date_add("day", n) < F.col("next"))).cast("long")

    def change(day: Column, **by: Column) -> Column:
        return F.struct(day.alias("day"), *[by.get(c, F.lit(0)).cast("long").alias(c)
                                            for c in ("dau", "wau", "mau", "new_users")])

    changes = days.select(F.inline(F.array(
        change(F.col("day"), dau=F.lit(1), wau=enters(7), mau=enters(30), new_users=F.col("before").isNull()),
        change(F.date_add("day", 7), wau=leaves(7)), change(F.date_add("day", 30), mau=leaves(30)))))
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("dau", "wau", "mau", "new_users")])
    # From here on there is one row per date.
    span = per_day.where(F.col("dau") > 0).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(per_day, "day", "left").fillna(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "dau", F.sum("wau").over(so_far).alias("wau"),
                         F.sum("mau").over(so_far).alias("mau"), "new_users")


_USER_DAYS_SQL = """
  SELECT DISTINCT user_id, CAST(to_timestamp("timestamp") AS DATE) AS day
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
    AND behavior IN ('pv', 'cart', 'fav', 'buy')
"""

ACTIVE_USERS_DAILY_SQL = f"""
WITH a AS ({_USER_DAYS_SQL}),
f AS (SELECT user_id, min(day) AS first FROM a GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS wau,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 30) AS mau,
       count(DISTINCT user_id) FILTER (WHERE a.day = d.day AND first = d.day) AS new_users
FROM d JOIN a ON a.day <= d.day JOIN f USING (user_id)
GROUP BY 1
"""


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many were active on each later day."""
    days = user_days(spark, tables_dir)
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # One row per cohort and offset is left: a few hundred.
    everything = Window.partitionBy()
    last = F.max(F.date_add("cohort_day", F.col("day_offset"))).over(everything)
    cohorts = active.withColumn("last", last).where(F.col("day_offset") == 0).select(
        "cohort_day", F.col("active_users").alias("cohort_users"),
        F.explode(F.sequence(F.lit(0), F.date_diff("last", "cohort_day"))).alias("day_offset"))
    out = cohorts.join(active, ["cohort_day", "day_offset"], "left").fillna(0, ["active_users"])
    return out.select("cohort_day", "day_offset", "cohort_users", "active_users",
                      (F.col("active_users") / F.col("cohort_users")).alias("retention"))


USER_RETENTION_COHORTS_SQL = f"""
WITH a AS ({_USER_DAYS_SQL}),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
c AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1),
g AS (SELECT cohort_day, cohort_users,
             unnest(range(0, (SELECT max(day) FROM a) - cohort_day + 1))::INTEGER AS day_offset FROM c),
n AS (SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS active_users
      FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_day, day_offset, cohort_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0)::DOUBLE / cohort_users AS retention
FROM g LEFT JOIN n USING (cohort_day, day_offset)
"""


# ------------------------------------------------------------------ journeys

def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase: the buyer's views, carts and favourites of the item since the last one.

    A touch belongs to the first purchase at or after it.
    """
    def seen(behavior: str) -> Column:
        return F.max((F.col("behavior") == behavior).cast("long"))

    rows = known_rows(spark, tables_dir).select("user_id", "item_id", "timestamp", "behavior")
    # Dealt by user and item, the rows of a moment and those of a journey meet in the same task.
    moments = scan.deal(rows, rows.count(), "user_id", "item_id").groupBy("user_id", "item_id", "timestamp").agg(
        seen(VIEW).alias("views"), seen(CART).alias("carts"), seen(FAV).alias("favs"), seen(BUY).alias("buy"))
    earlier = (Window.partitionBy("user_id", "item_id").orderBy("timestamp")
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = moments.withColumn("journey", F.coalesce(F.sum("buy").over(earlier), F.lit(0)))
    touched = F.col("views") + F.col("carts") + F.col("favs") > 0
    journeys = numbered.groupBy("user_id", "item_id", "journey").agg(
        F.max(F.when(F.col("buy") == 1, F.col("timestamp"))).alias("buy_ts"),
        *[F.sum(c).alias(c) for c in ("views", "carts", "favs")],
        F.min(F.when(touched, F.col("timestamp"))).alias("first_touch_ts"))
    return journeys.where(F.col("buy_ts").isNotNull()).select(
        "user_id", "item_id", "buy_ts", "views", "carts", "favs", "first_touch_ts",
        (F.col("buy_ts") - F.col("first_touch_ts")).alias("seconds_to_buy"))


PURCHASE_JOURNEYS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, item_id, behavior, "timestamp" AS t
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
    AND behavior IN ('pv', 'cart', 'fav', 'buy')),
b AS (SELECT user_id, item_id, t AS buy_ts,
             lag(t) OVER (PARTITION BY user_id, item_id ORDER BY t) AS prev
      FROM e WHERE behavior = 'buy')
SELECT b.user_id, b.item_id, buy_ts, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       min(t) AS first_touch_ts, buy_ts - min(t) AS seconds_to_buy
FROM b LEFT JOIN e ON e.user_id = b.user_id AND e.item_id = b.item_id AND e.behavior <> 'buy'
 AND t <= buy_ts AND (prev IS NULL OR t > prev)
GROUP BY 1, 2, 3
"""


def next_views(views: DataFrame, *, rows_per_bucket: int | None = None) -> DataFrame:
    """Steps (item_id, next_item_id) from a user's view to the very next one.

    ``views`` holds user_id, item_id, timestamp and seq.  The view before each
    is found by a prefix scan, so a crawler's views are spread over tasks.
    """
    once = views.groupBy("user_id", "item_id", "timestamp").agg(F.min("seq").alias("seq"))
    width = scan.bucket_width(views, "timestamp", rows_per_bucket)
    here = F.struct(F.col("item_id").alias("item"), F.col("timestamp").alias("ts"))
    paired = scan.running(once, [scan.last("before", here)], order=["timestamp", "seq"], keys=["user_id"],
                          inclusive=False, width=width)
    return paired.where((F.col("before.item") != F.col("item_id"))
                        & (F.col("timestamp") - F.col("before.ts") <= NEXT_VIEW_WITHIN_S)).select(
        F.col("before.item").alias("item_id"), F.col("item_id").alias("next_item_id"))


def next_items_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items that users most often view right after each item."""
    views = user_behavior(spark, tables_dir).where(in_valid_range("timestamp") & is_view())
    steps = next_views(views).groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("steps"))
    # Summed up before the shuffle, so that a hot item's successors need not meet in one task.
    leaving = steps.groupBy("item_id").agg(F.sum("steps").alias("leaving"))
    ranked = top_n(steps, 10, group=["item_id"], order=[F.col("steps").desc(), F.col("next_item_id").asc()])
    return ranked.join(leaving, "item_id").select(
        "item_id", "rank", "next_item_id", "steps", (F.col("steps") / F.col("leaving")).alias("share"))


NEXT_ITEMS_VIEWED_SQL = """
WITH v AS (
  SELECT user_id, item_id, "timestamp" AS t, min(seq) AS seq
  FROM user_behavior
  WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600 AND behavior = 'pv'
  GROUP BY 1, 2, 3),
n AS (SELECT item_id, t, lead(item_id) OVER w AS next_item_id, lead(t) OVER w AS next_t
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)),
s AS (SELECT item_id, next_item_id, count(*) AS steps FROM n
      WHERE next_item_id <> item_id AND next_t - t <= 1800 GROUP BY 1, 2),
r AS (SELECT *, steps / sum(steps) OVER (PARTITION BY item_id) AS share,
             row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS rank FROM s)
SELECT item_id, rank::INTEGER AS rank, next_item_id, steps, share FROM r WHERE rank <= 10
"""
