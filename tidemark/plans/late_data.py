"""Event-time jobs that see the clickstream as an ordered stream.

Rows are delivered in ``seq`` order.  A row is *valid* when its event time
lies in March 2026 (UTC); only valid rows advance the watermark.  Each job
here is the exact batch form of a streaming job: every row is classified
with the watermark it would have seen on arrival, so results do not depend
on micro-batch boundaries.  The streaming forms live in ``tidemark.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.behavior import is_view
from tidemark.functions.time import HOUR_S, in_valid_range, utc_day, window_end_ms
from tidemark.operators import scan
from tidemark.operators import watermark as wmk
from tidemark.operators.ranking import top_n_by_count
from tidemark.plans.clickstream import sessions_of
from tidemark.plans.ingest import first_arrivals
from tidemark.sources.tables import user_behavior, view_counts

ASCENDING_DELAY_MS = 1          # ascending timestamps: watermark = max seen - 1 ms
BOUNDED_DELAY_MS = 300_000      # five minutes out of order
LATE_UPDATES_LATENESS_MS = 600_000
DEDUP_LATENESS_S = 3_600
SESSION_LATENESS_S = 600


def valid_with_prev_max(behavior: DataFrame, *, rows_per_bucket: int | None = None,
                        width: int | None = None, rows: int | None = None) -> DataFrame:
    """Valid rows with the greatest event time among earlier valid rows."""
    valid = behavior.where(in_valid_range("timestamp"))
    return wmk.with_prev_max(valid, rows_per_bucket=rows_per_bucket, width=width, rows=rows)


# ---------------------------------------------------------------- audit

def row_audit(behavior: DataFrame, *, rows_per_bucket: int | None = None) -> DataFrame:
    """Every row classified on_time / dropped / invalid under the ascending watermark."""
    valid = valid_with_prev_max(behavior, rows_per_bucket=rows_per_bucket)
    we = window_end_ms("timestamp", HOUR_S)
    wm = wmk.watermark_ms(ASCENDING_DELAY_MS)
    classified = valid.select("seq", we.alias("window_end"), wm.alias("watermark"),
                              wmk.classify(wm, we, 0).alias("status"))
    invalid = behavior.where(~in_valid_range("timestamp")).select(
        "seq", F.lit(None).cast("long").alias("window_end"),
        F.lit(None).cast("long").alias("watermark"), F.lit(wmk.INVALID).alias("status"))
    return classified.unionByName(invalid)


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clickstream row as on_time, dropped or invalid."""
    return row_audit(user_behavior(spark, tables_dir))


# Shared SQL: valid rows with the greatest earlier valid time.
_PREV_MAX_SQL = """
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prev_max
  FROM user_behavior WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600
"""

LATE_ROW_AUDIT_SQL = f"""
WITH v AS ({_PREV_MAX_SQL}),
c AS (SELECT seq, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
             prev_max * 1000 - 1 AS watermark FROM v)
SELECT seq, window_end, watermark,
       CASE WHEN watermark IS NOT NULL AND watermark >= window_end - 1 THEN 'dropped'
            ELSE 'on_time' END AS status
FROM c
UNION ALL
SELECT seq, NULL::BIGINT, NULL::BIGINT, 'invalid' FROM user_behavior
WHERE "timestamp" IS NULL OR "timestamp" < 1772323200 OR "timestamp" >= 1775001600
"""


def write_row_audit(audit: DataFrame, out_dir: str) -> None:
    """Write the audit and, as a side output, the dropped rows."""
    audit.write.mode("overwrite").parquet(f"{out_dir}/audit")
    audit.where(F.col("status") == wmk.DROPPED).write.mode("overwrite").parquet(
        f"{out_dir}/dropped")


# ------------------------------------------------------- watermarked counts

def kept_view_counts(behavior: DataFrame, delay_ms: int, *,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Views per (item, hour) kept by a watermark trailing the greatest time by ``delay_ms``."""
    valid = valid_with_prev_max(behavior, rows_per_bucket=rows_per_bucket)
    we = window_end_ms("timestamp", HOUR_S)
    kept = valid.where(is_view()).where(
        wmk.classify(wmk.watermark_ms(delay_ms), we, 0) == wmk.ON_TIME)
    return kept.groupBy("item_id", we.alias("window_end")).agg(
        F.count(F.lit(1)).alias("view_count"))


def hot_items_hourly_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item views with late views dropped by the ascending watermark."""
    return kept_view_counts(user_behavior(spark, tables_dir), ASCENDING_DELAY_MS)


HOT_ITEMS_HOURLY_STREAM_SQL = f"""
WITH v AS ({_PREV_MAX_SQL})
SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
       count(*) AS view_count
FROM v
WHERE behavior = 'pv'
  AND (prev_max IS NULL OR prev_max * 1000 < (floor("timestamp" / 3600) + 1)::BIGINT * 3600000)
GROUP BY 1, 2
"""


def hot_items_top3_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per hour over the watermarked pane counts."""
    panes = hot_items_hourly_watermarked(spark, tables_dir)
    return (top_n_by_count(panes, 3, group=["window_end"], item="item_id", count="view_count")
            .select("window_end", "rank", "item_id", "view_count"))


HOT_ITEMS_TOP3_STREAM_SQL = f"""
WITH c AS ({HOT_ITEMS_HOURLY_STREAM_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id)
               AS rank FROM c)
SELECT window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
"""


def hot_items_bounded_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item views with a watermark five minutes behind the greatest time."""
    return kept_view_counts(user_behavior(spark, tables_dir), BOUNDED_DELAY_MS)


HOT_ITEMS_BOUNDED_WATERMARK_SQL = f"""
WITH v AS ({_PREV_MAX_SQL})
SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
       count(*) AS view_count
FROM v
WHERE behavior = 'pv'
  AND (prev_max IS NULL
       OR prev_max * 1000 - 300000 < (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 - 1)
GROUP BY 1, 2
"""


# ------------------------------------------------------------ late updates

def late_updates(behavior: DataFrame, allowed_lateness_ms: int = LATE_UPDATES_LATENESS_MS, *,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """On-time pane counts plus one re-emitted count per accepted late view."""
    width, rows = scan.measure(behavior.where(in_valid_range("timestamp")), "seq", rows_per_bucket)
    valid = valid_with_prev_max(behavior, width=width, rows=rows)
    we = window_end_ms("timestamp", HOUR_S)
    views = valid.where(is_view()).select(
        "seq", "item_id", we.alias("window_end"),
        wmk.classify(wmk.watermark_ms(ASCENDING_DELAY_MS), we, allowed_lateness_ms)
        .alias("status"))
    panes = scan.deal(views.where(F.col("status") == wmk.ON_TIME).drop("status"), rows, "item_id", "window_end")
    on_time = panes.groupBy("item_id", "window_end").agg(
        F.count(F.lit(1)).alias("on_time_count"), F.max("seq").alias("trigger_seq"))
    late = views.where(F.col("status") == wmk.LATE).select("seq", "item_id", "window_end")
    late_numbered = scan.running(late, [scan.count("late_so_far")], order=["seq"],
                                 keys=["item_id", "window_end"], width=width)
    late_rows = (late_numbered
                 .join(on_time.select("item_id", "window_end", "on_time_count"),
                       ["item_id", "window_end"], "left")
                 .select("item_id", "window_end", F.col("seq").alias("trigger_seq"),
                         F.lit(wmk.LATE).alias("kind"),
                         (F.coalesce(F.col("on_time_count"), F.lit(0)) + F.col("late_so_far"))
                         .alias("view_count")))
    on_time_rows = on_time.select("item_id", "window_end", "trigger_seq",
                                  F.lit(wmk.ON_TIME).alias("kind"),
                                  F.col("on_time_count").alias("view_count"))
    return on_time_rows.unionByName(late_rows)


def hot_items_late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item views emitted on time, then re-emitted per accepted late view."""
    return late_updates(user_behavior(spark, tables_dir))


HOT_ITEMS_LATE_UPDATES_SQL = f"""
WITH v AS ({_PREV_MAX_SQL}),
c AS (SELECT seq, item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
             prev_max * 1000 - 1 AS wm FROM v WHERE behavior = 'pv'),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_end - 1 THEN 'on_time'
                     WHEN wm < window_end - 1 + 600000 THEN 'late' ELSE 'dropped' END AS status
      FROM c),
o AS (SELECT item_id, window_end, count(*) AS n, max(seq) AS trigger_seq FROM k
      WHERE status = 'on_time' GROUP BY 1, 2)
SELECT item_id, window_end, trigger_seq, 'on_time' AS kind, n AS view_count FROM o
UNION ALL
SELECT k.item_id, k.window_end, k.seq, 'late',
       coalesce(o.n, 0) + count(*) OVER (PARTITION BY k.item_id, k.window_end ORDER BY k.seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM k LEFT JOIN o USING (item_id, window_end) WHERE k.status = 'late'
"""


# ------------------------------------------------------------ arrival stats

def arrival_stats(behavior: DataFrame, *, rows_per_bucket: int | None = None) -> DataFrame:
    """Per day of event time: rows, late rows, rows over an hour late, worst lateness."""
    valid = valid_with_prev_max(behavior, rows_per_bucket=rows_per_bucket)
    late = wmk.lateness_seconds()
    return valid.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late > 0, F.lit(1))).alias("late_rows"),
        F.count(F.when(late > DEDUP_LATENESS_S, F.lit(1))).alias("late_over_hour"),
        F.max(late).cast("long").alias("max_lateness"))


def late_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clickstream rows arrived late, and by how much, per event day."""
    return arrival_stats(user_behavior(spark, tables_dir))


LATE_ARRIVAL_STATS_SQL = f"""
WITH v AS ({_PREV_MAX_SQL}),
l AS (SELECT "timestamp", CASE WHEN prev_max - "timestamp" > 0 THEN prev_max - "timestamp"
                               ELSE 0 END AS late FROM v)
SELECT CAST(to_timestamp("timestamp") AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE late > 0) AS late_rows,
       count(*) FILTER (WHERE late > 3600) AS late_over_hour, max(late)::BIGINT AS max_lateness
FROM l GROUP BY 1
"""


# ------------------------------------------------------------ early accuracy

def on_time_accuracy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how close the first emitted view counts and their top three were to the last.

    A pane's first and last emission come from one partial aggregate; the top
    three of both kinds are ranked together, three per task before the shuffle.
    """
    panes = view_counts(spark, tables_dir).groupBy("window_end", "item_id").agg(
        F.min_by("view_count", "seq").alias("on_time"), F.max_by("view_count", "seq").alias("final"))
    sums = panes.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("panes"),
        F.count(F.when(F.col("on_time") != F.col("final"), F.lit(1))).alias("revised_panes"),
        F.sum("on_time").alias("on_time_views"), F.sum("final").alias("final_views"))
    both = panes.select("window_end", "item_id", F.expr("stack(2, 0, on_time, 1, final) AS (kind, view_count)"))
    top = top_n_by_count(both, 3, group=["window_end", "kind"], item="item_id", count="view_count")
    kept = top.groupBy("window_end", "item_id").count().where(F.col("count") == 2).groupBy("window_end").agg(
        F.count(F.lit(1)).cast("int").alias("top3_kept"))
    complete = F.when(F.col("final_views") != 0, F.col("on_time_views") / F.col("final_views"))
    return sums.join(kept, "window_end", "left").select(
        "window_end", "panes", "revised_panes", "on_time_views", "final_views", complete.alias("completeness"),
        F.coalesce("top3_kept", F.lit(0)).alias("top3_kept"))


ON_TIME_ACCURACY_HOURLY_SQL = """
WITH p AS (SELECT window_end, item_id, arg_min(view_count, seq) AS o, arg_max(view_count, seq) AS f
           FROM view_counts GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY o DESC, item_id) AS ro,
             row_number() OVER (PARTITION BY window_end ORDER BY f DESC, item_id) AS rf FROM p)
SELECT window_end, count(*) AS panes, count(*) FILTER (WHERE o <> f) AS revised_panes,
       sum(o)::BIGINT AS on_time_views, sum(f)::BIGINT AS final_views,
       CASE WHEN sum(f) <> 0 THEN sum(o)::DOUBLE / sum(f) END AS completeness,
       (count(*) FILTER (WHERE ro <= 3 AND rf <= 3))::INTEGER AS top3_kept
FROM r GROUP BY 1
"""


# --------------------------------------------------- lateness-bounded dedup

def bounded_dedup(behavior: DataFrame, lateness_s: int = DEDUP_LATENESS_S, *,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Valid rows, minus those too late (an earlier row at least ``lateness_s``
    later), minus replays of an earlier kept row."""
    valid = valid_with_prev_max(behavior, rows_per_bucket=rows_per_bucket)
    on_time = valid.where(F.col(wmk.PREV_MAX).isNull()
                          | ((F.col(wmk.PREV_MAX) - F.col("timestamp")) < lateness_s))
    return first_arrivals(on_time.drop(wmk.PREV_MAX))


def behavior_stream_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays removed from the ordered clickstream with a one-hour lateness bound."""
    return bounded_dedup(user_behavior(spark, tables_dir))


BEHAVIOR_STREAM_DEDUP_SQL = f"""
WITH v AS ({_PREV_MAX_SQL})
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, "timestamp"
FROM v WHERE prev_max IS NULL OR prev_max - "timestamp" < 3600
GROUP BY user_id, item_id, category_id, behavior, "timestamp"
"""


# --------------------------------------------------- lateness-bounded sessions

def bounded_sessions(behavior: DataFrame, lateness_s: int = SESSION_LATENESS_S, *,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Sessions over valid rows not more than ``lateness_s`` behind the greatest earlier time."""
    valid = valid_with_prev_max(behavior, rows_per_bucket=rows_per_bucket)
    kept = valid.where(F.col(wmk.PREV_MAX).isNull()
                       | ((F.col(wmk.PREV_MAX) - F.col("timestamp")) <= lateness_s))
    return sessions_of(kept.drop(wmk.PREV_MAX), rows_per_bucket=rows_per_bucket)


def user_sessions_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sessions over the ordered clickstream with a ten-minute lateness bound."""
    return bounded_sessions(user_behavior(spark, tables_dir))


USER_SESSIONS_STREAM_SQL = f"""
WITH v AS ({_PREV_MAX_SQL}),
k AS (SELECT * FROM v WHERE prev_max IS NULL OR prev_max - "timestamp" <= 600),
r AS (SELECT *, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS p
      FROM k),
n AS (SELECT *, sum(CASE WHEN p IS NULL OR "timestamp" - p > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY "timestamp", seq) AS sno FROM r)
SELECT user_id, make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp((max("timestamp") + 1800) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, sno
"""
