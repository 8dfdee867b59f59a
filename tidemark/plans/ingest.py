"""Loading and validating the clickstream.

* ``behavior_csv_ingest`` turns delivered CSV lines into the typed table,
  quarantining bad lines and loading redelivered lines once.
* ``feed_file_audit`` reports, per delivered file, good, bad and skipped
  lines and how often the file was delivered.
* ``hot_items_from_feed`` is the hot-items job end to end from the feed.
* ``behavior_clean`` keeps rows with a known behaviour and a sane time.
* ``behavior_dedup`` removes replayed events, keeping the first arrival.

Writers (``write_*``) persist results and side outputs; loading into an
existing table is idempotent, keyed by (file_name, line_no), so a rerun or a
redelivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.behavior import KNOWN_BEHAVIORS, is_view, normalized
from tidemark.functions.time import HOUR_S, in_valid_range, window_end_ms
from tidemark.operators.ranking import top_n_by_count
from tidemark.sources import feed as fd
from tidemark.sources.tables import behavior_feed, user_behavior

TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()), T.StructField("behavior", T.StringType()),
    T.StructField("timestamp", T.LongType())])


# ------------------------------------------------------------- csv ingest

def parse_feed(feed: DataFrame) -> DataFrame:
    """Distinct lines of a feed, parsed (one row per (file_name, line_no))."""
    return fd.parse_lines(fd.distinct_lines(feed))


def behavior_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clickstream rows of every good feed line, loaded once per line."""
    return fd.good_rows(parse_feed(behavior_feed(spark, tables_dir)))


BEHAVIOR_CSV_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM behavior_feed),
t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l FROM d),
p AS (SELECT file_name, line_no, l, string_split(l, ',') AS f FROM t
      WHERE replace(replace(l, ' ', ''), chr(9), '') <> ''
        AND l <> 'user_id,item_id,category_id,behavior,timestamp')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS "timestamp"
FROM p
WHERE len(f) = 5
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line parsed in the fixed field order: its status
    (good, bad, skipped), the reason for a bad or skipped line, and the typed
    fields of a good one."""
    parsed = fd.parse_lines(behavior_feed(spark, tables_dir))
    return parsed.select("file_name", "line_no", "status", "reason", *fd.FIELDS)


# Tables of feed lines are partitioned by the date in the name of the delivered file.
DELIVERED = "delivered"


def load_feed(spark: SparkSession, feed: DataFrame, table_path: str,
              quarantine_path: str) -> DataFrame:
    """Append the feed's new good lines to the typed table at ``table_path``.

    Lines already loaded - same (file_name, line_no) - are skipped with an
    anti join over the delivery dates of the feed, so a rerun or a redelivered
    file changes nothing.  Bad lines go to ``quarantine_path`` the same way.
    Returns the typed table.
    """
    parsed = parse_feed(feed).persist()
    try:
        dates = [row[0] for row in parsed.select(_delivered()).distinct().collect()]
        for rows, path in ((fd.good_rows(parsed), table_path), (fd.quarantine(parsed), quarantine_path)):
            _new_lines(spark, rows.withColumn(DELIVERED, _delivered()), path, dates).write.mode(
                "append").partitionBy(DELIVERED).parquet(path)
    finally:
        parsed.unpersist()
    return spark.read.schema(TYPED_SCHEMA).parquet(table_path).select(*TYPED_SCHEMA.fieldNames())


def _delivered() -> Column:
    date = F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(date != "", date).otherwise(F.lit("unknown"))


def _new_lines(spark: SparkSession, rows: DataFrame, path: str, dates: list[str]) -> DataFrame:
    try:
        loaded = spark.read.schema(f"file_name string, line_no long, {DELIVERED} string").parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return rows
        raise
    return rows.join(loaded.where(F.col(DELIVERED).isin(dates)).drop(DELIVERED), ["file_name", "line_no"], "left_anti")


# -------------------------------------------------------------- file audit

def file_audit(feed: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct lines, good, bad, skipped, time range of good lines.

    Copies are first counted per (file_name, line_no) with a partial
    aggregate; the per-file report then reads one row per distinct line.
    """
    per_line = feed.groupBy("file_name", "line_no", "line").agg(
        F.count(F.lit(1)).alias("copies"))
    parsed = fd.parse_lines(per_line)
    st = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(F.lit(0)))
         .cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(st == fd.GOOD, F.lit(1))).alias("good"),
        F.count(F.when(st == fd.BAD, F.lit(1))).alias("bad"),
        F.count(F.when(st == fd.SKIPPED, F.lit(1))).alias("skipped"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: good, bad and skipped lines and how often it was delivered."""
    return file_audit(behavior_feed(spark, tables_dir))


FEED_FILE_AUDIT_SQL = r"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM behavior_feed),
t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l FROM d),
p AS (SELECT file_name, line_no, l, string_split(l, ',') AS f,
             replace(replace(l, ' ', ''), chr(9), '') = ''
               OR l = 'user_id,item_id,category_id,behavior,timestamp' AS skip FROM t),
c AS (SELECT file_name, line_no, skip,
             NOT skip AND len(f) = 5
             AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
             AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
             AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
             AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
               AS good,
             TRY_CAST(f[5] AS BIGINT) AS ts FROM p),
a AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE good) AS good,
             count(*) FILTER (WHERE NOT good AND NOT skip) AS bad,
             count(*) FILTER (WHERE skip) AS skipped,
             min(ts) FILTER (WHERE good) AS min_ts, max(ts) FILTER (WHERE good) AS max_ts
      FROM c GROUP BY 1),
dv AS (SELECT file_name, count(*) FILTER (WHERE line_no = 1) AS deliveries
       FROM behavior_feed GROUP BY 1)
SELECT a.file_name, dv.deliveries, lines, good, bad, skipped, min_ts, max_ts
FROM a JOIN dv USING (file_name)
"""


# ------------------------------------------------------ hot items from feed

def feed_pane_counts(good: DataFrame) -> DataFrame:
    """Views per (item_id, window_end) from typed feed rows, whatever the clock."""
    views = good.where(is_view()).select("item_id", "timestamp")
    return views.groupBy("item_id", window_end_ms("timestamp", HOUR_S).alias("window_end")).agg(
        F.count(F.lit(1)).alias("view_count"))


def hot_items_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per hour, end to end from the delivered CSV lines."""
    good = fd.good_rows(parse_feed(behavior_feed(spark, tables_dir)))
    ranked = top_n_by_count(feed_pane_counts(good), 3, group=["window_end"], item="item_id",
                            count="view_count")
    return ranked.select("window_end", "rank", "item_id", "view_count")


HOT_ITEMS_FROM_FEED_SQL = f"""
WITH g AS ({BEHAVIOR_CSV_INGEST_SQL}),
c AS (SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
             count(*) AS view_count
      FROM g WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id)
               AS rank FROM c)
SELECT window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
"""


def write_feed_results(spark: SparkSession, feed: DataFrame, out_dir: str) -> None:
    """Write the quarantine, pane counts and the ranking as tables below ``out_dir``."""
    parsed = parse_feed(feed).persist()
    try:
        fd.quarantine(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        panes = feed_pane_counts(fd.good_rows(parsed))
        panes.write.mode("overwrite").parquet(f"{out_dir}/pane_counts")
        written = spark.read.parquet(f"{out_dir}/pane_counts")
        top_n_by_count(written, 3, group=["window_end"], item="item_id", count="view_count") \
            .write.mode("overwrite").parquet(f"{out_dir}/top3")
    finally:
        parsed.unpersist()


# ------------------------------------------------------------ clean, dedup

def classify_rows(behavior: DataFrame) -> DataFrame:
    """Add ``norm`` and ``reason`` (null for clean rows) to every row."""
    norm = normalized("behavior")
    ts = F.col("timestamp")
    reason = (F.when(F.col("behavior").isNull(), F.lit("null behavior"))
               .when(~norm.isin(*KNOWN_BEHAVIORS), F.lit("unknown behavior"))
               .when(ts.isNull(), F.lit("null timestamp"))
               .when(~in_valid_range(ts), F.lit("timestamp out of range")))
    return behavior.select("*", norm.alias("norm"), reason.alias("reason"))


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "seq", "user_id", "item_id", "category_id", F.col("norm").alias("behavior"), "timestamp")


def set_aside_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).drop("norm")


def behavior_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clickstream rows: known behaviour (normalised) and a March 2026 time."""
    return clean_rows(classify_rows(user_behavior(spark, tables_dir)))


BEHAVIOR_CLEAN_SQL = """
SELECT seq, user_id, item_id, category_id, lower(trim(behavior, ' ' || chr(9))) AS behavior,
       "timestamp"
FROM user_behavior
WHERE lower(trim(behavior, ' ' || chr(9))) IN ('pv', 'cart', 'fav', 'buy')
  AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
"""


def write_clean(behavior: DataFrame, out_dir: str) -> None:
    """Write the clean table and the set-aside rows with their reason."""
    classified = classify_rows(behavior)
    clean_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/clean")
    set_aside_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/set_aside")


EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "timestamp"]


def first_arrivals(behavior: DataFrame) -> DataFrame:
    """One row per distinct event (nulls equal), the one with the least seq.

    The grouping aggregates partially before the shuffle; replays are rare,
    so each group is tiny.
    """
    return (behavior.groupBy(*EVENT_COLUMNS).agg(F.min("seq").alias("seq"))
            .select("seq", *EVENT_COLUMNS))


def behavior_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clickstream without replayed events, first arrival kept."""
    return first_arrivals(user_behavior(spark, tables_dir))


BEHAVIOR_DEDUP_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, "timestamp"
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, "timestamp"
"""
