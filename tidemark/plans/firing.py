"""Jobs defined by when their windows emit: every n-th row, purging, periodic, delayed.

Each is the exact batch form of a streaming trigger policy on the ordered
clickstream or text stream.  Row positions come from the bucketed prefix
scan; counts are aggregated before any expansion to firing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.behavior import is_view
from tidemark.functions.time import HALF_DAY_S, HOUR_S, WEEK_S, window_end_ms
from tidemark.functions.text import tokens
from tidemark.operators import emission, scan
from tidemark.sources.tables import text_lines, user_behavior

FEED_EVERY = 6
PURGE_EVERY = 32


def feed_record(item: str = "item_id", count: str = "view_count", end: str = "window_end"):
    """'item:<id>, count:<n>,<window_end>', the feed's printed record."""
    return F.concat(F.lit("item:"), F.col(item).cast("string"), F.lit(", count:"),
                    F.col(count).cast("string"), F.lit(","), F.col(end).cast("string"))


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    behavior = user_behavior(spark, tables_dir)
    return behavior.where(is_view() & F.col("timestamp").isNotNull()).select(
        "seq", "item_id", "timestamp")


# ------------------------------------------------------- per-pane counting

def behavior_every_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per behaviour and 12-hour window, the running row count on every sixth pane row."""
    rows = user_behavior(spark, tables_dir).where(
        F.col("behavior").isNotNull() & F.col("timestamp").isNotNull())
    panes = rows.select("seq", "behavior", window_end_ms("timestamp", HALF_DAY_S)
                        .alias("window_end"))
    fired = emission.every_n(panes, FEED_EVERY, pane=["behavior", "window_end"])
    return fired.select("behavior", "window_end", "seq", "count")


BEHAVIOR_EVERY_N_SQL = """
WITH p AS (
  SELECT seq, behavior, (floor("timestamp" / 43200) + 1)::BIGINT * 43200000 AS window_end,
         row_number() OVER (PARTITION BY behavior, (floor("timestamp" / 43200) + 1)::BIGINT
                            ORDER BY seq) AS i
  FROM user_behavior WHERE behavior IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT behavior, window_end, seq, i AS count FROM p WHERE i % 6 = 0
"""


def behavior_every_n_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per behaviour and 7-day window, every 32 pane rows: the chunk's span and users."""
    rows = user_behavior(spark, tables_dir).where(
        F.col("behavior").isNotNull() & F.col("timestamp").isNotNull())
    panes = rows.select("seq", "behavior", "user_id",
                        window_end_ms("timestamp", WEEK_S).alias("window_end"))
    fired = emission.every_n_purge(panes, PURGE_EVERY, pane=["behavior", "window_end"],
                                   distinct_of="user_id")
    return fired.select("behavior", "window_end", "seq", "first_seq", "count",
                        F.col("distinct").alias("users"))


BEHAVIOR_EVERY_N_PURGE_SQL = """
WITH p AS (
  SELECT seq, behavior, user_id,
         (floor("timestamp" / 604800) + 1)::BIGINT * 604800000 AS window_end,
         row_number() OVER (PARTITION BY behavior, (floor("timestamp" / 604800) + 1)::BIGINT
                            ORDER BY seq) AS i
  FROM user_behavior WHERE behavior IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (
  SELECT behavior, window_end, (i - 1) // 32 AS chunk, max(seq) AS seq, min(seq) AS first_seq,
         count(*) AS count, count(DISTINCT user_id) AS users
  FROM p GROUP BY 1, 2, 3)
SELECT behavior, window_end, seq, first_seq, count, users FROM c WHERE count = 32
"""


# ------------------------------------------------ global counting (the feed)

def _numbered_views(views: DataFrame, size_seconds: int, *,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Views with their global position ``g`` and position within their pane ``i``."""
    with_end = views.withColumn("window_end", window_end_ms("timestamp", size_seconds))
    width, rows = scan.measure(views, "seq", rows_per_bucket)
    numbered = scan.running(with_end, [scan.count("g")], order=["seq"], width=width, rows=rows)
    return scan.running(numbered, [scan.count("view_count")], order=["seq"],
                        keys=["item_id", "window_end"], width=width, rows=rows)


def feed_every_n(views: DataFrame, n: int = FEED_EVERY, *,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """On every n-th view overall, that view's pane count so far in its 12-hour window."""
    numbered = _numbered_views(views, HALF_DAY_S, rows_per_bucket=rows_per_bucket)
    fired = numbered.where(F.pmod(F.col("g"), F.lit(n)) == 0)
    return fired.select("seq", "item_id", "window_end", "view_count",
                        feed_record().alias("record"))


def hot_items_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sixth view of the stream: the item's running 12-hour count as a record."""
    return feed_every_n(_views(spark, tables_dir))


_NUMBERED_VIEWS_SQL = """
  SELECT seq, item_id, (floor("timestamp" / 43200) + 1)::BIGINT * 43200000 AS window_end,
         row_number() OVER (ORDER BY seq) AS g,
         row_number() OVER (PARTITION BY item_id, (floor("timestamp" / 43200) + 1)::BIGINT
                            ORDER BY seq) AS i
  FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL
"""

HOT_ITEMS_FEED_SQL = f"""
WITH v AS ({_NUMBERED_VIEWS_SQL})
SELECT seq, item_id, window_end, i AS view_count,
       'item:' || item_id || ', count:' || i || ',' || window_end AS record
FROM v WHERE g % 6 = 0
"""


def feed_every_n_purge(views: DataFrame, n: int = PURGE_EVERY, *,
                       rows_per_bucket: int | None = None) -> DataFrame:
    """On every n-th view overall, the views of that pane since its previous firing."""
    numbered = _numbered_views(views, HALF_DAY_S, rows_per_bucket=rows_per_bucket)
    fired = numbered.where(F.pmod(F.col("g"), F.lit(n)) == 0)
    # Firings are a 1/n sample of the views, so buckets n times as wide hold
    # as many rows as the view buckets did.
    width = scan.bucket_width(views, "seq", rows_per_bucket) * n
    prev = scan.running(fired, [scan.maximum("_prev", F.col("view_count"))], order=["seq"],
                        keys=["item_id", "window_end"], inclusive=False, width=width)
    since = (F.col("view_count") - F.coalesce(F.col("_prev"), F.lit(0))).alias("view_count")
    out = prev.select("seq", "item_id", "window_end", since)
    return out.select("seq", "item_id", "window_end", "view_count",
                      feed_record().alias("record"))


def hot_items_feed_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 32nd view of the stream: the pane's views since its last firing, then cleared."""
    return feed_every_n_purge(_views(spark, tables_dir))


HOT_ITEMS_FEED_PURGE_SQL = f"""
WITH v AS ({_NUMBERED_VIEWS_SQL}),
f AS (SELECT *, i - coalesce(lag(i) OVER (PARTITION BY item_id, window_end ORDER BY seq), 0)
                  AS view_count
      FROM v WHERE g % 32 = 0)
SELECT seq, item_id, window_end, view_count,
       'item:' || item_id || ', count:' || view_count || ',' || window_end AS record
FROM f
"""


# ------------------------------------------------------------ timed firing

def item_count_delay_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item views fired two seconds of event time after every sixth pane view."""
    views = _views(spark, tables_dir).select(
        "seq", "item_id", window_end_ms("timestamp", HOUR_S).alias("window_end"),
        (F.col("timestamp") * 1000).alias("t"))
    return emission.count_delay(views, FEED_EVERY, pane=["item_id"], window_end="window_end",
                                t_ms="t", delay_ms=2_000)


ITEM_COUNT_DELAY_FIRE_SQL = """
WITH v AS (
  SELECT seq, item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         "timestamp" * 1000 AS t
  FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY item_id, window_end ORDER BY seq) AS i FROM v),
d AS (SELECT DISTINCT item_id, window_end, t + 2000 AS deadline FROM n
      WHERE i % 6 = 0 AND t + 2000 < window_end)
SELECT d.item_id, d.window_end, d.deadline, count(*) AS view_count
FROM d JOIN v ON v.item_id = d.item_id AND v.window_end = d.window_end AND v.t <= d.deadline
GROUP BY 1, 2, 3
"""


def hot_items_early_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item views at every ten-minute boundary and once more at window close."""
    views = _views(spark, tables_dir).select(
        "item_id", (F.col("timestamp") * 1_000_000).alias("t_us"))
    out = emission.periodic(views, keys=["item_id"], t_us="t_us", window_ms=HOUR_S * 1000,
                            interval_ms=600_000)
    return out.select("item_id", "window_end", "fire_time", F.col("count").alias("view_count"))


HOT_ITEMS_EARLY_RESULTS_SQL = """
WITH v AS (
  SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
         "timestamp" * 1000 AS t
  FROM user_behavior WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
p AS (SELECT item_id, window_end, min(t) AS first FROM v GROUP BY 1, 2),
f AS (SELECT item_id, window_end, unnest(generate_series(
             (first // 600000 + 1) * 600000, window_end, 600000)) AS fire_time FROM p)
SELECT f.item_id, f.window_end, f.fire_time, count(*) AS view_count
FROM f JOIN v ON v.item_id = f.item_id AND v.window_end = f.window_end
 AND (v.t < f.fire_time OR f.fire_time = f.window_end)
GROUP BY 1, 2, 3
"""


def word_count_windowed_batch(lines: DataFrame) -> DataFrame:
    """Per-word counts in 60-second arrival windows, every four seconds and at close, as JSON."""
    toks = lines.select(F.unix_micros("arrival_ts").alias("t_us"),
                        F.explode(tokens("line")).alias("word"))
    out = emission.periodic(toks, keys=["word"], t_us="t_us", window_ms=60_000,
                            interval_ms=4_000)
    json = F.concat(F.lit('{"count":{"'), F.col("word"), F.lit('":'),
                    F.col("count").cast("string"), F.lit("}}"))
    return out.select("word", "window_end", "fire_time", "count", json.alias("json"))


def word_count_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming word count's firings, computed over the whole text table."""
    return word_count_windowed_batch(text_lines(spark, tables_dir))


WORD_COUNT_WINDOWED_SQL = """
WITH v AS (
  SELECT unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+'))
           AS word, epoch_us(arrival_ts) AS t
  FROM text_lines),
w AS (SELECT word, t, (t // 60000000 + 1) * 60000 AS window_end FROM v),
p AS (SELECT word, window_end, min(t) AS first FROM w GROUP BY 1, 2),
f AS (SELECT word, window_end, unnest(generate_series(
             (first // 4000000 + 1) * 4000, window_end, 4000)) AS fire_time FROM p)
SELECT f.word, f.window_end, f.fire_time, count(*) AS count,
       '{"count":{"' || f.word || '":' || count(*) || '}}' AS json
FROM f JOIN w ON w.word = f.word AND w.window_end = f.window_end
 AND (w.t < f.fire_time * 1000 OR f.fire_time = f.window_end)
GROUP BY 1, 2, 3
"""
