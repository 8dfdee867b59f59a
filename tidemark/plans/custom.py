"""User functions on the clickstream and text stream, and keyed merges (upserts).

The user-function jobs show the extension points with hot-item and word
logic written as user code: a vectorised row map / filter / key function, a
one-to-many line splitter that tags its outputs, and a mergeable accumulator
per key and event-time window with a finishing function.

The merge jobs keep tables keyed by (user, item), (item, window) or user up
to date from increments.  Each merge is a pure function of the current table
and the increment that picks a winner by a total order (latest time, then
latest seq) or replaces an increment by its key, so applying the same
increment twice, or increments in any batches, gives the same table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.behavior import BUY, CART, FAV, VIEW, is_known, valid_known
from tidemark.functions.time import HOUR_S, utc_day, window_end_ms
from tidemark.operators import udf
from tidemark.operators.ranking import top_n_by_count
from tidemark.session import new_work_dir
from tidemark.sources.tables import text_lines, user_behavior, view_counts
from tidemark.streaming.state import newest_snapshot


# ------------------------------------------------------------ user functions

MAPPED = T.StructType([T.StructField("seq", T.LongType()),
                       T.StructField("item_id", T.LongType()),
                       T.StructField("window_end", T.LongType()),
                       T.StructField("behavior", T.StringType())])


def _normalise_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user map: trimmed, lower-cased behaviour and the hour's end in ms, if it has a time."""
    ts = pdf["timestamp"].astype("Int64")
    return pd.DataFrame({
        "seq": pdf["seq"], "item_id": pdf["item_id"],
        "window_end": (ts - ts % HOUR_S + HOUR_S) * 1000,
        "behavior": pdf["behavior"].str.strip(" \t").str.lower(),
    })


def _is_view_batch(pdf: pd.DataFrame) -> pd.Series:
    """A user predicate: the row is a view."""
    return pdf["behavior"] == VIEW


def _item_bucket(pdf: pd.DataFrame) -> pd.Series:
    """A user key function: one of 64 item buckets."""
    return (pdf["item_id"] % 64).astype("int64")


def custom_row_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User map, filter and key functions applied to every clickstream row."""
    rows = user_behavior(spark, tables_dir)
    mapped = udf.map_rows(rows, _normalise_batch, MAPPED)
    views = udf.filter_rows(mapped, _is_view_batch)
    return udf.key_rows(views, _item_bucket)


FLAT_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                         T.StructField("word", T.StringType()), T.StructField("tag", T.StringType())])


def _split_and_tag(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user flat map: words of each line, tagged 'short', 'five' or 'long'."""
    words = (pdf["line"].fillna("").str.lower().str.findall(r"[a-z0-9_]+"))
    exploded = pd.DataFrame({"seq": pdf["seq"], "word": words}).explode("word").dropna()
    exploded["pos"] = exploded.groupby(level=0).cumcount() + 1
    n = exploded["word"].str.len()
    exploded["tag"] = n.map(lambda k: "short" if k < 5 else ("five" if k == 5 else "long"))
    return exploded[["seq", "pos", "word", "tag"]].astype({"pos": "int32"})


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user one-to-many function over every text line, outputs tagged for side streams."""
    return udf.flat_map(text_lines(spark, tables_dir).select("seq", "line"), _split_and_tag,
                        FLAT_OUT)


def _count_behaviors(pdf: pd.DataFrame) -> dict:
    return {str(k): int(v) for k, v in pdf["behavior"].value_counts().items()}


def _merge_counts(a: dict, b: dict) -> dict:
    out = dict(a)
    for k, v in b.items():
        out[k] = out.get(k, 0) + v
    return out


def _count_behaviors_by_group(pdf: pd.DataFrame, keys: list[str]):
    sizes = pdf.groupby(keys + ["behavior"], dropna=False, sort=False).size()
    out: dict[tuple, dict] = {}
    for idx, n in sizes.items():
        out.setdefault(tuple(idx[:-1]), {})[str(idx[-1])] = int(n)
    return out.items()


BEHAVIOR_MIX = udf.Accumulator(partial=_count_behaviors, merge=_merge_counts,
                               result=lambda state: state,
                               partial_by_group=_count_behaviors_by_group)


def _as_record(group: dict, counts: dict) -> str:
    """Per-window finisher: the window end and the behaviour counts as JSON."""
    return json.dumps({"window_end": int(group["window_end"]),
                       "count": dict(sorted(counts.items()))}, separators=(",", ":"))


def custom_window_accumulator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user mergeable accumulator (behaviour counts) per item and event hour."""
    rows = user_behavior(spark, tables_dir).where(valid_known()).select(
        "item_id", window_end_ms("timestamp", HOUR_S).alias("window_end"), "behavior")
    return udf.accumulate(rows, BEHAVIOR_MIX, keys=["item_id", "window_end"], finish=_as_record)


# -------------------------------------------------------------------- merges

def latest_state(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert: per (user, item), the row with the greatest (timestamp, seq) of
    the current state and the increment together."""
    return latest_of(current.unionByName(increment))


def latest_of(rows: DataFrame) -> DataFrame:
    """Per (user, item), the row with the greatest (timestamp, seq)."""
    best = rows.groupBy("user_id", "item_id").agg(
        F.max(F.struct("timestamp", "seq", "behavior")).alias("b"))
    return best.select("user_id", "item_id", F.col("b.behavior").alias("behavior"),
                       F.col("b.timestamp").alias("timestamp"), F.col("b.seq").alias("seq"))


USER_ITEM_STATE = T.StructType([T.StructField("user_id", T.LongType()),
                                T.StructField("item_id", T.LongType()),
                                T.StructField("behavior", T.StringType()),
                                T.StructField("timestamp", T.LongType()),
                                T.StructField("seq", T.LongType())])


def user_item_state_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Latest known behaviour per user and item; late older events never overwrite."""
    rows = user_behavior(spark, tables_dir).where(is_known() & F.col("timestamp").isNotNull())
    return upsert_table(spark, table_dir or new_work_dir(spark, "user_item_state"),
                        rows.select(*USER_ITEM_STATE.fieldNames()), latest_state, USER_ITEM_STATE)


USER_ITEM_STATE_MERGE_SQL = """
SELECT user_id, item_id, arg_max(behavior, ("timestamp", seq)) AS behavior,
       max("timestamp") AS "timestamp", arg_max(seq, ("timestamp", seq)) AS seq
FROM user_behavior
WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def daily_increments(rows: DataFrame) -> DataFrame:
    """Per (user, day): behaviour counts and the day's first and last time."""
    return rows.groupBy("user_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.when(F.col("behavior") == VIEW, 1)).alias("views"),
        F.count(F.when(F.col("behavior") == CART, 1)).alias("carts"),
        F.count(F.when(F.col("behavior") == FAV, 1)).alias("favs"),
        F.count(F.when(F.col("behavior") == BUY, 1)).alias("buys"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def merge_increments(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert daily increments keyed by (user, day): an increment for a day
    already held replaces it, so merging a day twice changes nothing."""
    kept = current.join(increment.select("user_id", "day"), ["user_id", "day"], "left_anti")
    return kept.unionByName(increment)


def merge_days(increments: DataFrame, table_root: str) -> DataFrame:
    """Write increments into a table partitioned by day; each replaces its own day only."""
    (increments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_root))
    return increments.sparkSession.read.schema(increments.schema).parquet(table_root)


def profiles(increments: DataFrame) -> DataFrame:
    """Per-user totals from the merged daily increments."""
    return increments.groupBy("user_id").agg(
        F.sum("views").cast("long").alias("views"), F.sum("carts").cast("long").alias("carts"),
        F.sum("favs").cast("long").alias("favs"), F.sum("buys").cast("long").alias("buys"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).cast("int").alias("active_days"))


def user_profile_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per-user activity totals after merging every day's increment."""
    rows = user_behavior(spark, tables_dir).where(valid_known())
    return profiles(merge_days(daily_increments(rows), table_dir or new_work_dir(spark, "user_days")))


USER_PROFILE_UPSERT_SQL = """
SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT CAST(to_timestamp("timestamp") AS DATE))::INTEGER AS active_days
FROM user_behavior
WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
  AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
GROUP BY 1
"""


def latest_panes(current: DataFrame, emissions: DataFrame) -> DataFrame:
    """Upsert: per (item, window), the emission with the greatest seq of the
    current table and the new emissions together."""
    held = current.withColumnRenamed("last_seq", "seq")
    return latest_pane_of(held.unionByName(emissions.select(held.columns)))


def latest_pane_of(rows: DataFrame) -> DataFrame:
    """Per (item, window), the emission with the greatest seq (copies are identical)."""
    best = rows.groupBy("item_id", "window_end").agg(
        F.max(F.struct("seq", "view_count")).alias("b"))
    return best.select("item_id", "window_end", F.col("b.view_count").alias("view_count"),
                       F.col("b.seq").alias("last_seq"))


LATEST_PANES = T.StructType([T.StructField("item_id", T.LongType()),
                             T.StructField("window_end", T.LongType()),
                             T.StructField("view_count", T.LongType()),
                             T.StructField("last_seq", T.LongType())])


def view_count_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The latest pane count of each item and hour from re-emitted pane counts."""
    emissions = view_counts(spark, tables_dir).select("seq", "item_id", "window_end",
                                                      "view_count")
    return upsert_table(spark, table_dir or new_work_dir(spark, "view_counts"), emissions, latest_panes, LATEST_PANES)


VIEW_COUNT_UPSERT_SQL = """
SELECT item_id, window_end, arg_max(view_count, seq) AS view_count, max(seq) AS last_seq
FROM view_counts GROUP BY 1, 2
"""


def view_counts_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per hourly window from the merged latest pane counts."""
    panes = view_count_upsert(spark, tables_dir)
    return (top_n_by_count(panes, 3, group=["window_end"], item="item_id", count="view_count")
            .select("window_end", "rank", "item_id", "view_count"))


VIEW_COUNTS_TOP_N_SQL = f"""
WITH p AS ({VIEW_COUNT_UPSERT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id)
               AS rank FROM p)
SELECT window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
"""


def upsert_table(spark: SparkSession, table_root: str, increment: DataFrame,
                 merge, schema: T.StructType) -> DataFrame:
    """Merge ``increment`` into the newest snapshot below ``table_root`` and write
    the result as the next snapshot (``version=<n>``); returns the new table.

    Snapshots are immutable, so a reader never sees a half-written merge and
    a failed merge leaves the previous version in place.
    """
    newest = newest_snapshot(spark, table_root, "version")
    if newest is None:
        current = spark.createDataFrame([], schema)
        nxt = 0
    else:
        current = spark.read.schema(schema).parquet(f"{table_root}/version={newest}")
        nxt = newest + 1
    merge(current, increment).write.mode("overwrite").parquet(f"{table_root}/version={nxt}")
    return spark.read.schema(schema).parquet(f"{table_root}/version={nxt}")
