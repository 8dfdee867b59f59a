"""Stream jobs whose result depends on the watermark each row sees.

The watermark a row sees is the greatest event time among earlier valid rows
minus a delay.  Spark's own watermark advances once per micro-batch, so these
jobs classify every row exactly inside ``foreachBatch``, carrying the greatest
time seen.  Open panes and sessions are held in Spark's state store.
``flush`` closes every open window once a bounded input has been read in
full, as the end of the stream does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.behavior import is_view
from tidemark.functions.time import HOUR_S, in_valid_range, window_end_ms
from tidemark.operators import watermark as wmk
from tidemark.operators.ranking import top_n_by_count
from tidemark.operators.sessions import session_sums
from tidemark.plans.ingest import EVENT_COLUMNS, first_arrivals
from tidemark.plans.late_data import (ASCENDING_DELAY_MS, BOUNDED_DELAY_MS, DEDUP_LATENESS_S,
                                      SESSION_LATENESS_S)
from tidemark.session import new_work_dir
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.closing import TIME, ClosingGroups
from tidemark.streaming.runner import (BatchJob, batch_stats, carried_max, greatest_known, with_prev_max_carried)
from tidemark.streaming.state import FINAL_BATCH, scalar_state

SESSION_GAP_S = 1_800

# --------------------------------------------------- watermarked hot items

PANES = T.StructType([T.StructField("item_id", T.LongType()),
                      T.StructField("window_end", T.LongType()),
                      T.StructField("view_count", T.LongType())])
TOP = T.StructType([T.StructField("window_end", T.LongType()),
                    T.StructField("rank", T.IntegerType()),
                    T.StructField("item_id", T.LongType()),
                    T.StructField("view_count", T.LongType())])


def _top3(panes: DataFrame) -> DataFrame:
    return (top_n_by_count(panes, 3, group=["window_end"], item="item_id", count="view_count")
            .select("window_end", "rank", "item_id", "view_count"))


class HourlyViewsStream(BatchJob):
    """Hourly item views under a watermark ``delay_ms`` behind the greatest time.

    Each pane is emitted once, when the watermark passes its window; with
    ``rank`` each closed window's top three are emitted too.  Rows outside
    the valid time range are written to the ``set_aside`` output.
    """

    def __init__(self, spark: SparkSession, work_dir: str, delay_ms: int = ASCENDING_DELAY_MS,
                 rank: bool = False):
        super().__init__(spark, work_dir)
        self.delay_ms = delay_ms
        self.rank = rank
        # A window's last millisecond decides whether it is closed.
        self.open = ClosingGroups(self.store, "panes", key="item_id", window=F.window(TIME, f"{HOUR_S} seconds"),
                                  sums=["view_count"], delay_ms=delay_ms - 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carried = carried_max(self.store, batch_id)
            valid = batch.where(in_valid_range("timestamp"))
            self.store.emit(batch.where(~in_valid_range("timestamp")), "set_aside", batch_id)
            width, batch_max = batch_stats(valid)
            with_prev = with_prev_max_carried(valid, carried, width)
            we = window_end_ms("timestamp", HOUR_S)
            kept = with_prev.where(is_view()).where(
                wmk.classify(wmk.watermark_ms(self.delay_ms), we, 0) == wmk.ON_TIME)
            new = kept.groupBy("item_id", we.alias("window_end")).agg(
                F.count(F.lit(1)).alias("view_count"))
            new_max = greatest_known(carried, batch_max)
            start = F.timestamp_millis(F.col("window_end") - HOUR_S * 1000)
            self.open.add(new.withColumn(TIME, start), new_max, batch_id, self._emit)
            self.store.save_state(scalar_state(self.spark, new_max), "max_ts", batch_id)
        finally:
            batch.unpersist()

    def _emit(self, closed: DataFrame, number: int | str) -> None:
        panes = closed.select("item_id", (F.col("end") * 1000).alias("window_end"), "view_count").persist()
        self.store.emit(panes, "panes", number)
        if self.rank:
            self.store.emit(_top3(panes), "top3", number)
        panes.unpersist()

    def flush(self) -> None:
        """Report every open window: the input is complete."""
        still_open = self.open.still_open()
        if still_open is not None:
            self._emit(still_open, FINAL_BATCH)

    def panes(self) -> DataFrame:
        return self.store.read_out("panes", PANES)

    def top3(self) -> DataFrame:
        return self.store.read_out("top3", TOP)


def hot_items_hourly_stream(spark: SparkSession, tables_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Hourly item views on the clickstream read as a stream, ascending watermark."""
    job = HourlyViewsStream(spark, work_dir or new_work_dir(spark, "hot_items_hourly_stream"))
    job.run_table(tables_dir, "user_behavior")
    job.flush()
    return job.panes()


def hot_items_top3_stream(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Top three items per hour on the stream, each window ranked once when it closes."""
    job = HourlyViewsStream(spark, work_dir or new_work_dir(spark, "hot_items_top3_stream"), rank=True)
    job.run_table(tables_dir, "user_behavior")
    job.flush()
    return job.top3()


# ------------------------------------------------------------- stream dedup

EVENTS = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("item_id", T.LongType()),
                       T.StructField("category_id", T.IntegerType()),
                       T.StructField("behavior", T.StringType()),
                       T.StructField("timestamp", T.LongType())])
BEHAVIOR = SCHEMAS["user_behavior"]


def _same_event(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for c in EVENT_COLUMNS:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


SEEN = T.StructType(EVENTS.fields + [T.StructField("batch_id", T.LongType()),
                                     T.StructField("hour", T.LongType())])


class DedupStream(BatchJob):
    """Drops too-late rows and replays of an earlier kept event.

    Each batch writes only the events it keeps, once, under
    ``seen/batch_id=<n>/hour=<event hour>``.  A batch reads the events kept by
    earlier batches in the hours a replay could still match - a row is kept
    only within ``lateness_s`` of the greatest time, and a replay has the same
    time as its event - so partition pruning bounds the read by the lateness
    horizon and nothing is ever rewritten.  A replayed batch skips its own
    earlier attempt (``batch_id < n``) and overwrites it.
    """

    def __init__(self, spark: SparkSession, work_dir: str, lateness_s: int = DEDUP_LATENESS_S):
        super().__init__(spark, work_dir)
        self.lateness_s = lateness_s

    @property
    def seen_root(self) -> str:
        return f"{self.store.root}/seen"

    def remembered(self, batch_id: int, carried: int | None) -> DataFrame:
        """Events kept by earlier batches that a row of this batch could repeat."""
        try:
            seen = self.spark.read.schema(SEEN).parquet(self.seen_root)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], EVENTS)
        seen = seen.where(F.col("batch_id") < F.lit(batch_id))
        if carried is not None:
            seen = seen.where(F.col("hour") >= F.lit((carried - self.lateness_s) // HOUR_S))
        return seen.select(*EVENT_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carried = carried_max(self.store, batch_id)
            valid = batch.where(in_valid_range("timestamp"))
            self.store.emit(batch.where(~in_valid_range("timestamp")), "set_aside", batch_id)
            width, batch_max = batch_stats(valid)
            with_prev = with_prev_max_carried(valid, carried, width)
            in_time = with_prev.where(
                F.col(wmk.PREV_MAX).isNull()
                | ((F.col(wmk.PREV_MAX) - F.col("timestamp")) < self.lateness_s))
            firsts = first_arrivals(in_time.drop(wmk.PREV_MAX)).alias("n")
            seen = self.remembered(batch_id, carried).alias("s")
            fresh = firsts.join(seen, _same_event(firsts, seen), "left_anti").persist()
            self.store.emit(fresh.select(*BEHAVIOR.fieldNames()), "kept", batch_id)
            ts = F.col("timestamp")
            (fresh.select(*EVENT_COLUMNS)
             .withColumn("hour", ((ts - F.pmod(ts, F.lit(HOUR_S))) / F.lit(HOUR_S)).cast("long"))
             .write.mode("overwrite").partitionBy("hour")
             .parquet(f"{self.seen_root}/batch_id={batch_id}"))
            new_max = greatest_known(carried, batch_max)
            self.store.save_state(scalar_state(self.spark, new_max), "max_ts", batch_id)
            fresh.unpersist()
        finally:
            batch.unpersist()

    def kept(self) -> DataFrame:
        return self.store.read_out("kept", BEHAVIOR)


def behavior_stream_dedup(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Replayed events dropped from the clickstream stream, one-hour lateness bound."""
    job = DedupStream(spark, work_dir or new_work_dir(spark, "behavior_stream_dedup"))
    job.run_table(tables_dir, "user_behavior")
    return job.kept()


# ---------------------------------------------------------- stream sessions

SESSIONS = T.StructType([T.StructField("user_id", T.LongType()),
                         T.StructField("session_start", T.TimestampType()),
                         T.StructField("session_end", T.TimestampType()),
                         T.StructField("events", T.LongType()),
                         T.StructField("views", T.LongType()),
                         T.StructField("buys", T.LongType())])


def _session_rows(sessions: DataFrame, gap_s: int) -> DataFrame:
    return sessions.select("user_id", F.timestamp_seconds("start").alias("session_start"),
                           F.timestamp_seconds(F.col("last") + F.lit(gap_s)).alias("session_end"),
                           "events", "views", "buys")


class SessionStream(BatchJob):
    """Gap sessions per user; a session is emitted once no in-time row can reach it."""

    def __init__(self, spark: SparkSession, work_dir: str, gap_s: int = SESSION_GAP_S,
                 lateness_s: int = SESSION_LATENESS_S):
        super().__init__(spark, work_dir)
        self.gap_s = gap_s
        self.lateness_s = lateness_s
        # What a batch found of a session reaches from its first row to a gap after its last.
        reach = F.concat((F.col("last") - F.unix_seconds(TIME) + gap_s).cast("string"), F.lit(" seconds"))
        self.open = ClosingGroups(self.store, "sessions", key="user_id", window=F.session_window(TIME, reach),
                                  sums=["events", "views", "buys"], greatest=["last"], delay_ms=lateness_s * 1000 + 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carried = carried_max(self.store, batch_id)
            valid = batch.where(in_valid_range("timestamp"))
            self.store.emit(batch.where(~in_valid_range("timestamp")), "set_aside", batch_id)
            width, batch_max = batch_stats(valid)
            with_prev = with_prev_max_carried(valid, carried, width)
            kept = with_prev.where(
                F.col(wmk.PREV_MAX).isNull()
                | ((F.col(wmk.PREV_MAX) - F.col("timestamp")) <= self.lateness_s))
            sums = {"events": F.lit(1), "views": is_view().cast("long"), "buys": (F.col("behavior") == "buy").cast("long")}
            found = session_sums(kept, sums, user="user_id", ts="timestamp", gap_seconds=self.gap_s)
            sessions = found.select("user_id", F.timestamp_seconds("first_ts").alias(TIME), F.col("last_ts").alias("last"), *sums)
            new_max = greatest_known(carried, batch_max)
            self.open.add(sessions, new_max, batch_id, self._emit)
            self.store.save_state(scalar_state(self.spark, new_max), "max_ts", batch_id)
        finally:
            batch.unpersist()

    def _emit(self, closed: DataFrame, number: int | str) -> None:
        self.store.emit(_session_rows(closed, self.gap_s), "sessions", number)

    def flush(self) -> None:
        """Report every open session: the input is complete."""
        still_open = self.open.still_open()
        if still_open is not None:
            self._emit(still_open, FINAL_BATCH)

    def sessions(self) -> DataFrame:
        return self.store.read_out("sessions", SESSIONS)


def user_sessions_stream(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """User sessions on the clickstream stream with a ten-minute lateness bound."""
    job = SessionStream(spark, work_dir or new_work_dir(spark, "user_sessions_stream"))
    job.run_table(tables_dir, "user_behavior")
    job.flush()
    return job.sessions()


def hot_items_bounded_watermark_stream(spark: SparkSession, tables_dir: str,
                                       work_dir: str | None = None) -> DataFrame:
    """Hourly item views on the stream with a watermark five minutes behind."""
    job = HourlyViewsStream(spark, work_dir or new_work_dir(spark, "hot_items_bounded_watermark"),
                         delay_ms=BOUNDED_DELAY_MS)
    job.run_table(tables_dir, "user_behavior")
    job.flush()
    return job.panes()
