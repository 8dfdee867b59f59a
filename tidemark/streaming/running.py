"""Stream jobs that give rows a running aggregate of their key.

The aggregates so far are the only state, held in Spark's state store (``RunningTotals``).
Each batch is numbered with the prefix scan, which starts from what earlier batches left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.behavior import is_view
from tidemark.functions.text import route_by_length
from tidemark.functions.time import HALF_DAY_S, window_end_ms
from tidemark.operators import scan
from tidemark.plans.firing import FEED_EVERY, PURGE_EVERY, feed_record
from tidemark.plans.words import token_rows
from tidemark.session import new_work_dir
from tidemark.streaming.runner import BatchJob
from tidemark.streaming.state import SCALAR, scalar_state
from tidemark.streaming.totals import RunningTotals


def _longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


# --------------------------------------------------------------- keyed pairs

class RollingSumStream(BatchJob):
    """One row per pair with its key's running sum."""

    OUT = _longs("seq", "key", "value", "running_sum")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.store, "totals", ["key"], {"running_sum": "sum"})
        rows = batch.select("seq", "key", "value", F.col("value").alias("running_sum"))
        self.store.emit(totals.running(rows, batch_id), "rows", batch_id)

    def rows(self) -> DataFrame:
        return self.store.read_out("rows", self.OUT)


def rolling_sum_stream(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Running per-key sums on the pairs read as a stream, one row per pair."""
    job = RollingSumStream(spark, work_dir or new_work_dir(spark, "rolling_sum_stream"))
    job.run_table(tables_dir, "pairs")
    return job.rows()


class RollingReduceStream(BatchJob):
    """One row per pair with the running fold that adds both fields of its key's pairs."""

    OUT = _longs("seq", "key", "key_sum", "value_sum")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.store, "folds", ["key"], {"key_sum": "sum", "value_sum": "sum"})
        rows = batch.select("seq", "key", F.col("key").alias("key_sum"), F.col("value").alias("value_sum"))
        self.store.emit(totals.running(rows, batch_id), "rows", batch_id)

    def rows(self) -> DataFrame:
        return self.store.read_out("rows", self.OUT)


def rolling_reduce_stream(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """The running fold of both fields on the pairs read as a stream, one row per pair."""
    job = RollingReduceStream(spark, work_dir or new_work_dir(spark, "rolling_reduce_stream"))
    job.run_table(tables_dir, "pairs")
    return job.rows()


class RollingMinByStream(BatchJob):
    """One row per pair with the row of its key that holds the least value so far."""

    OUT = _longs("seq", "key", "min_seq", "min_value")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = RunningTotals(self.store, "least", ["key"], {"least": "min"})
        least = F.when(F.col("value").isNotNull(), F.struct("value", F.col("seq").alias("at")))
        found = totals.running(batch.select("seq", "key", least.alias("least")), batch_id)
        self.store.emit(found.select("seq", "key", F.col("least.at").alias("min_seq"),
                                     F.col("least.value").alias("min_value")), "rows", batch_id)

    def rows(self) -> DataFrame:
        return self.store.read_out("rows", self.OUT)


def rolling_min_by_stream(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """For every pair read as a stream, the row of its key with the least value so far."""
    job = RollingMinByStream(spark, work_dir or new_work_dir(spark, "rolling_min_by_stream"))
    job.run_table(tables_dir, "pairs")
    return job.rows()


# --------------------------------------------------------------- short words

class ShortWordStream(BatchJob):
    """Running counts of words under ``short_below`` characters, one row per
    occurrence; longer tokens go to the ``equalFive`` and ``overFive`` outputs."""

    OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                        T.StructField("word", T.StringType()),
                        T.StructField("running_count", T.LongType())])
    SIDE = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                         T.StructField("token", T.StringType()),
                         T.StructField("route", T.StringType())])

    def __init__(self, spark: SparkSession, work_dir: str, short_below: int = 5):
        super().__init__(spark, work_dir)
        self.short_below = short_below

    def process(self, batch: DataFrame, batch_id: int) -> None:
        toks = token_rows(batch, ["seq"]).persist()
        try:
            side = toks.where(F.length("token") >= self.short_below).select(
                "seq", "pos", "token", route_by_length("token", self.short_below).alias("route"))
            self.store.emit(side, "side", batch_id)
            short = toks.where(F.length("token") < self.short_below).select(
                "seq", "pos", F.col("token").alias("word"), F.lit(1).cast("long").alias("running_count"))
            counts = RunningTotals(self.store, "counts", ["word"], {"running_count": "sum"})
            self.store.emit(counts.running(short, batch_id, order=["seq", "pos"]), "rows", batch_id)
        finally:
            toks.unpersist()

    def rows(self) -> DataFrame:
        return self.store.read_out("rows", self.OUT)

    def side(self) -> DataFrame:
        return self.store.read_out("side", self.SIDE)


def short_word_running_count_stream(spark: SparkSession, tables_dir: str,
                                    work_dir: str | None = None) -> DataFrame:
    """Running counts of short words on the text stream, one row per occurrence."""
    job = ShortWordStream(spark, work_dir or new_work_dir(spark, "short_word_running_count_stream"))
    job.run_table(tables_dir, "text_lines")
    return job.rows()


# ------------------------------------------------------------- the view feed

class FeedStream(BatchJob):
    """Every ``every``-th view of the stream reports its item's count in the 12-hour window.

    With ``purge`` a report clears the count, so the next one tells the views since.
    """

    OUT = T.StructType(_longs("seq", "item_id", "window_end", "view_count").fields
                       + [T.StructField("record", T.StringType())])

    def __init__(self, spark: SparkSession, work_dir: str, every: int = FEED_EVERY, purge: bool = False):
        super().__init__(spark, work_dir)
        self.every = every
        self.purge = purge

    def process(self, batch: DataFrame, batch_id: int) -> None:
        views = batch.where(is_view() & F.col("timestamp").isNotNull()).select(
            "seq", "item_id", window_end_ms("timestamp", HALF_DAY_S).alias("window_end"),
            F.lit(1).cast("long").alias("view_count")).persist()
        try:
            before = self.store.load_state("views", batch_id, SCALAR).first()
            before = before["value"] if before else 0
            pane = ["item_id", "window_end"]
            counted = RunningTotals(self.store, "panes", pane, {"view_count": "sum"}).running(views, batch_id)
            numbered = scan.running(counted, [scan.count("number")], order=["seq"],
                                    width=scan.bucket_width(views, "seq"))
            fired = numbered.where(F.pmod(F.col("number") + before, F.lit(self.every)) == 0).drop("number")
            if self.purge:
                fired = fired.withColumn("reported", F.col("view_count")).persist()
                reports = RunningTotals(self.store, "reports", pane, {"reported": "max"}).running(
                    fired, batch_id, inclusive=False)
                since = F.col("view_count") - F.coalesce("reported", F.lit(0))
                self._emit(reports.withColumn("view_count", since), batch_id)
                fired.unpersist()
            else:
                self._emit(fired, batch_id)
            self.store.save_state(scalar_state(self.spark, before + views.count()), "views", batch_id)
        finally:
            views.unpersist()

    def _emit(self, fired: DataFrame, batch_id: int) -> None:
        self.store.emit(fired.withColumn("record", feed_record()).select(*self.OUT.fieldNames()),
                        "records", batch_id)

    def records(self) -> DataFrame:
        return self.store.read_out("records", self.OUT)


def hot_items_feed_stream(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Every sixth view of the stream: the item's running 12-hour count as a record."""
    job = FeedStream(spark, work_dir or new_work_dir(spark, "hot_items_feed_stream"))
    job.run_table(tables_dir, "user_behavior")
    return job.records()


def hot_items_feed_purge_stream(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Every 32nd view of the stream: the pane's views since its last report, then cleared."""
    job = FeedStream(spark, work_dir or new_work_dir(spark, "hot_items_feed_purge_stream"),
                     every=PURGE_EVERY, purge=True)
    job.run_table(tables_dir, "user_behavior")
    return job.records()
