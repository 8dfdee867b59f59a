"""Text stream jobs: exactly-once ingest, ingestion stamps, windowed word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import tokens
from tidemark.functions.time import HOUR_S, utc_date_of
from tidemark.operators import emission
from tidemark.session import new_work_dir
from tidemark.sources.streams import stamp_arrival
from tidemark.streaming.runner import BatchJob, greatest_known, ordered_stream
from tidemark.streaming.state import FINAL_BATCH, SCALAR, EventLog, scalar_state

# ------------------------------------------------------------- text ingest

INGESTED = T.StructType([T.StructField("seq", T.LongType()),
                         T.StructField("arrival_ts", T.TimestampType()),
                         T.StructField("channel", T.StringType()),
                         T.StructField("line", T.StringType()),
                         T.StructField("arrival_date", T.DateType())])


def ingest_text(stream: DataFrame, table_path: str, checkpoint: str,
                max_batches: int | None = None) -> None:
    """Append the line stream to a Parquet table partitioned by arrival date.

    Spark's file sink commits each batch's files in its log, so a restart
    from the checkpoint writes every row exactly once.
    """
    out = stream.withColumn("arrival_date", utc_date_of("arrival_ts"))
    writer = (out.writeStream.format("parquet").partitionBy("arrival_date")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(INGESTED).parquet(table_path).select(*INGESTED.fieldNames())


def text_stream_ingest(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """The text line stream ingested exactly once into a date-partitioned table."""
    work = work_dir or new_work_dir(spark, "text_stream_ingest")
    ingest_text(ordered_stream(spark, tables_dir, "text_lines"), f"{work}/table",
                f"{work}/checkpoint")
    return read_ingested(spark, f"{work}/table")


TEXT_STREAM_INGEST_SQL = """
SELECT seq, arrival_ts, channel, line, CAST(arrival_ts AS DATE) AS arrival_date FROM text_lines
"""


# ------------------------------------------------------ windowed word count

WORD_SLOTS = T.StructType([T.StructField("word", T.StringType()),
                           T.StructField("_we_us", T.LongType()),
                           T.StructField("_slot_end_us", T.LongType()),
                           T.StructField("_n", T.LongType()),
                           T.StructField("_first", T.LongType())])
WORD_FIRINGS = T.StructType([T.StructField("word", T.StringType()),
                             T.StructField("window_end", T.LongType()),
                             T.StructField("fire_time", T.LongType()),
                             T.StructField("count", T.LongType()),
                             T.StructField("json", T.StringType())])


def _with_json(fires: DataFrame) -> DataFrame:
    json = F.concat(F.lit('{"count":{"'), F.col("word"), F.lit('":'),
                    F.col("count").cast("string"), F.lit("}}"))
    return fires.select("word", "window_end", "fire_time", "count", json.alias("json"))


class WindowedWordCountStream(BatchJob):
    """Per-word counts in arrival-time windows with early results every interval.

    Lines are stamped on arrival (``arrival_ts``); stamps may run behind.  A
    firing at boundary ``T`` is emitted once the watermark - the greatest stamp
    seen minus ``lateness_ms`` - has passed ``T``.  State holds slot counts of
    windows not yet closed.  No token is dropped: the slot counts of every batch
    are logged by the hour of their window, and a pane that gets a token behind the
    watermark fires its past boundaries again from the log of that hour.  Counts only
    grow, so readers take the greatest count of each firing.
    """

    def __init__(self, spark: SparkSession, work_dir: str, window_ms: int = 60_000,
                 interval_ms: int = 4_000, lateness_ms: int = 10_000):
        super().__init__(spark, work_dir)
        self.window_ms = window_ms
        self.interval_ms = interval_ms
        self.lateness_us = lateness_ms * 1000
        self.log = EventLog(self.store, "slots", WORD_SLOTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        row = self.store.load_state("max_us", batch_id, SCALAR).first()
        carried = None if row is None else row["value"]
        stamped = batch.select(F.unix_micros("arrival_ts").alias("t_us"), "line").persist()
        try:
            toks = stamped.select("t_us", F.explode(tokens("line")).alias("word"))
            new = emission.slot_counts(toks, keys=["word"], t_us="t_us",
                                       window_ms=self.window_ms, interval_ms=self.interval_ms)
            new = new.withColumn("slot", F.floor(F.col("_we_us") / (HOUR_S * 1_000_000))).persist()
            slots = emission.merge_slot_counts(
                self.store.load_state("slots", batch_id, WORD_SLOTS).unionByName(new.drop("slot")),
                ["word"]).persist()
            new_max = greatest_known(carried, stamped.agg(F.max("t_us")).first()[0])
            before = None if carried is None else carried - self.lateness_us
            until = None if new_max is None else new_max - self.lateness_us
            if until is None:
                fires = self.spark.createDataFrame([], WORD_FIRINGS)
                still_open = slots
            else:
                fires = _with_json(emission.fire_slots(slots, keys=["word"],
                                                       interval_ms=self.interval_ms,
                                                       after_us=before, until_us=until))
                still_open = slots.where(F.col("_we_us") > F.lit(until))
            self.log.append(new, batch_id)
            if before is not None:
                late = new.where(F.col("_slot_end_us") <= F.lit(before))
                hours = [row["slot"] for row in late.select("slot").distinct().collect()]
                if hours:
                    fires = fires.unionByName(self._fired_again(late, self.log.read(batch_id, hours), before))
            self.store.emit(fires, "firings", batch_id)
            self.store.save_state(still_open, "slots", batch_id)
            self.store.save_state(scalar_state(self.spark, new_max), "max_us", batch_id)
            slots.unpersist()
            new.unpersist()
        finally:
            stamped.unpersist()

    def _fired_again(self, late: DataFrame, logged: DataFrame, until_us: int) -> DataFrame:
        """All firings up to ``until_us`` of the panes that ``late`` slots belong to."""
        panes = late.select("word", "_we_us").distinct()
        slots = logged.join(panes, ["word", "_we_us"], "left_semi")
        return _with_json(emission.fire_slots(
            emission.merge_slot_counts(slots, ["word"]), keys=["word"],
            interval_ms=self.interval_ms, until_us=until_us))

    def flush(self) -> None:
        """Emit every remaining firing: the input is complete."""
        row = self.store.last_state("max_us", SCALAR).first()
        before = None if row is None or row["value"] is None else row["value"] - self.lateness_us
        slots = self.store.last_state("slots", WORD_SLOTS)
        fires = emission.fire_slots(slots, keys=["word"], interval_ms=self.interval_ms,
                                    after_us=before)
        self.store.emit(_with_json(fires), "firings", FINAL_BATCH)

    def firings(self) -> DataFrame:
        """The latest result of every firing."""
        fired = self.store.read_out("firings", WORD_FIRINGS)
        return _with_json(fired.groupBy("word", "window_end", "fire_time").agg(F.max("count").alias("count")))


def word_count_windowed_stream(spark: SparkSession, tables_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """The windowed word count on the text stream, early results every four seconds."""
    job = WindowedWordCountStream(spark, work_dir or new_work_dir(spark, "word_count_windowed"))
    job.run_table(tables_dir, "text_lines")
    job.flush()
    return job.firings()


# ----------------------------------------------------- ingestion-time stamps

STAMPED = T.StructType([T.StructField("seq", T.LongType()),
                        T.StructField("channel", T.StringType()),
                        T.StructField("line", T.StringType()),
                        T.StructField("arrival_ts", T.TimestampType()),
                        T.StructField("ingested_at", T.TimestampType())])


def line_stream_stamped(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """The text lines read as a stream, each stamped with its ingestion time
    (one stamp per micro-batch), appended exactly once to a file table."""
    work = work_dir or new_work_dir(spark, "line_stream")
    lines = stamp_arrival(ordered_stream(spark, tables_dir, "text_lines"), "ingested_at")
    (lines.select(*STAMPED.fieldNames()).writeStream.format("parquet")
     .option("path", f"{work}/table").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(STAMPED).parquet(f"{work}/table")
