"""Running foreachBatch stream jobs over tables read as ordered streams.

Sources are folders of Parquet files read with ``readStream``; files are
delivered in order, each micro-batch in ``seq`` order.  A job processes each
micro-batch with the same exact operators as the batch jobs, carrying a small
state between batches in per-batch snapshots (see ``streaming.state``).
Outputs are written per batch id and replace an earlier attempt of the same
batch, so a stop and restart from the checkpoint neither loses nor repeats a
row.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.operators import scan
from tidemark.operators import watermark as wmk
from tidemark.session import start_with_state_partitions
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.state import SCALAR, BatchStore, newest_snapshot, path_exists

# ------------------------------------------------------------------ plumbing

# Files in a micro-batch, at most.
FILES_PER_BATCH = 200


def ordered_stream(spark: SparkSession, source_dir: str, table: str,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a table in delivery order of its files.

    The table is ``<table>*.parquet`` in ``source_dir``: files, or folders of part files.
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{source_dir.rstrip('/')}/{table}*.parquet"))


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, max_batches: int | None = None) -> None:
    """Process everything available now (or at most ``max_batches`` batches), then stop."""
    wait_for(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), max_batches)


def wait_for(writer: DataStreamWriter, max_batches: int | None = None,
             start: Callable[[DataStreamWriter], StreamingQuery] = DataStreamWriter.start) -> None:
    """Run a stream over everything available now (or at most ``max_batches`` batches), then stop it."""
    if max_batches is None:
        start(writer.trigger(availableNow=True)).awaitTermination()
        return
    query = start(writer.trigger(processingTime="0 seconds"))
    try:
        while True:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches or not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stateful(spark: SparkSession, writer: DataStreamWriter, max_batches: int | None = None,
                 state_partitions: int | None = None) -> None:
    """``wait_for`` a stream that keeps state, with the state in RocksDB.

    The state is split into ``state_partitions`` parts (default: the cluster's parallelism),
    a number that is fixed when the stream first starts.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        wait_for(writer, max_batches, lambda w: start_with_state_partitions(spark, w.start, state_partitions))
    finally:
        spark.conf.set(provider, before)


def carried_max(store: BatchStore, batch_id: int) -> int | None:
    row = store.load_state("max_ts", batch_id, SCALAR).first()
    return None if row is None else row["value"]


def greatest_known(carried: int | None, batch_max: int | None) -> int | None:
    vals = [v for v in (carried, batch_max) if v is not None]
    return max(vals) if vals else None


def batch_stats(valid: DataFrame) -> tuple[int, int | None]:
    """Scan bucket width and greatest event time of a batch, in one pass."""
    st = valid.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                   F.count("seq").alias("n"), F.max("timestamp").alias("ts")).first()
    return scan.width_from_stats(st["lo"], st["hi"], st["n"]), st["ts"]


def with_prev_max_carried(valid: DataFrame, carried: int | None, width: int) -> DataFrame:
    """Each valid row's greatest earlier time, counting earlier batches too."""
    out = wmk.with_prev_max(valid, width=width)
    if carried is not None:
        out = out.withColumn(wmk.PREV_MAX, F.greatest(F.col(wmk.PREV_MAX), F.lit(carried)))
    return out


class BatchJob:
    """Common parts: a work folder with checkpoint, outputs and state."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.store = BatchStore(spark, f"{self.work_dir}/data")
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def run(self, stream: DataFrame, max_batches: int | None = None) -> None:
        """Process what is available now (or ``max_batches`` batches) and stop."""
        run_available(stream, self.process, self.checkpoint, max_batches)

    def run_table(self, tables_dir: str, table: str) -> None:
        """Process a stored table in ascending ``seq``, whatever the order of its part files.

        Up to ``FILES_PER_BATCH`` parts make one batch, within which jobs sort by ``seq``.  A table
        of more parts is first copied, one range of ``seq`` at a time, and each range is one batch.
        A later run goes on after the last range.
        """
        rows = self.spark.read.schema(SCHEMAS[table]).parquet(f"{tables_dir.rstrip('/')}/{table}*.parquet")
        copy = f"{self.work_dir}/source"
        done = newest_snapshot(self.spark, copy, table)
        batches = -(-len(rows.inputFiles()) // FILES_PER_BATCH)
        if done is None and (batches <= 1 or path_exists(self.spark, self.checkpoint)):
            self.run(ordered_stream(self.spark, tables_dir, table))
            return
        if done is not None:
            rows = rows.where(F.col("seq") > done)
            # A range that was copied but not processed comes first.
            self.run(self._copied(copy, table))
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return
        width = -(-(high - low + 1) // batches)
        for start in range(low, high + 1, width):
            part = rows.where(F.col("seq").between(start, min(start + width - 1, high)))
            part.write.mode("overwrite").parquet(f"{copy}/{table}={min(start + width - 1, high)}")
            self.run(self._copied(copy, table))

    def _copied(self, copy: str, table: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(f"{copy}/{table}=*")

    def start(self, stream: DataFrame, every: str = "1 minute"):
        """Run continuously, one micro-batch per ``every``; returns the query."""
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint)
                .trigger(processingTime=every).start())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError
