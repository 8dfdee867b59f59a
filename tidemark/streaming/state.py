"""Exactly-once outputs and carried state for ``foreachBatch`` stream jobs.

A stream job processes each micro-batch with ordinary batch operators.  Its
outputs and its carried state are written under the job's work folder (on
the shared storage named by ``spark.checkpoint.dir``), one sub-folder per
batch id:

* ``out/<name>/batch_id=<n>`` - rows emitted by batch ``n``.  A batch that is
  replayed after a failure overwrites its own folder, so no row is lost or
  written twice.
* ``state/<name>/batch_id=<n>`` - the state after batch ``n``.  Batch ``n``
  reads the state of batch ``n - 1``; Spark runs batches one after another
  and replays an uncommitted batch with the same id, so this is always the
  state the batch must start from.

State tables hold only what later rows can still change (open panes, recent
events, per-key totals), never the raw stream.  A snapshot that no restart can
need any more is deleted by the run that wrote it.

``EventLog`` outlives many batches and is read in part: rows appended by every
batch, split by a slot of event time; a batch reads only the slots that its rows
can touch.  Totals per key live in Spark's state store (``streaming.totals``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_BATCH = "final"


def newest_snapshot(spark: SparkSession, folder: str, key: str) -> int | None:
    """The greatest ``n`` of the complete snapshots ``<folder>/<key>=<n>``.

    Found by folder name, so a snapshot without rows counts too.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{key}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    numbers = [status.getPath().getParent().getName().split("=")[1] for status in found]
    return max((int(n) for n in numbers if n.isdigit()), default=None)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def write_once(rows: DataFrame, path: str) -> None:
    """Write a table unless an earlier attempt completed it; streams may have read that one."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)


class BatchStore:
    """Per-batch outputs and state snapshots below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[object, list[str]] = defaultdict(list)

    def keep_two(self, what: object, path: str) -> None:
        """Delete the snapshots of ``what`` that this run wrote before its last two.

        A replayed batch starts from the snapshot before its own.
        """
        written = self._written[what]
        if path not in written:
            written.append(path)
        while len(written) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)

    def out_path(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def state_path(self, name: str, batch_id: int | str) -> str:
        return f"{self.root}/state/{name}/batch_id={batch_id}"

    def emit(self, df: DataFrame, name: str, batch_id: int | str) -> None:
        """Write a batch's rows for output ``name``, replacing an earlier attempt."""
        df.write.mode("overwrite").parquet(f"{self.out_path(name)}/batch_id={batch_id}")

    def save_state(self, df: DataFrame, name: str, batch_id: int) -> None:
        path = self.state_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self.keep_two(name, path)

    def load_state(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """State left by the batch before ``batch_id`` (empty before the first)."""
        if batch_id <= 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.state_path(name, batch_id - 1))

    def last_state(self, name: str, schema: T.StructType) -> DataFrame:
        """The newest state snapshot, for flushing after the stream ends."""
        newest = newest_snapshot(self.spark, f"{self.root}/state/{name}", "batch_id")
        if newest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.state_path(name, newest))

    def read_out(self, name: str, schema: T.StructType) -> DataFrame:
        """Every row emitted to output ``name`` (batch folders merged)."""
        try:
            return (self.spark.read.schema(schema).option("basePath", self.out_path(name))
                    .parquet(self.out_path(name)).select(*schema.fieldNames()))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise


def scalar_state(spark: SparkSession, value: int | None, name: str = "value") -> DataFrame:
    """A one-row state table holding a single (nullable) 64-bit value."""
    schema = T.StructType([T.StructField(name, T.LongType())])
    return spark.createDataFrame([(value,)], schema)


SCALAR = T.StructType([T.StructField("value", T.LongType())])


class EventLog:
    """Rows appended by every batch below ``log/<name>``, split by their ``slot``."""

    def __init__(self, store: BatchStore, name: str, schema: T.StructType):
        self.spark = store.spark
        self.folder = f"{store.root}/log/{name}"
        self.schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                                    T.StructField("slot", T.LongType())])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, replacing an earlier attempt."""
        rows.write.mode("overwrite").partitionBy("slot").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self, batch_id: int, slots: Iterable[int]) -> DataFrame:
        """Rows of this batch and the ones before it in the given slots."""
        return self.spark.read.schema(self.schema).parquet(self.folder).where(
            (F.col("batch_id") <= batch_id) & F.col("slot").isin(sorted(slots)))
