"""Incremental, idempotent loading of delivered feed lines as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.ingest import TYPED_SCHEMA, load_feed
from tidemark.session import new_work_dir
from tidemark.streaming.runner import BatchJob, ordered_stream

# ------------------------------------------------------------- feed ingest

class FeedIngestStream(BatchJob):
    """Loads delivered feed lines incrementally into the typed clickstream table.

    Each micro-batch is parsed; good lines not yet in the table - by
    (file_name, line_no) - are appended, bad lines go to quarantine the same
    way.  A replayed batch or a redelivered file therefore adds nothing.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_feed(self.spark, batch.select("file_name", "line_no", "line"), self.table_path,
                  self.quarantine_path)

    @property
    def table_path(self) -> str:
        return f"{self.work_dir}/data/typed"

    @property
    def quarantine_path(self) -> str:
        return f"{self.work_dir}/data/quarantine"

    def typed(self) -> DataFrame:
        return self.spark.read.schema(TYPED_SCHEMA).parquet(self.table_path).select(*TYPED_SCHEMA.fieldNames())


def behavior_feed_ingest_stream(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """The delivered feed loaded incrementally, once per line, as a stream."""
    job = FeedIngestStream(spark, work_dir or new_work_dir(spark, "behavior_csv_ingest"))
    job.run(ordered_stream(spark, tables_dir, "behavior_feed"))
    return job.typed()
