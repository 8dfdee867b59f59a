"""Intermediate results written to shared storage, which cuts their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
