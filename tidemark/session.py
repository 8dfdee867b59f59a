"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC for all date and time rendering, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting,
# broadcast of sides that turn out small at runtime).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and lineage-cutting tables live below
    it, so it must be storage that every executor and the Spark driver see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running "
            "streaming or stateful jobs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` below the root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in Python workers (for pandas UDF jobs).

    Installed packages need nothing; otherwise the package is zipped once per
    application and distributed with ``addPyFile``.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "tidemark"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tidemark")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def start_with_state_partitions(spark: SparkSession, start, partitions: int | None = None):
    """Start a stateful streaming query with its state split into ``partitions``
    parts (default: the cluster's default parallelism) and return the query.

    Spark fixes a stateful query's partition count from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in the
    checkpoint; the session setting is restored once the query has started.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
