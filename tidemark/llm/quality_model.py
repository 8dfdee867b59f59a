"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import boosted_trees
from tidemark.llm.boosted_trees import TreeEnsemble
from tidemark.llm.doc_stats import text_features
from tidemark.session import ship_package

# Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 20_000
# Documents scored lower are rejected.
THRESHOLD = 0.3


def held_out(key: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a document is set aside for evaluation, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeEnsemble:
    """Fit on a pseudo-random sample of at most ``rows`` labelled documents.

    Labelled documents that are held out, and labels that are null, are not used.  With
    no labelled document left, every text scores one half.
    """
    ship_package(docs.sparkSession)
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(features.tolist(), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "features"])

    found = labelled.mapInArrow(describe, "doc_id long, quality int, features array<double>").toPandas()
    if found.empty:
        empty = np.zeros((0, 1))
        return TreeEnsemble(empty.astype(np.int64), empty, np.zeros((0, 2)), 0.0)
    found = found.sort_values(["doc_id", "quality"])
    return boosted_trees.fit(np.vstack(found["features"]), found["quality"].to_numpy(np.float64))


def score(docs: DataFrame, model: TreeEnsemble, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality, from its text alone.

    Null and empty texts are scored as texts without words.  A column that is already
    called ``name`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(name)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.predict(text_features(batch.column(text))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents`` with a model of ``labels.quality``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
