"""Exact k-nearest search of binary codes by multi-index hashing.

A code is split into 16-bit segments.  If two codes differ in at most
``segments * (r + 1) - 1`` bits, one of their segments differs in at most ``r``.  So the
search looks up segments at growing radius r and stops once the k-th best verified
distance is covered by that bound: no nearer code can be missing.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

NEIGHBOURS = 10
# Codes that one index holds and queries that one task answers, about.
INDEX_ROWS = 250_000
QUERY_ROWS = 20_000


@cache
def flips(radius: int) -> np.ndarray:
    """All 16-bit patterns with ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(16), radius)], np.uint16)


class SegmentIndex:
    """Binary codes (rows of 16-bit segments), sorted by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange((1 << 16) + 1))
                       for column, order in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows with a segment that differs from the query's in exactly ``radius`` bits."""
        found = []
        for value, order, bounds in zip(code, self.order, self.bounds):
            near = (flips(radius) ^ value).astype(np.int64)
            first, count = bounds[near], bounds[near + 1] - bounds[near]
            some = np.flatnonzero(count)
            first, count = first[some], count[some]
            ends = np.cumsum(count)
            if len(ends):
                found.append(order[np.arange(ends[-1]) + np.repeat(first - ends + count, count)])
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def nearest(self, code: np.ndarray, ids: np.ndarray, count: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest codes; equal distances by id."""
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0, np.int64)
        seen = np.zeros(len(self.codes), dtype=bool)
        for radius in range(17):
            fresh = self.within(code, radius)
            fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            fresh = fresh[ids[fresh] != own]
            rows = np.concatenate([rows, fresh])
            distances = np.concatenate([distances, np.bitwise_count(self.codes[fresh] ^ code).sum(axis=1, dtype=np.int64)])
            covered = len(code) * (radius + 1) - 1
            if len(rows) >= count and np.partition(distances, count - 1)[count - 1] <= covered:
                break
        best = np.lexsort((ids[rows], distances))[:count]
        return ids[rows[best]], distances[best]


def binary_codes(vectors: pd.Series) -> np.ndarray:
    """The signs of each vector's components as 16-bit segments; missing ones count as 0."""
    width = max((len(v) for v in vectors), default=0)
    bits = np.zeros((len(vectors), -(-max(width, 1) // 16) * 16), dtype=bool)
    for row, vector in enumerate(vectors):
        bits[row, :len(vector)] = np.nan_to_num(np.asarray(vector, dtype=np.float64)) > 0
    return np.packbits(bits, axis=1).view(np.uint16)


def search_codes(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``.

    Returns (query_id, rank, neighbour_id, distance) with Hamming distances of the sign
    codes; equal distances are ranked by id.  A row is no neighbour of itself.  Rows
    without a key or vector are left out; repeated keys count once.  Indexed rows are dealt
    to shards and queries to blocks of bounded size; each shard answers each block, and
    the best of all shards are merged.
    """
    ship_package(vectors.sparkSession)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).groupBy(
            F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))

    shards = max(16, -(-vectors.count() // INDEX_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    indexed = dealt(clean(vectors), "shard", shards, "block", blocks)
    asked = dealt(clean(queries), "block", blocks, "shard", shards)

    def answer(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(stored) and len(wanted):
            codes = binary_codes(pd.concat([stored["vector"], wanted["vector"]]))
            index, ids = SegmentIndex(codes[:len(stored)]), stored["id"].to_numpy()
            for own, code in zip(wanted["id"], codes[len(stored):]):
                found, distances = index.nearest(code, ids, count, own)
                results.append(pd.DataFrame({"query_id": own, "neighbour_id": found, "distance": distances}))
        return pd.concat(results) if results else pd.DataFrame(
            {"query_id": [], "neighbour_id": [], "distance": []}, dtype="int64")

    found = indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        answer, "query_id long, neighbour_id long, distance long")
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select(
        "query_id", "rank", "neighbour_id", "distance")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest codes for every embedding whose id is divisible by 100, among all rows."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search_codes(vectors, vectors.where(F.col("vec_id") % 100 == 0))
