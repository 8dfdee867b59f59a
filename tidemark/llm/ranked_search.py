"""Ranked lexical search for a set of items, with the roles of queries and documents reversed.

The items' terms form an inverted index, from each term to the items that hold it.  It is
sent to all tasks, and the documents stream past it: each document's term counts are looked
up, which scores the document for all items at once.  Every task keeps a heap of the best
documents per item, and the heaps are merged.  So the documents are never shuffled, whatever
the number of items.

Items are taken in groups, so that the index of a group stays below ``INDEX_TERMS`` entries
or so; each group reads the documents anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.packed import BYTE_CODES, block_texts, mix, rows_of, run_hashes, word_starts
from tidemark.session import ship_package

INDEX_TERMS = 1 << 20
# Scores that a task holds at a time.
HELD_SCORES = 1 << 21
LAST_ID = (1 << 63) - 1

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
IS_GAP = np.ones(256, dtype=bool)
IS_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z in lower case
_CODES = np.where(IS_GAP, np.uint64(0), BYTE_CODES[_FOLD])


def term_rows(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row of each term, hash of each term) per block of texts."""
    for first, last, data, offsets in block_texts(column):
        starts = word_starts(data, offsets, IS_GAP)
        yield first, last, rows_of(starts, offsets), run_hashes(_CODES[data], starts)


@dataclass(frozen=True)
class ItemIndex:
    """From each term, in order of its hash, to the items that hold it."""

    items: list
    terms: np.ndarray
    first: np.ndarray  # where each term's items begin in ``holders``
    holders: np.ndarray

    @classmethod
    def of(cls, rows: list) -> ItemIndex:
        """The index of (item, terms) rows; rows of the same item count as one."""
        items = sorted({row["item_id"] for row in rows}, key=lambda item: (item is None, item))
        place = {item: i for i, item in enumerate(items)}
        terms = np.concatenate([np.array(row["terms"], np.int64).view(np.uint64) for row in rows])
        holders = np.repeat([place[row["item_id"]] for row in rows], [len(row["terms"]) for row in rows])
        pairs = np.unique(np.rec.fromarrays([terms, holders]))
        terms, first = np.unique(pairs.f0, return_index=True)
        return cls(items, terms, np.append(first, len(pairs)), np.ascontiguousarray(pairs.f1))

    def find(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, occurrences) for the indexed terms of a block, in order of rows."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == hashes
        found, n = np.unique(rows[known] * len(self.terms) + at[known], return_counts=True)
        return found // len(self.terms), found % len(self.terms), n


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct terms of every item that has any, as hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows, hashes in term_rows(batch.column(1)):
                bounds = np.searchsorted(rows, np.arange(last - first + 1))
                terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string")).mapInArrow(
        split, f"item_id {kind}, terms array<long>").where(F.size("terms") > 0)


def corpus_counts(texts: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """The texts that have terms, all their terms, and in how many texts each indexed term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for first, last, rows, hashes in term_rows(batch.column(1)):
                found[-2:] += len(np.unique(rows)), len(rows)
                found[:-2] += np.bincount(index.find(rows, hashes)[1], minlength=len(index.terms))
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], names=["term", "n"])

    total = np.zeros(len(index.terms) + 2, np.int64)
    for row in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


@dataclass
class Heaps:
    """The best documents seen so far for every item."""

    scores: np.ndarray  # (items, size), highest first; 0 where there is none
    ids: np.ndarray

    @classmethod
    def empty(cls, items: int, size: int) -> Heaps:
        return cls(np.zeros((items, size), np.int64), np.full((items, size), LAST_ID))

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores (document, item) of more documents."""
        items, size = self.scores.shape
        row, item = np.nonzero((scores > 0) & (scores >= self.scores[:, -1]))
        if not len(row):
            return
        item = np.concatenate([np.repeat(np.arange(items), size), item])
        score = np.concatenate([self.scores.ravel(), scores[row, item[items * size:]]])
        found = np.concatenate([self.ids.ravel(), ids[row]])
        order = np.lexsort((found, -score, item))
        start = np.searchsorted(item[order], np.arange(items))
        best = order[start[:, None] + np.arange(size)]
        self.scores, self.ids = score[best], found[best]


def search(items: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item, by a BM25-like score in whole numbers.

    A term that ``df`` of ``N`` texts hold weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A text of ``n`` terms, out of ``L`` in all, in which it occurs ``tf`` times scores
    ``w * (10**9 * tf div (1000 * tf + 8 * m))`` with ``m = 10 + 90 * n * N div L``, summed over
    the distinct terms of the item.

    ``items`` holds ``item_id`` and ``text``, ``docs`` holds ``doc_id`` and ``text``; other columns
    are ignored.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Texts that score 0
    are left out, so an item without terms gets no row.  Equal scores are ranked by ascending
    doc_id, null last.  Repeated documents are ranked one by one; rows of ``items`` with the same
    item_id count as one item with the terms of all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    terms = item_terms(items).persist()
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), F.col("text").cast("string"))
    size = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    groups = -(-size // INDEX_TERMS)
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for group in range(groups):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if rows:
            found = found.unionByName(best_documents(texts, ItemIndex.of(rows), top, kind))
    terms.unpersist()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def best_documents(texts: DataFrame, index: ItemIndex, top: int, kind: str) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for the items of an index."""
    filled, length, df = corpus_counts(texts, index)
    weights = np.array([int(1000 * log((2 * filled + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    spread = np.diff(index.first)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps.empty(len(index.items), top)
        step = max(1, HELD_SCORES // len(index.items))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, rows, hashes in term_rows(batch.column(1)):
                sizes, which = np.unique(np.bincount(rows, minlength=last - first), return_inverse=True)
                m = np.array([10 + 90 * n * filled // max(length, 1) for n in sizes.tolist()], np.int64)[which]
                row, term, tf = index.find(rows, hashes)
                worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                for low in range(0, last - first, step):
                    part = slice(*np.searchsorted(row, [low, low + step]))
                    # Every term of a text goes to all items that hold it.
                    times = spread[term[part]]
                    ends = np.cumsum(times)
                    place = np.arange(times.sum()) + np.repeat(index.first[term[part]] - (ends - times), times)
                    scores = np.zeros((min(step, last - first - low), len(index.items)), np.int64)
                    np.add.at(scores.ravel(), np.repeat((row[part] - low) * len(index.items), times) + index.holders[place],
                              np.repeat(worth[part], times))
                    heaps.add(ids[first + low:first + low + len(scores)], scores)
        item, place = np.nonzero(heaps.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array([index.items[i] for i in item.tolist()], ITEM_TYPES.get(kind)), pa.array(heaps.ids[item, place]),
             pa.array(heaps.scores[item, place])], names=["item_id", "doc_id", "score"])

    return texts.mapInArrow(scan, f"item_id {kind}, doc_id long, score long")


ITEM_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each item of ``benchmark``."""
    return search(spark.read.parquet(f"{tables_dir}/benchmark.parquet"), spark.read.parquet(f"{tables_dir}/documents.parquet"))
