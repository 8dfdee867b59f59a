"""Documents linked by the Jaccard similarity of their word n-grams: a prefix-filter join.

All n-grams are put in one order, rare ones first.  Two sets that are similar enough share
an n-gram among the first few of each (the prefix), so only documents that meet under a prefix
n-gram are compared.  Three filters spare most comparisons there:

* length: similar sets have similar sizes;
* position: what follows the shared n-gram in both sets must suffice for the overlap;
* suffix: the n-grams of both sets are counted over ranges of the order, and sets that differ
  in too many places differ too much.

Pairs that pass are verified once, on their full sets.  Every document is paired with the
smallest one under its n-gram first.  That joins most groups of copies, however large, and only
documents that are still apart are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hash_filter import HashFilter
from tidemark.llm.packed import block_texts, mix
from tidemark.llm.shingles import shingle_sets
from tidemark.llm.staging import staged
from tidemark.session import ship_package

# N-grams whose frequency the order takes into account, at most.
LISTED = 1 << 17
# N-grams that a task counts at a time.
HELD_GRAMS = 1 << 22
RANGES = 64
# Documents under one n-gram that are compared with each other at a time are twice this many.
BLOCK_ROWS = 256


def described(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, spread) for every whole text.

    ``set_id`` is 128 bits that identify the set, null for an empty one.  ``spread`` has the
    number of its n-grams in each of ``RANGES`` ranges.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in block_texts(batch.column(1)):
                grams, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(salt))))[bounds])
                        for salt in (0x2545F4, 0x9FB21C)]
                names = [f"{a:016x}{b:016x}" if n else None for a, b, n in zip(*(s.tolist() for s in sums), sizes)]
                cell = np.repeat(np.arange(len(sizes)) * RANGES, sizes) + (grams >> np.uint64(58)).astype(np.int64)
                spread = np.minimum(np.bincount(cell, minlength=len(sizes) * RANGES), 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(names, pa.string()),
                     pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * RANGES, spread)],
                    names=["doc_id", "n_shingles", "set_id", "spread"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id string, spread array<tinyint>")


def among(batch: pa.RecordBatch, wanted: HashFilter) -> pa.RecordBatch:
    """The rows of (doc_id, text, hash) whose hash is wanted, and a few others by chance."""
    return batch.filter(pa.array(wanted.holds(batch.column(2).to_numpy().view(np.uint64))))


def frequent_grams(docs: DataFrame, wanted: HashFilter, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, in order of their hashes, and their places from rare to frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            often = n > 2
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(n[often])], names=["gram", "n"])

        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in block_texts(among(batch, wanted).column(1)):
                held.append(shingle_sets(data, offsets, words)[0])
                size += len(held[-1])
                if size >= HELD_GRAMS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "gram").limit(LISTED).collect()
    grams = np.array([row["gram"] for row in rows], np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], len(rows) - order


def prefixes(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(gram, place, doc_id, size): the first n-grams of the documents in ``sets``, rare ones first.

    Sets with ``percent`` similarity share one of these.  A few other documents may be among them.
    """
    wanted = HashFilter.of(sets.select(F.xxhash64("doc_id").alias("hash")))
    docs = docs.withColumn("hash", F.xxhash64("doc_id"))
    listed, places = frequent_grams(docs, wanted, words)

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = among(batch, wanted)
            for first, last, data, offsets in block_texts(batch.column(1)):
                grams, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                row = np.repeat(np.arange(len(sizes)), sizes)
                rank = np.zeros(len(grams), np.int64)
                if len(listed):
                    at = np.minimum(np.searchsorted(listed, grams), len(listed) - 1)
                    rank = np.where(listed[at] == grams, places[at], 0)
                # Rare n-grams keep the order of their hashes, and the listed ones follow.
                rare = np.append(0, np.cumsum(rank == 0))
                place = rare[:-1] - rare[bounds[:-1]][row]
                often = np.flatnonzero(rank)
                often = often[np.lexsort((rank[often], row[often]))]
                start = np.searchsorted(row[often], np.arange(len(sizes)))
                place[often] = np.arange(len(often)) + (np.diff(rare[bounds]) - start)[row[often]]
                keep = place <= (sizes - (sizes * percent + 99) // 100)[row]
                row = row[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[keep].view(np.int64)), pa.array(place[keep].astype(np.int32)),
                     batch.column(0).slice(first, last - first).take(pa.array(row)), pa.array(sizes[row].astype(np.int32))],
                    names=["gram", "place", "doc_id", "size"])

    return docs.mapInArrow(first_grams, "gram long, place int, doc_id long, size int")


def overlap(percent: int, size: Column, other: Column) -> Column:
    """How many n-grams two sets of these sizes must share to be linked."""
    return (size + other) * percent / F.lit(100.0 + percent) - 1e-6


def may_link(percent: int, one: Column, other: Column) -> Column:
    """Length and position filters for two sets that share an n-gram.

    Both are structs of the ``size`` of the set and the ``place`` of the n-gram.
    """
    return F.least(one["size"] - one["place"], other["size"] - other["place"]) >= overlap(percent, one["size"], other["size"])


def alike_in_ranges(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: pairs (a, b) whose counts over ranges of n-grams differ little enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("x"), F.col("spread").alias("spread_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("y"), F.col("spread").alias("spread_b")), "b")
    differ = F.aggregate(F.zip_with("spread_a", "spread_b", lambda m, n: F.abs(m.cast("int") - n)), F.lit(0), lambda total, n: total + n)
    return both.where(differ <= F.col("x") + F.col("y") - 2 * overlap(percent, F.col("x"), F.col("y"))).select("a", "b")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have ``percent`` similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = HashFilter.of(ids.select(F.xxhash64("doc_id").alias("hash")))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = among(batch, wanted)
            for first, last, data, offsets in block_texts(batch.column(1)):
                grams, bounds = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(bounds.astype(np.int32), grams.view(np.int64))],
                    names=["doc_id", "grams"])

    sets = docs.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(sets_of, "doc_id long, grams array<long>")
    sets = staged(sets.dropDuplicates(["doc_id"]), "sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return both.where(common * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b")


def pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be linked, of all that share an n-gram.

    ``members`` holds (gram, place, doc_id, size, component).  Those of an n-gram are
    split by size, as linked sets differ little in size, and then by hash; every two blocks
    that can hold a link meet in a task of their own.
    """
    level = F.floor(F.log("size") / float(np.log(100 / percent) + 1e-9)).cast("int")
    filed = members.withColumn("level", level).withColumn("cell", F.explode(F.array("level", F.col("level") + 1)))
    total = filed.groupBy("gram", "cell").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    parts = F.when(F.col("n") <= 2 * BLOCK_ROWS, 1).otherwise(F.ceil(F.col("n") / BLOCK_ROWS)).cast("int")
    placed = filed.join(total.where("low < high").select("gram", "cell", parts.alias("parts")), ["gram", "cell"])
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.withColumn("block", F.struct(F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")))

    one = blocks.select("gram", "cell", "block", F.struct("doc_id", "component", "level", "size", "place").alias("one"))
    other = one.withColumnRenamed("one", "other")
    return one.join(other, ["gram", "cell", "block"]).where(
        (F.col("one.doc_id") < F.col("other.doc_id")) & (F.col("one.component") != F.col("other.component"))
        & (F.greatest("one.level", "other.level") == F.col("cell"))
        & may_link(percent, F.col("one"), F.col("other"))).select(
        F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document under links between similar sets of word n-grams.

    Two documents are linked if their sets of ``words``-word n-grams, A-Z in lower case, share
    at least ``percent`` percent of their union; a shorter text has all its words as one n-gram.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest doc_id that links lead to, itself included.  Null and empty
    texts are linked with nothing.  Rows that share a doc_id share its links; rows with a null
    doc_id get a null component.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = staged(described(texts, words), "described")
    usable = known.where(F.col("set_id").isNotNull() & F.col("doc_id").isNotNull())
    texts = texts.where(F.col("doc_id").isNotNull())
    # Equal sets are represented by their smallest document.
    sets = staged(usable.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "spread")).alias("first")).select("set_id", "first.*"), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        return staged(verified(staged(alike_in_ranges(pairs, sets, percent), "pairs"), texts, words, percent), "links")

    # One shuffle finds the n-grams of several documents and keeps their rows.
    alike = Window.partitionBy("gram")
    first = prefixes(texts, sets, words, percent).withColumn("low", F.min("doc_id").over(alike)).withColumn(
        "high", F.max("doc_id").over(alike)).where("low < high").drop("low", "high")
    shared = staged(first.join(sets.select("doc_id"), "doc_id"), "shared")

    heads = shared.groupBy("gram").agg(F.min(F.struct("doc_id", "size", "place")).alias("head"))
    pairs = shared.join(heads, "gram").where(
        (F.col("doc_id") != F.col("head.doc_id")) & may_link(percent, F.struct("size", "place"), F.col("head"))).select(
        F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = connected_components(linked(pairs))

    members = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = linked(pairs_apart(members, percent))
    copies = usable.select("doc_id", "set_id").join(sets.select("set_id", F.col("doc_id").alias("b")), "set_id").where(
        F.col("doc_id") != F.col("b")).select(F.col("doc_id").alias("a"), "b")
    found = connected_components(groups.toDF("a", "b").unionByName(more).unionByName(copies))
    return known.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` whose four-word n-grams are 85 percent alike."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
