"""Near-duplicate documents: a Hamming join of MinHash signatures, then exact checks.

A document is the set of its distinct word shingles.  Its MinHash signature has
``CHUNKS`` chunks of ``CHUNK_VALUES`` values.  Two signatures that differ in fewer than
``2 * CHUNKS`` places have, by the pigeonhole principle, a chunk with at most one
difference, so a document is filed under each chunk with each single value left out, and
all pairs below that distance meet.  Where a line that many texts share makes a key large, its
documents are filed under their rarest values instead.  (Of two sets with similarity 0.8, about 1 in 40,000
pairs shares no such key.)

Documents that meet and have similar signatures form groups.  Only within groups are full
shingle sets compared, in blocks of bounded size, and the confirmed links give the
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.packed import block_texts, mix
from tidemark.llm.shingles import min_hashes, shingle_sets
from tidemark.llm.staging import staged
from tidemark.session import ship_package

CHUNKS, CHUNK_VALUES = 8, 5
# Signatures that differ in fewer places meet for certain.
NEAR = 2 * CHUNKS
# Signatures that differ in more places belong to sets far below any link.
GROUP_DISTANCE = 20
# Documents of a group that are compared with each other at a time are twice this many.
BLOCK_ROWS = 128
# Documents under one key whose signatures are compared with each other at a time.
KEY_ROWS = 1024
# Signature values whose frequency counts when documents are filed under their rarest ones, at most.
LISTED = 1 << 16


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature) for every whole text.

    ``set_id`` is 128 bits that identify the shingle set, so equal sets meet without
    being compared; it is null for a null text and for one without words.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in block_texts(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(salt))))[bounds])
                        for salt in (0x51ED27, 0xA3C59B)]
                names = [f"{a:016x}{b:016x}" if n else None for a, b, n in zip(*(s.tolist() for s in sums), sizes)]
                values = min_hashes(shingles, bounds, CHUNKS * CHUNK_VALUES).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(names, pa.string()),
                     pa.ListArray.from_arrays(np.arange(last - first + 1, dtype=np.int32) * values.shape[1], values.ravel())],
                    names=["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_id string, signature array<int>")


def chunk_keys(signature: Column) -> Column:
    """One key for each chunk and each value of it that may differ."""
    places = [[c * CHUNK_VALUES + i for i in range(CHUNK_VALUES)] for c in range(CHUNKS)]
    return F.array(*(F.xxhash64(F.lit(out), *(signature[i] for i in chunk if i != out)) for chunk in places for out in chunk))


def rare_keys(signed: DataFrame) -> DataFrame:
    """(doc_id, key): each document under its ``NEAR`` rarest signature values.

    All values are put in one order, from rare to frequent.  Two signatures that differ in fewer
    than ``NEAR`` places share one of these, so values that many texts have in common, such as
    those of a shared line, bring only documents together that consist of little else.
    """
    size = CHUNKS * CHUNK_VALUES

    def values(column: pa.Array) -> np.ndarray:
        signatures = column.flatten().to_numpy().view(np.uint32).reshape(-1, size)
        return mix(signatures.astype(np.uint64) | np.arange(1, size + 1, dtype=np.uint64) << np.uint64(32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(values(batch.column(1)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["value", "n"])

    counted = signed.mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "value").limit(LISTED).collect()
    listed = np.array([row["value"] for row in rows], np.int64).view(np.uint64)
    order = np.argsort(listed)
    listed, rank = np.append(listed[order], 0).astype(np.uint64), np.append(len(rows) - order, 0)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = values(batch.column(1))
            at = np.searchsorted(listed[:-1], keys)
            ranks = np.where(listed[at] == keys, rank[at], 0)
            rarest = np.take_along_axis(keys, np.lexsort((keys, ranks), axis=1)[:, :NEAR], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), NEAR))), pa.array(rarest.ravel().view(np.int64))],
                names=["doc_id", "key"])

    return signed.mapInArrow(file, "doc_id long, key long")


def similar_groups(sets: DataFrame) -> DataFrame:
    """(node, component) groups of sets that may be linked, from (doc_id, signature).

    The smallest document filed under a key is compared with all others there.  If that does
    not bring those others into one group, some of them may still be similar to each other.
    Those outside the largest group of the key are then compared with all others.  Where they
    are more than ``KEY_ROWS``, the documents of the key are filed once more, under their rarest
    signature values, before that.
    """
    signed = sets.select("doc_id", "signature")
    other = signed.toDF("head", "head_signature")
    distance = F.aggregate(F.zip_with("signature", "head_signature", lambda x, y: (x != y).cast("int")),
                           F.lit(0), lambda total, differs: total + differs)

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("signature").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        differ = np.zeros((len(values), len(values)), np.uint8)
        for place in values.T:
            differ += place[:, None] != place
        a, b = tied(table.column("doc_id").to_numpy(), differ <= GROUP_DISTANCE)
        return pa.table({"a": a, "b": b})

    groups, filed = None, signed.select("doc_id", F.explode(chunk_keys(F.col("signature"))).alias("key"))
    for again in (True, False):
        heads = filed.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where(
            F.col("head") < F.col("last")).select("key", "head")
        met = staged(filed.join(heads, "key").where(F.col("doc_id") != F.col("head")), "met")
        near = met.select("doc_id", "head").distinct().join(signed, "doc_id").join(other, "head").where(
            distance <= GROUP_DISTANCE).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
        groups = connected_components(near if groups is None else near.unionByName(groups.toDF("a", "b")))
        left = staged(strays(met, groups), "apart")
        if left.isEmpty():
            break
        large = F.col("strays") > KEY_ROWS
        links = meetings(left.where(~large) if again else left).join(signed, "doc_id").groupBy("key", "p", "q").applyInArrow(
            compare, "a long, b long")
        groups = connected_components(links.unionByName(groups.toDF("a", "b")))
        crowded = left.where(large).select("doc_id").distinct()
        if not again or crowded.isEmpty():
            break
        filed = staged(rare_keys(signed.join(crowded, "doc_id", "left_semi")), "filed")
    return groups


def strays(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, doc_id, stray, members, strays) of the keys whose documents are in several groups.

    A stray is outside the largest group of its key.
    """
    grouped = met.select("key", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
    apart = sizes.groupBy("key").agg(F.sum("n").alias("members"), F.max(F.struct("n", "group")).alias("most")).where(
        F.col("most.n") < F.col("members"))
    return grouped.join(apart, "key").select(
        "key", "doc_id", (F.col("group") != F.col("most.group")).alias("stray"), "members",
        (F.col("members") - F.col("most.n")).alias("strays"))


def meetings(left: DataFrame) -> DataFrame:
    """(key, doc_id, p, q): blocks in which every stray meets all documents of its key.

    Documents of the largest group need not meet each other, so the rows grow with the
    documents as long as the strays of a key fit in one block.
    """

    def parts(rows: str) -> Column:
        return F.when(F.col("members") <= KEY_ROWS, 1).otherwise(F.ceil(2 * F.col(rows) / KEY_ROWS)).cast("int")

    def own(rows: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), parts(rows)).cast("int")

    def all_of(rows: str) -> Column:
        return F.sequence(F.lit(0), parts(rows) - 1)

    as_any = F.transform(all_of("strays"), lambda p: F.struct(p.alias("p"), own("members").alias("q")))
    as_stray = F.transform(all_of("members"), lambda q: F.struct(own("strays").alias("p"), q.alias("q")))
    pairs = F.when(F.col("stray"), F.array_union(as_any, as_stray)).otherwise(as_any)
    return left.select("key", "doc_id", F.explode(pairs).alias("pair")).select("key", "doc_id", "pair.*")


def tied(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a matrix of links connects: (node, smallest node)."""
    label, reach = np.arange(len(ids)), None
    by_id = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(by_id, by_id)] | np.eye(len(ids), dtype=bool)
    while reach is None or (reach != label).any():
        reach = label
        label = np.where(linked, label, len(ids)).min(axis=1)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[by_id[moved]], ids[by_id[label[moved]]]


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets of at least ``percent`` similarity: (node, smallest node).

    Sets that share an id are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(column.max() + 1, -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, len(shared), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        present = np.zeros((len(sets), min(4096, len(shared) - low)), np.float32)
        present[row[part], column[part] - low] = 1
        common += present @ present.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    a, b = tied(ids, linked | (ids[:, None] == ids))
    links = np.unique(np.stack([a, b])[:, a != b], axis=1)
    return links[0], links[1]


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a group with similar full shingle sets.

    ``groups`` holds (doc_id, n_shingles, component).  Groups of more than one block are
    split by set size, as linked sets differ little in size, and then by hash.  All blocks
    of a size meet the first one there, which connects most groups of copies.  In groups that
    are still apart, every two other blocks that can hold a link meet too, and only links
    between documents that are not connected yet are added.
    """
    total = groups.groupBy("component").agg(F.count("*").alias("members"))
    step = float(np.log(100 / percent)) + 1e-6
    size_class = F.when(F.col("members") <= 2 * BLOCK_ROWS, 0).otherwise(F.floor(F.log("n_shingles") / step)).cast("int")
    classed = groups.join(total, "component").withColumn("size_class", size_class)
    counts = classed.groupBy("component", "size_class").agg(
        F.ceil(F.count("*") / F.when(F.max("members") <= 2 * BLOCK_ROWS, 2 * BLOCK_ROWS).otherwise(BLOCK_ROWS)).cast("int").alias("parts"))
    table = counts.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("size_class", "parts"))).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")[F.col("size_class")]).cast("int")

    def blocks(shift: int) -> Column:
        parts = F.coalesce(F.col("parts")[F.col("size_class") + shift], F.lit(0))
        return F.when(parts > 0, F.sequence(F.lit(0), parts - 1)).otherwise(F.array().cast("array<int>"))

    here = F.col("size_class")
    pairs = F.concat(
        F.transform(blocks(0), lambda q: F.struct(here.alias("c"), F.least("own", q).alias("p"), here.alias("d"), F.greatest("own", q).alias("q"))),
        F.transform(blocks(1), lambda q: F.struct(here.alias("c"), F.col("own").alias("p"), (here + 1).alias("d"), q.alias("q"))),
        F.transform(blocks(-1), lambda q: F.struct((here - 1).alias("c"), q.alias("p"), here.alias("d"), F.col("own").alias("q"))))
    placed = classed.join(table, "component").withColumn("own", own).select("doc_id", "component", "members", pairs.alias("pairs"))

    def with_first(pair: Column) -> Column:
        return (pair["p"] == 0) & ((pair["c"] == pair["d"]) | (pair["q"] == 0))

    links = staged(linked_in_blocks(docs, placed.withColumn("label", F.col("doc_id")).withColumn(
        "pairs", F.filter("pairs", with_first)), words, percent), "confirmed")
    large = placed.where(F.col("members") > 2 * BLOCK_ROWS)
    if large.isEmpty():
        return links
    labelled = large.join(connected_components(links).toDF("doc_id", "label"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id"))
    apart = labelled.groupBy("component").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
        F.col("low") < F.col("high")).select("component")
    left = staged(labelled.join(apart, "component").withColumn("pairs", F.filter("pairs", lambda pair: ~with_first(pair))), "apart")
    return links if left.isEmpty() else links.unionByName(linked_in_blocks(docs, left, words, percent))


def linked_in_blocks(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the labels of documents with similar full shingle sets.

    ``placed`` holds (doc_id, label, component, pairs): the pairs of blocks in which a document is compared.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in block_texts(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, words)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("component"), part.column("pairs"),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))],
                    names=["label", "component", "pairs", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(placed, "doc_id")
    sets = texts.select("label", "component", "pairs", "text").mapInArrow(
        shingle, "label long, component long, pairs array<struct<c:int,p:int,d:int,q:int>>, shingles array<long>")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("label").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        a, b = link_sets(ids, [values[x:y] for x, y in zip(ends[:-1], ends[1:])], percent)
        return pa.table({"a": a, "b": b})

    met = sets.select("label", "component", F.explode("pairs").alias("pair"), "shingles")
    return met.groupBy("component", "pair").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` percent of their union.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to, itself
    included) and ``kept`` (whether that is the document itself).  Null and empty texts are
    linked with nothing.  Rows that share a doc_id share its links; rows with a null
    doc_id get a null component and are kept.  Other columns are ignored.
    """
    signed = staged(signatures(docs, words), "signatures")
    usable = signed.where(F.col("set_id").isNotNull() & F.col("doc_id").isNotNull())
    # Equal sets are represented by their smallest document.
    sets = staged(usable.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")).select("set_id", "first.*"), "sets")
    groups = similar_groups(sets)
    heads = groups.select(F.col("component").alias("node"), "component").distinct()
    members = groups.unionByName(heads).withColumnRenamed("node", "doc_id").join(
        sets.select("doc_id", "n_shingles"), "doc_id")
    links = confirmed_links(docs, members, words, percent)
    copies = usable.select("doc_id", "set_id").join(
        sets.select("set_id", F.col("doc_id").alias("b")), "set_id").where(F.col("doc_id") != F.col("b"))
    found = connected_components(links.unionByName(copies.select(F.col("doc_id").alias("a"), "b")))
    return signed.select("doc_id", "n_shingles").join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` over two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
