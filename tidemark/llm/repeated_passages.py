"""Removal of byte passages that also occur earlier in the corpus, by suffix arrays.

Every batch of texts gets a suffix array, sparse and ordered by hash: it holds the
suffixes at the smallest of every ``LENGTH - HEAD + 1`` neighbouring hashes of ``HEAD``
bytes.  Each string of ``LENGTH`` bytes contains the start of such a suffix, always at
the same place, so equal strings meet under equal heads.  An entry stands for the whole
run of strings that chose its suffix.

The arrays are cut into slices of the hash range.  For each slice, a task keeps a family
of levels: an arriving array is merge-scanned with levels up to its own size, and equal
levels merge, so sizes grow geometrically.  A run whose bytes were met before is repeated
as a whole.  Where runs with equal heads differ, their strings are compared one by one,
through the same arrays with one string per entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.packed import BYTE_CODES, block_texts, mix, powers, rows_of, sliding_hashes
from tidemark.llm.staging import staged
from tidemark.session import ship_package

LENGTH = 100
HEAD = 48
# Entries in the suffix array of one batch, and text bytes per slice of the hash range, about.
BATCH_ENTRIES = 500_000
SLICE_BYTES = 100_000_000
LEAST_SLICES = 64
# If a batch has more runs under one head, all but two skip the slice and are compared
# string by string at once, which spreads them over all slices.
COMMON_HEAD = 16


class Entries(NamedTuple):
    """A suffix array: runs of strings in the order of their head, body, document, start."""

    head: np.ndarray  # hash of the bytes at the chosen suffix
    body: np.ndarray  # hash of all bytes of the run
    doc: np.ndarray
    start: np.ndarray  # of the run's first string
    more: np.ndarray  # strings in the run after the first

    def take(self, at) -> Entries:
        return Entries(*(column[at] for column in self))

    def sort(self) -> Entries:
        """In order; linear for a few sorted arrays in a row."""
        entries = self.take(np.argsort(self.head, kind="stable"))
        same = entries.head[1:] == entries.head[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        order = tied[np.lexsort((entries.start[tied], entries.doc[tied], entries.body[tied], entries.head[tied]))]
        for column in entries:
            column[tied] = column[order]
        return entries

    def split_repeats(self) -> tuple[Entries, Entries]:
        """The earliest entry of each run, and those that repeat it elsewhere."""
        same = np.zeros(len(self.head), dtype=bool)
        same[1:] = (self.head[1:] == self.head[:-1]) & (self.body[1:] == self.body[:-1])
        place = np.ones(len(self.head), dtype=bool)
        place[1:] = (self.doc[1:] != self.doc[:-1]) | (self.start[1:] != self.start[:-1])
        return self.take(~same), self.take(same & place)


_TYPES = Entries(np.uint64, np.uint32, np.int64, np.int32, np.uint8)
_NONE = Entries(*(np.zeros(0, kind) for kind in _TYPES))
_ARRAY, _REPEATED, _OPEN = 0, 1, 2
_SHIPPED = "part int, kind int, head binary, body binary, doc binary, start binary, more binary"


def join_entries(parts: list[Entries]) -> Entries:
    return Entries(*(np.concatenate(columns) for columns in zip(_NONE, *parts)))


def text_runs(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> Entries:
    """The runs of all strings of ``LENGTH`` bytes in a block of texts."""
    if len(data) < LENGTH:
        return _NONE
    codes = BYTE_CODES[data]
    hashes = mix(sliding_hashes(codes, HEAD))
    # The smallest hash, then the first place, among the suffixes inside each string.
    part = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    count, span = len(data) - LENGTH + 1, LENGTH - HEAD + 1
    chosen, done, width = np.full(count, np.iinfo(np.uint64).max), 0, 1
    while done < span:
        if span & width:
            np.minimum(chosen, part[done:done + count], out=chosen)
            done += width
        if done < span:
            part = np.minimum(part[:-width], part[width:])
            width *= 2
    edges = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(edges)[:count])  # inside one text
    if not len(strings):
        return _NONE
    suffix = (chosen[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(suffix) != 0) | (np.diff(strings) != 1)))
    start, last = strings[first], strings[np.append(first[1:] - 1, len(strings) - 1)]
    bodies = _between(codes, start, last + LENGTH) + (last - start).astype(np.uint64)
    row = rows_of(start, offsets)
    # Chosen hashes are small ones; mixed again they spread evenly over the slices.
    return Entries(mix(hashes[suffix[first]]), (mix(bodies) >> np.uint64(32)).astype(np.uint32), docs[row],
                   (start - offsets[row]).astype(np.int32), (last - start).astype(np.uint8))


def _between(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = powers(len(codes))
    total = np.append(np.uint64(0), np.cumsum(codes * up))
    return (total[end] - total[start]) * down[start]


def run_strings(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, runs: list[list[dict]]) -> Entries:
    """Every single string of the given runs of each text."""
    sizes = [len(found) for found in runs]
    row = np.repeat(np.arange(len(runs)), sizes)
    start = np.array([run["start"] for found in runs for run in found], np.int64)
    count = np.array([run["more"] for found in runs for run in found], np.int64) + 1
    ends = np.cumsum(count)
    if not len(ends):
        return _NONE
    start = np.arange(ends[-1]) + np.repeat(start - ends + count, count)
    row = np.repeat(row, count)
    at = start + offsets[row]
    return Entries(mix(_between(BYTE_CODES[data], at, at + LENGTH)), np.zeros(len(at), np.uint32), docs[row],
                   start.astype(np.int32), np.zeros(len(at), np.uint8))


def _pack(column: np.ndarray) -> bytes:
    """Bytes of equal rank together, so that small numbers compress well."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _shipped(entries: Entries, slices: int, number: int) -> Iterator[pa.RecordBatch]:
    """The suffix array of a batch, cut into slices; what is settled already goes along."""
    firsts, repeated = entries.sort().split_repeats()
    new_head = np.append(True, firsts.head[1:] != firsts.head[:-1]) if len(firsts.head) else np.zeros(0, bool)
    group = np.cumsum(new_head) - 1
    begins = np.flatnonzero(new_head)
    common = np.bincount(group, minlength=1)[group] > COMMON_HEAD if len(group) else new_head
    spread = common & (np.arange(len(group)) - begins[group] >= 2)
    arrays, rows = firsts.take(~spread), []
    part = ((arrays.head >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(part, np.arange(slices + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        rows.append((i, _ARRAY, *map(_pack, arrays.take(slice(bounds[i], bounds[i + 1])))))
    for kind, settled in ((_REPEATED, repeated), (_OPEN, firsts.take(spread))):
        for i, some in enumerate(np.array_split(np.arange(len(settled.head)), 1 + len(settled.head) // 5000)):
            if len(some):
                chosen = settled.take(some)
                rows.append(((number + i * 31) % slices, kind, b"", b"", *map(_pack, chosen[2:])))
    columns = list(zip(*rows)) or [()] * 7
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
         *(pa.array(column, pa.binary()) for column in columns[2:])],
        names=["part", "kind", *Entries._fields])


def suffix_arrays(entries_of: Callable[[pa.RecordBatch], Iterator[Entries]], slices: int):
    """A function for ``mapInArrow`` that turns texts into sliced suffix arrays."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, number = [], 0, 0
        for batch in batches:
            for entries in entries_of(batch):
                waiting.append(entries)
                size += len(entries.head)
                number += int(entries.doc[0]) if len(entries.doc) else 0
                if size >= BATCH_ENTRIES:
                    yield from _shipped(join_entries(waiting), slices, number % slices)
                    waiting, size = [], 0
        yield from _shipped(join_entries(waiting), slices, number % slices)

    return build


def merge_scan(arrays: list[Entries]) -> tuple[Entries, list[Entries]]:
    """Merge arrays through levels of growing size; returns the index and all repeats."""
    levels: list[Entries] = []
    repeats = []

    def merge(older: Entries, newer: Entries) -> Entries:
        firsts, found = join_entries([older, newer]).sort().split_repeats()
        repeats.append(found)
        return firsts

    for array in arrays:
        while levels and len(levels[-1].head) <= len(array.head):
            array = merge(levels.pop(), array)
        levels.append(array)
    while len(levels) > 1:
        newer = levels.pop()
        levels.append(merge(levels.pop(), newer))
    return (levels[0] if levels else _NONE), repeats


def _settle(table: pa.Table) -> pa.Table:
    """One slice: repeated runs, and runs whose strings must be compared singly."""
    kinds = table.column("kind").to_pylist()
    columns = [table.column(name).to_pylist() for name in Entries._fields]
    arrays, repeated, opened = [], [], []
    for kind, *values in zip(kinds, *columns):
        parts = [_unpack(value, kind_) for value, kind_ in zip(values, _TYPES)]
        (arrays, repeated, opened)[kind].append(parts)
    index, found = merge_scan([Entries(*parts) for parts in arrays])
    same = index.head[1:] == index.head[:-1]
    differing = index.take(np.append(same, False) | np.append(False, same)) if len(index.head) else index
    done = [[*entries[2:]] for entries in found] + [parts[2:] for parts in repeated]
    left = [[*differing[2:]]] + [parts[2:] for parts in opened]
    doc, start, more = (np.concatenate(x) for x in zip(*done, *left))
    settled = sum(len(x[0]) for x in done)
    return pa.table({"doc_id": doc, "start": start, "more": more.astype(np.int32),
                     "repeated": np.arange(len(doc)) < settled})


_RUNS = "doc_id long, start int, more int, repeated boolean"


def repeated_spans(texts: DataFrame, slices: int) -> DataFrame:
    """(doc_id, start, more): runs of strings that also start earlier in the corpus."""

    def runs_of(batch: pa.RecordBatch) -> Iterator[Entries]:
        docs = batch.column(0).to_numpy()
        for first, last, data, offsets in block_texts(batch.column(1)):
            yield text_runs(data, offsets, docs[first:last])

    def strings_of(batch: pa.RecordBatch) -> Iterator[Entries]:
        docs, runs = batch.column(0).to_numpy(), batch.column("runs")
        for first, last, data, offsets in block_texts(batch.column(1)):
            yield run_strings(data, offsets, docs[first:last], runs.slice(first, last - first).to_pylist())

    runs = staged(texts.mapInArrow(suffix_arrays(runs_of, slices), _SHIPPED)
                  .groupBy("part").applyInArrow(_settle, _RUNS), "passages")
    unsettled = runs.where(~F.col("repeated")).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "more")).alias("runs"))
    strings = texts.join(unsettled, "doc_id").mapInArrow(suffix_arrays(strings_of, slices), _SHIPPED)
    return runs.where("repeated").unionByName(
        strings.groupBy("part").applyInArrow(_settle, _RUNS)).select("doc_id", "start", "more")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages that also start earlier.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in a
    document with a smaller doc_id, or earlier in its own.  Strings are judged on the input
    and never cross documents.  Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end
    of each removed stretch of bytes), ``kept`` (the other bytes) and, if there are other
    columns, a struct ``others`` with their values.  Null texts are empty.  Rows with a null doc_id have no place in the order: they stay whole and make
    nothing else a repeat.  A doc_id should name one text; equal rows are treated alike,
    as one document.
    """
    ship_package(docs.sparkSession)
    names = [f"`{name}`" for name in docs.columns if name not in ("doc_id", "text")]
    others = [F.struct(*names).alias("others")] if names else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *others)
    placed = texts.where(F.col("doc_id").isNotNull())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = repeated_spans(placed, max(LEAST_SLICES, -(-total // SLICE_BYTES))).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "more")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in block_texts(batch.column(1)):
                part = batch.slice(first, last - first)
                kept, spans = cut_runs(data, offsets, part.column("runs"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(spans, _SPANS), pa.array(kept, pa.binary()),
                     *part.columns[2:-1]], names=["doc_id", "n_bytes", "spans", "kept", *part.schema.names[2:-1]])

    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                         T.StructField("end", T.LongType())]))),
        T.StructField("kept", T.BinaryType()), *texts.schema.fields[2:]])
    whole = texts.where(F.col("doc_id").isNull()).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.encode("text", "UTF-8").alias("kept"),
        *texts.columns[2:])
    return placed.join(found, "doc_id", "left").mapInArrow(cut, schema).unionByName(whole)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def cut_runs(data: np.ndarray, offsets: np.ndarray, runs: pa.ListArray) -> tuple[list[bytes], list[list[dict]]]:
    """The bytes of each text outside its runs, and the stretches taken out."""
    sizes = np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = runs.flatten()
    start = flat.field("start").to_numpy().astype(np.int64) + np.repeat(offsets[:-1], sizes)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + flat.field("more").to_numpy() + LENGTH, -1)
    covered = np.cumsum(edges)[:-1] > 0
    kept, spans = [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside = covered[a:b]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]))).tolist()
        kept.append(data[a:b][~inside].tobytes() if turns else data[a:b].tobytes())
        spans.append([{"start": x, "end": y} for x, y in zip(turns[::2], turns[1::2])])
    return kept, spans


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its size, how much was removed in how many stretches, and what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from every text of ``documents``."""
    return removal_digests(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
