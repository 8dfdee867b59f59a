"""Word phrases that occur more often than their parts would suggest.

Frequent phrases are found by partitioning.  Each partition of the texts is mined on its own
for hashes of phrases, and the counts of all partitions are added up.  Hashes with the support
wanted are united, and a last pass counts their phrases over the whole corpus.

What passes carry to the next one is a bit array of fixed size that holds every frequent
phrase and a few others by chance.  It only spares work: results are exact however full it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.hash_filter import HashFilter
from tidemark.llm.packed import BYTE_CODES, block_texts, mix, rows_of, run_hashes, word_starts
from tidemark.llm.staging import staged
from tidemark.session import ship_package

UNKNOWN = "und"
# Phrases that a task holds before it counts them and hands them on.
HELD_PHRASES = 1 << 21
# Counts that a task hands on at a time; Spark takes each such batch into memory whole.
COUNTS_A_BATCH = 1 << 16
# Ranges of hashes, each of which is counted as a whole, and the bits that tell hashes apart within one.
HASH_RANGES, RANGE_BITS = 1 << 11, 28
# Scores reach 1,000,000, so a language has a thousand steps of this size.
SCORE_STEP = 1000

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[list(b" \t")] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z in lower case
_FOLD[9] = 32
_CODES = np.where(IS_GAP, np.uint64(0), BYTE_CODES[_FOLD])


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  # bytes in lower case
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray  # of word and language
    joined: np.ndarray  # whether the next word follows in the same piece of text

    def phrases(self, longest: int, frequent: HashFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first words, hashes) of all phrases of one word to ``longest``.

        With ``frequent``, phrases of three words and more are left out where two words that
        follow each other in them are no frequent pair.
        """
        at, total, joined = np.arange(len(self.hashes)), self.hashes, self.joined
        for length in range(1, longest + 1):
            if length > 1:
                keep = joined[at + length - 2]
                at = at[keep]
                total = mix(total[keep] * np.uint64(3) + self.hashes[at + length - 1])
            yield length, at, total
            if length == 2 and frequent is not None:
                keep = frequent.holds(short_hashes(total))
                at, total = at[keep], total[keep]
                joined = np.zeros_like(joined)
                joined[at] = True


def words_of(column: pa.Array, languages: np.ndarray) -> Iterator[Words]:
    """The words of a string column, block by block; ``languages`` holds a hash for each row."""
    for first, last, data, offsets in block_texts(column):
        starts = word_starts(data, offsets, IS_GAP)
        if not len(starts):
            continue
        rows = rows_of(starts, offsets)
        # A word ends at the next gap or with its text.
        gaps = np.flatnonzero(IS_GAP[data])
        following = np.append(gaps, len(data))[np.searchsorted(gaps, starts)]
        breaks = np.cumsum(IS_BREAK[data], dtype=np.int32)[starts]
        joined = np.zeros(len(starts), dtype=bool)
        joined[:-1] = (breaks[1:] == breaks[:-1]) & (rows[1:] == rows[:-1])
        rows = rows + first
        hashes = mix(run_hashes(_CODES[data], starts) + languages[rows])
        yield Words(_FOLD[data], starts, np.minimum(following, offsets[rows - first + 1]), rows, hashes, joined)


def language_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    values = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(values, np.uint64)[coded.indices.to_numpy()]


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - RANGE_BITS - HASH_RANGES.bit_length() + 1)


def short_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes by which frequent phrases are known: a few phrases share one by chance."""
    return mix(_short(hashes))


def packed_counts(hashes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """(part, size, packed): how often each hash occurs, up to ``most``, by range of hashes.

    Sorted hashes differ little from one to the next, so their differences take a fraction of the
    room of rows with a hash and a count each.
    """
    keys = np.sort(_short(hashes))
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.minimum(np.diff(np.append(firsts, len(keys))), most).astype(np.uint32)
    keys = keys[firsts]
    part = (keys >> np.uint64(RANGE_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    steps = np.diff(keys, prepend=keys[:1])
    steps[starts] = keys[starts] & np.uint64((1 << RANGE_BITS) - 1)
    cells = np.stack([steps.astype(np.uint32), counts], axis=1).view(np.uint8)
    ends = np.append(starts[1:], len(keys))
    packed = [pa.compress(cells[x:y].T.tobytes(), codec="zstd", asbytes=True) for x, y in zip(starts.tolist(), ends.tolist())]
    yield pa.RecordBatch.from_arrays(
        [pa.array(part[starts]), pa.array((ends - starts).astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "size", "packed"])


def unpacked_counts(size: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes within their range, and their counts."""
    cells = np.frombuffer(pa.decompress(packed, decompressed_size=8 * size, codec="zstd"), np.uint8).reshape(8, size)
    steps, counts = np.ascontiguousarray(cells.T).view(np.uint32).T
    return np.cumsum(steps, dtype=np.uint32), counts


def frequent_phrases(texts: DataFrame, support: int, hashes: Callable[[Words], Iterator[np.ndarray]]) -> HashFilter:
    """Phrases that occur at least ``support`` times in all partitions together.

    ``hashes`` gives the phrases to count of a block of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(HELD_PHRASES, np.uint64), 0
        for batch in batches:
            for words in words_of(batch.column(0), language_hashes(batch.column(1))):
                for part in hashes(words):
                    while len(part):
                        taken = part[:HELD_PHRASES - size]
                        held[size:size + len(taken)] = taken
                        size, part = size + len(taken), part[len(taken):]
                        if size == HELD_PHRASES:
                            yield from packed_counts(held, support)
                            size = 0
        if size:
            yield from packed_counts(held[:size], support)

    def add(table: pa.Table) -> pa.Table:
        parts = [unpacked_counts(*row) for row in zip(table.column("size").to_pylist(), table.column("packed").to_pylist())]
        keys, counts = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = keys[firsts[np.add.reduceat(counts[order], firsts, dtype=np.int64) >= support]].astype(np.uint64)
        often |= np.uint64(table.column("part")[0].as_py() << RANGE_BITS)
        return pa.table({"key": mix(often).view(np.int64)})

    counted = texts.mapInArrow(count, "part int, size int, packed binary")
    return HashFilter.of(counted.groupBy("part").applyInArrow(add, "key long"))


def count_phrases(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to ``longest`` words with ``support``.

    A row with a null phrase tells how many words each language has.
    """
    ship_package(texts.sparkSession)
    pairs = frequent_phrases(texts, support, lambda words: (h for _, _, h in words.phrases(min(2, longest))))
    wanted = pairs
    if longest > 2:
        wanted |= frequent_phrases(texts, support, lambda words: (
            h for length, _, h in words.phrases(longest, pairs) if length > 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        totals = np.zeros(0, np.int64)
        held: list[tuple[np.ndarray, ...]] = []
        texts_held: list[np.ndarray] = []
        size = base = 0

        def counted() -> Iterator[pa.RecordBatch]:
            hashes, starts, ends, lengths, codes = (np.concatenate(part) for part in zip(*held))
            _, firsts, counts = np.unique(hashes, return_index=True, return_counts=True)
            data = np.concatenate(texts_held).tobytes()
            for at in range(0, len(firsts), COUNTS_A_BATCH):
                first, n = firsts[at:at + COUNTS_A_BATCH], counts[at:at + COUNTS_A_BATCH]
                phrases = [b" ".join(filter(None, data[a:b].split(b" "))) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(names), pa.string()).take(pa.array(codes[first])), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(lengths[first]), pa.array(n)], names=["lang", "phrase", "words", "n"])

        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            codes = np.array([names.setdefault(x, len(names)) for x in coded.dictionary.to_pylist()], np.int32)[coded.indices.to_numpy()]
            totals = np.append(totals, np.zeros(len(names) - len(totals), np.int64))
            for words in words_of(batch.column(0), language_hashes(batch.column(1))):
                totals += np.bincount(codes[words.rows], minlength=len(names))
                for length, at, hashes in words.phrases(longest, pairs):
                    keep = wanted.holds(short_hashes(hashes))
                    at = at[keep]
                    held.append((hashes[keep], words.starts[at] + base, words.ends[at + length - 1] + base,
                                 np.full(len(at), length, np.int32), codes[words.rows[at]]))
                    size += len(at)
                texts_held.append(words.data)
                base += len(words.data)
                if max(size, base >> 4) >= HELD_PHRASES // 4:  # with their places, phrases take four times the room
                    yield from counted()
                    held, texts_held, size, base = [], [], 0, 0
        if held:
            yield from counted()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(names), pa.string()), pa.nulls(len(names), pa.string()), pa.array([0] * len(names), pa.int32()),
             pa.array(totals)], names=["lang", "phrase", "words", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(
        F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support))


def _parts(words: Column, length: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))))


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts stick together.

    Texts are split into pieces at punctuation and line breaks, and those into words at spaces
    and tabs, A-Z in lower case.  Candidates are phrases of 2 to ``longest`` words that occur
    ``support`` times.  Cut in two, a phrase scores 2,000,000 times its count divided by the
    sum of the counts of both parts, rounded down; the cut with the lowest score tells.  A
    phrase is left out if one longer phrase makes up ``covered`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts ``l`` and
    ``r``, the words ``n`` of the language, and ``score``.  Null and empty texts have no words;
    a null language counts as ``und``.  Repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    counts = staged(count_phrases(texts, support, longest), "phrases")
    known = counts.where(F.col("phrase").isNotNull())
    phrases = known.where(F.col("words") > 1).withColumnRenamed("n", "a")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - words)"))
    cut = cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.col("words") > 2).select("lang", "a", F.explode(_parts(F.split("phrase", " "), F.col("words"))).alias("phrase"))
    within = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    free = staged(free.select("lang", "phrase", "a", "cut", F.expr(f"cut.score div {SCORE_STEP}").alias("step")), "scored")
    # Only the steps of the score that hold the first ``top`` are ranked, as ranking takes one task a language.
    higher = Window.partitionBy("lang").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = free.groupBy("lang", "step").count().withColumn("before", F.coalesce(F.sum("count").over(higher), F.lit(0))).where(
        F.col("before") < top).groupBy("lang").agg(F.min("step").alias("lowest"))
    free = free.join(F.broadcast(lowest), "lang").where("step >= lowest")  # one row a language
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
