"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted, hashed n-grams of two and
three characters, without regard to case.  It is trained with follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at exactly zero, and its probabilities
are calibrated with one temperature.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.packed import block_texts
from tidemark.llm.quality_model import held_out
from tidemark.session import ship_package

BUCKETS = 1 << 14
# Labelled documents per language the weights are fitted on, at most.
TRAINING_ROWS = 800
SIZES = (2, 3)
UNKNOWN = "und"



def _folded(code: int) -> int:
    """Letters in lower case, marks as they are, and a space for all else."""
    char = chr(code)
    lower = char.lower()
    return ord(lower if len(lower) == 1 else char) if unicodedata.category(char)[0] in "LM" else 32


_FOLD = np.array([_folded(code) for code in range(1 << 16)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # (buckets,)
    weights: np.ndarray  # (buckets, languages)
    bias: np.ndarray
    temperature: float

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        logits = (sums + self.bias) / self.temperature
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of UTF-8 bytes, and the byte at which each character begins."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[starts].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0xC0)
    first, lead = starts[wide], codes[wide]
    sizes = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x7F >> sizes).astype(np.uint32)
    for step in (1, 2, 3):
        more = sizes > step
        follow = data[np.minimum(first[more] + step, len(data) - 1)]
        points[more] = points[more] << np.uint32(6) | (follow & 0x3F)
    codes[wide] = points
    return np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes), starts


def gram_buckets(codes: np.ndarray) -> list[np.ndarray]:
    """The bucket of the n-gram that starts at each character, for each n of ``SIZES``."""
    found = []
    for size in SIZES:
        grams = np.full(max(len(codes) - size + 1, 0), size, np.uint32)
        for step in range(size):
            grams = grams * np.uint32(0x01000193) ^ codes[step:len(codes) - size + 1 + step]
        grams *= np.uint32(0x9E3779B1)
        found.append((grams >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64))
    return found


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The number of n-grams per bucket, for each text of a block."""
    codes, starts = characters(data)
    grams = gram_buckets(codes)
    bounds = np.searchsorted(starts, offsets).tolist()
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield sum(np.bincount(part[start:max(end - size + 1, start)], minlength=BUCKETS)
                  for size, part in zip(SIZES, grams))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each bucket occurs, and the number of texts.

    Every task sends one row of ``BUCKETS`` counts, and Spark adds them up per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in block_texts(batch.column(0)):
                for counts in gram_counts(data, offsets):
                    found[:BUCKETS] += counts > 0
            rows += batch.num_rows
        found[BUCKETS] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)],
                                         names=["bucket", "texts"])

    totals = np.zeros(BUCKETS + 1, np.int64)
    counted = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    for row in counted.collect():
        totals[row["bucket"]] = row["texts"]
    return totals[:BUCKETS], int(totals[BUCKETS])


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
        alpha: float = 20.0, beta: float = 1.0, lasso: float = 0.002, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader with L1 and L2 penalties."""
    pull, square = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def solve(at):
        z, n = pull[at], square[at]
        return np.where(np.abs(z) <= lasso, 0.0,
                        -(z - np.sign(z) * lasso) / ((beta + np.sqrt(n)) / alpha + ridge))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            at, values = np.append(at, BUCKETS), np.append(values, 0.05)
            weights = solve(at)
            logits = values @ weights
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            slope = values[:, None] * chance
            step = (np.sqrt(square[at] + slope ** 2) - np.sqrt(square[at])) / alpha
            pull[at] += slope - step * weights
            square[at] += slope ** 2
    weights = solve(np.arange(BUCKETS + 1))
    return weights[:BUCKETS], weights[BUCKETS] * 0.05


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from the text and language of all documents with both; None without any.

    Document frequencies come from every such document, weights from at most ``rows``
    documents per language, and the temperature from every fifth of those.
    """
    ship_package(docs.sparkSession)
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies, total = document_frequencies(usable.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)) + 0.1
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, rows / sizes[lang]))))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, values = [], []
            for _, _, data, offsets in block_texts(batch.column(1)):
                for counts in gram_counts(data, offsets):
                    at = np.flatnonzero(counts)
                    buckets.append(at.astype(np.int32))
                    values.append((counts[at] / max(counts.sum(), 1) * idf[at]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], names=["doc_id", "lang", "buckets", "weights"])

    sample = chosen.mapInArrow(weigh, "doc_id long, lang string, buckets array<int>, weights array<float>").toPandas()
    sample = sample.sort_values("doc_id")
    examples = list(zip(sample["buckets"], sample["weights"]))
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    tuned = np.arange(len(examples)) % 5 == 4
    if not tuned.any():
        tuned[:] = True
    weights, bias = fit([x for x, skip in zip(examples, tuned) if not skip or tuned.all()],
                        labels[~tuned | tuned.all()], len(languages))
    logits = np.array([values @ weights[at] for (at, values), use in zip(examples, tuned) if use]).reshape(-1, len(languages))
    model = [LanguageModel(languages, idf, weights, bias, t) for t in np.geomspace(0.05, 20, 60)]
    truth = labels[tuned]
    losses = [-np.log(m.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).sum() for m in model]
    return model[int(np.argmin(losses))]


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) for every whole text.

    A null text and a text without any letter get "und" with score 0, as do all texts
    when there was nothing to learn from.  Existing columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    flag = "has_letter" + "_" * max(map(len, docs.columns))  # no column of the table has a name this long
    lettered = docs.withColumn(flag, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    table = None if model is None else (model.weights * model.idf[:, None]).astype(np.float32)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            known = batch.column(flag).to_numpy(zero_copy_only=False)
            if model is not None:
                for first, last, data, offsets in block_texts(batch.column(text)):
                    counts = [(x, x.sum()) for x in gram_counts(data, offsets)]
                    sums = np.array([x @ table / max(n, 1) for x, n in counts])
                    chances = model.probabilities(sums)
                    names[first:last] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                    scores[first:last] = chances.max(axis=1)
                names[~known], scores[~known] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return lettered.mapInArrow(classify, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = held_out(parts=4, part=2)
    return predict(docs.select("doc_id", "text"), train(docs.where(~out))).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
