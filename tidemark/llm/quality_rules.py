"""Quality filtering by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one statistic of a document and votes good, bad, or abstains.
How far each rule can be trusted is estimated by expectation-maximisation over the
votes of all documents, without labels; a document is kept when the posterior
probability that it is good reaches one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.doc_stats import COUNTS, text_stats
from tidemark.llm.staging import staged
from tidemark.session import ship_package

# (name, numerator, denominator, good from, good to, bad below, bad above): a ratio in
# the good range votes good, one below or above the bad bounds votes bad, others abstain.
RULES = (
    ("symbols", "n_symbols", "n_words", 0.0, 0.05, -1.0, 0.15),
    ("phrases", "n_repeat_words", "n_words", 0.0, 0.15, -1.0, 0.35),
    ("lines", "n_dup_lines", "n_lines", 0.0, 0.1, -1.0, 0.5),
    ("capitals", "n_upper", "word_chars", 0.0, 0.15, -1.0, 0.3),
    ("marks", "n_marks", "word_chars", 0.002, 0.08, 0.0, 0.15),
    ("variety", "n_distinct_words", "n_words", 0.3, 1.0, 0.1, 2.0),
    ("word_length", "word_chars", "n_words", 3.0, 11.0, 2.0, 15.0),
)


def document_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the statistics of every whole text (null or empty: all zero)."""
    ship_package(docs.sparkSession)
    kept = docs.select(key, text)
    schema = T.StructType([kept.schema[key], *(T.StructField(name, T.LongType()) for name in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_stats(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(stats[name], pa.int64()) for name in COUNTS)],
                names=[key, *COUNTS])

    return kept.mapInArrow(count, schema)


def vote(rule: tuple) -> Column:
    """1 for good, -1 for bad, 0 for an abstention."""
    _, part, whole, good_from, good_to, bad_below, bad_above = rule
    ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return (F.when((ratio < bad_below) | (ratio > bad_above), -1)
            .when((ratio >= good_from) & (ratio <= good_to), 1).otherwise(0))


def learn_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of "good" for each vote pattern, from how often patterns occur.

    Rules are taken as independent given the quality.  For either quality a rule has
    its own rates of voting good, bad and abstaining; they start from the majority
    vote and are smoothed by one pseudo-document, so no rate becomes 0.
    """
    if not len(votes):
        return np.zeros(0)
    balance = votes.sum(axis=1) / np.maximum(np.abs(votes).sum(axis=1), 1)
    good = np.clip(0.5 + 0.45 * balance - 0.3 * (votes == -1).any(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for share, sign in ((good, 1), (1 - good, -1)):
            weight = share * counts
            odds += sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for value in (-1, 0, 1):
                rate = ((votes == value) * weight[:, None]).sum(axis=0) + 1 / 3
                odds += sign * ((votes == value) * np.log(rate / (weight.sum() + 1))).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good


def judge(counted: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Add ``posterior``: the probability that a document is good.

    ``counted`` holds the columns of ``document_counts``.  Only the number of documents
    per vote pattern, at most 3 ** len(rules) rows, reaches the Spark driver.
    """
    pattern = F.array(*(vote(rule).cast("int") for rule in rules))
    voted = counted.withColumn("votes", pattern)
    seen = voted.groupBy("votes").count().collect()
    votes = np.array([row["votes"] for row in seen], dtype=np.int64).reshape(-1, len(rules))
    posteriors = learn_posteriors(votes, np.array([row["count"] for row in seen], dtype=np.float64))
    table = counted.sparkSession.createDataFrame(
        [(row["votes"], float(p)) for row, p in zip(seen, posteriors)], "votes array<int>, posterior double")
    return voted.join(F.broadcast(table), "votes")


def filter_documents(docs: DataFrame) -> DataFrame:
    """The counts behind the rules, and whether each document is kept.

    Texts of fewer than 50 words, or with over half of their words in repeated
    three-word phrases, fail at once; the learned vote decides on the rest.  Null and
    empty texts count no words and fail; repeated rows are judged alike.
    """
    counted = staged(document_counts(docs), "quality-rules")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.col("posterior") >= 0.5)).alias("kept"),
        "posterior")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return filter_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
