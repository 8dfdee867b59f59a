"""From raw documents to training tokens: filter, deduplicate, mix, encode.

Each stage takes the documents that the one before it kept and returns documents again;
the last returns their tokens.  Stages are written as Parquet and read back, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_texts, tokenizer_path
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality_model import THRESHOLD, score, train
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model, name="quality_score").where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds.

    What is left of a character that was cut in half goes too.
    """
    left = F.col("kept").cast("string")
    text = F.coalesce(F.try_validate_utf8(left), F.replace(F.make_valid_utf8(left), F.lit("\ufffd"), F.lit("")))
    cut = remove_repeats(docs).withColumn("text", text).select("doc_id", "text", "others.*")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that every prefix follows the weights of the sources."""
    return mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    Sorting by ``position`` gives the order in which the documents were stored, the mix.
    """
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    position = F.struct(F.expr("try_cast(file as long)").alias("file"), F.input_file_block_start().alias("block"),
                        F.monotonically_increasing_id().alias("row"))
    placed = docs.select("doc_id", "source", "text", file.alias("file")).select(
        "doc_id", "source", "text", position.alias("position"))
    return encode_texts(placed, tokenizer_path(), decoded="decoded").select(
        "position", "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
