"""Delivered headerless CSV feeds of clickstream events.

A feed line is meant as ``user_id,item_id,category_id,behavior,timestamp``.
Parsing is strict and runs entirely in Spark SQL expressions:

* one trailing carriage return is dropped;
* a blank line, or the header line, is *skipped*;
* a *good* line splits on ',' into exactly five fields, where user_id,
  item_id and timestamp are decimal integers fitting 64 bits and category_id
  one fitting 32 bits (optional leading '-', no spaces, quotes or '+', not
  empty); the behaviour is kept byte for byte;
* every other line is *bad* and goes to quarantine with a reason.

Redelivered files repeat the same (file_name, line_no) rows; such rows are
one line and are loaded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = "user_id,item_id,category_id,behavior,timestamp"
FIELDS = ("user_id", "item_id", "category_id", "behavior", "timestamp")
_INT = r"^-?[0-9]+\z"

GOOD, BAD, SKIPPED = "good", "bad", "skipped"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _int_field(text: Column, dtype: str) -> Column:
    """Typed value of a strict decimal field, null when it is not one or overflows."""
    return F.when(text.rlike(_INT), text.try_cast(dtype))


# The shape of a good line after the carriage return is dropped: integer,
# integer, integer, any text without a comma, integer.
GOOD_SHAPE = r"^-?[0-9]+,-?[0-9]+,-?[0-9]+,[^,]*,-?[0-9]+\z"


def parse_lines(feed: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` (good, bad, skipped), ``reason`` and the five typed fields.

    One regular expression checks a line's shape; the numbers are then typed
    with ``try_cast``, which is null when a value does not fit its width.
    """
    staged = feed.select("*", _strip_cr(F.col(line)).alias("_text"))
    text = F.col("_text")
    parts = F.split(text, ",", -1)
    shaped = text.rlike(GOOD_SHAPE)
    typed = {
        "user_id": F.when(shaped, F.get(parts, 0).try_cast("bigint")),
        "item_id": F.when(shaped, F.get(parts, 1).try_cast("bigint")),
        "category_id": F.when(shaped, F.get(parts, 2).try_cast("int")),
        "behavior": F.when(shaped, F.get(parts, 3)),
        "timestamp": F.when(shaped, F.get(parts, 4).try_cast("bigint")),
    }
    blank = F.regexp_replace(text, "[ \t]", "") == F.lit("")
    header = text == F.lit(HEADER)
    typed_df = staged.select(*feed.columns, "_text", blank.alias("_blank"),
                             header.alias("_header"), shaped.alias("_shaped"),
                             *[typed[k].alias(k) for k in FIELDS])
    fits = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("category_id").isNotNull() & F.col("timestamp").isNotNull())
    n = F.size(F.split(F.col("_text"), ",", -1))
    reason = (F.when(F.col("_blank"), F.lit("blank line"))
               .when(F.col("_header"), F.lit("header line"))
               .when(n != 5, F.concat(F.lit("expected 5 fields, found "), n.cast("string")))
               .when(~F.col("_shaped"), F.lit("a number field is not a plain decimal integer"))
               .when(~fits, F.lit("a number does not fit its type")))
    status = (F.when(F.col("_blank") | F.col("_header"), F.lit(SKIPPED))
               .when(F.col("_shaped") & fits, F.lit(GOOD))
               .otherwise(F.lit(BAD)))
    return typed_df.select(*feed.columns, status.alias("status"), reason.alias("reason"),
                           *[F.when(status == F.lit(GOOD), F.col(k)).alias(k) for k in FIELDS])


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): redelivered copies collapse to one.

    Copies are identical rows, so a plain ``distinct`` (a hash aggregate on
    the three columns, partial before the shuffle) removes them.
    """
    return feed.select("file_name", "line_no", "line").distinct()


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed clickstream rows of the good lines, with their file and line number."""
    return parsed.where(F.col("status") == F.lit(GOOD)).select("file_name", "line_no", *FIELDS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with file, line number, text and the reason."""
    return parsed.where(F.col("status") == F.lit(BAD)).select("file_name", "line_no", "line",
                                                               "reason")


def split_files(files: DataFrame, *, path: str = "file_name", body: str = "body") -> DataFrame:
    """Whole delivered files (name, text) to numbered lines (file_name, line_no, line).

    A final newline ends the last line and does not start another one.
    """
    lines = F.split(F.regexp_replace(F.col(body), "\n\\z", ""), "\n", -1)
    return (files.select(F.col(path).alias("file_name"), F.posexplode(lines).alias("i", "line"))
                 .select("file_name", (F.col("i") + 1).cast("long").alias("line_no"), "line"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files below ``path`` as (file_name, line_no, line).

    Each file is read whole (``wholetext``) so that line numbers are exact;
    delivered files are small, a few thousand lines each.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("body"))
    return split_files(files)


def feed_file_stream(spark: SparkSession, folder: str, *,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered CSV files arriving in ``folder`` as a stream of numbered lines."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.input_file_name().alias("file_name"),
                                       F.col("value").alias("body"))
    return split_files(files)
