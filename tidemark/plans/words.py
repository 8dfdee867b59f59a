"""Word counting over the text line stream.

Tokenising is ``regexp_extract_all(lower(line))`` plus ``posexplode``: it
runs in the JVM inside whole-stage code generation and handles every line in
full.  Counting aggregates partially before the shuffle, so a hot word such as
'the' is summed map-side.  Running counts per word use the bucketed prefix
scan so that a hot word is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import explode_tokens, route_by_length, tokens
from tidemark.functions.time import utc_date_of
from tidemark.operators import scan
from tidemark.operators.ranking import top_n
from tidemark.sources.tables import text_lines

# DuckDB lower-cases with the simple mapping; the statements below first
# spell out the one full mapping that yields an ASCII letter plus a mark.
_SQL_TOKENS = ("regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), "
               "'[a-z0-9_]+')")


def arrival_window_end_ms(ts: str | Column, size_seconds: int) -> Column:
    """Exclusive end (epoch ms) of the epoch-aligned window holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    size_us = size_seconds * 1_000_000
    return F.floor((us - F.pmod(us, F.lit(size_us)) + F.lit(size_us)) / F.lit(1000)).cast("long")


def token_rows(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence with ``pos`` (1-based) and ``token``."""
    return explode_tokens(lines.select(*keep, "line"), keep=keep)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into lower-case word tokens with their positions."""
    return token_rows(text_lines(spark, tables_dir), ["seq"])


LINE_TOKENS_SQL = f"""
SELECT seq, CAST(p AS INTEGER) AS pos, t[p] AS token
FROM (SELECT seq, {_SQL_TOKENS} AS t FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS p)
"""


def route_word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token routed by length to 'main' (< 5), 'equalFive' or 'overFive'."""
    toks = token_rows(text_lines(spark, tables_dir), ["seq"])
    return toks.select("seq", "pos", "token", route_by_length("token").alias("route"))


ROUTE_WORD_LENGTHS_SQL = f"""
SELECT seq, CAST(p AS INTEGER) AS pos, t[p] AS token,
       CASE WHEN length(t[p]) < 5 THEN 'main' WHEN length(t[p]) = 5 THEN 'equalFive'
            ELSE 'overFive' END AS route
FROM (SELECT seq, {_SQL_TOKENS} AS t FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS p)
"""


def write_routes(routed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each route to its own folder ``route=<name>`` below ``path``."""
    routed.write.mode(mode).partitionBy("route").parquet(path)


def word_counts(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    words = lines.select(*by, F.explode(tokens("line")).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all text lines."""
    return word_counts(text_lines(spark, tables_dir))


WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_SQL_TOKENS}) AS word FROM text_lines)
GROUP BY 1
"""


def word_count_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per source channel."""
    return word_counts(text_lines(spark, tables_dir), ["channel"])


WORD_COUNT_BY_CHANNEL_SQL = f"""
SELECT channel, word, count(*) AS count
FROM (SELECT channel, unnest({_SQL_TOKENS}) AS word FROM text_lines)
GROUP BY 1, 2
"""


# The least score of a keyword: chance alone reaches it once in a thousand words.
KEYWORD_SCORE = 10.83


def channel_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words significantly more frequent in one channel than in all others, by log-likelihood."""
    lines = text_lines(spark, tables_dir)
    # One row per channel: its tokens, and those of the others.
    sizes = lines.groupBy("channel").agg(F.sum(F.size(F.coalesce(tokens("line"), F.array()))).alias("m"))
    sizes = sizes.withColumn("n", F.sum("m").over(Window.partitionBy()) - F.col("m"))
    counts = word_counts(lines, ["channel"])
    # A word has at most one row per channel.
    others = F.sum("count").over(Window.partitionBy("word")) - F.col("count")
    a, b, m, n = (F.col(c).cast("double") for c in ("count", "other_count", "m", "n"))
    share = (a + b) / (m + n)
    score = 2 * (a * F.log(a / (m * share)) + F.when(b > 0, b * F.log(b / (n * share))).otherwise(F.lit(0.0)))
    scored = counts.withColumn("other_count", others).join(sizes, "channel").where(a * n > b * m)
    return scored.select("channel", "word", "count", "other_count", score.alias("score")).where(
        F.col("score") >= KEYWORD_SCORE)


CHANNEL_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_CHANNEL_SQL}),
t AS (SELECT *, sum(count) OVER (PARTITION BY word) - count AS b,
             sum(count) OVER (PARTITION BY channel) AS m, sum(count) OVER () AS total FROM c),
p AS (SELECT channel, word, count::DOUBLE AS a, b::DOUBLE AS b, m::DOUBLE AS m,
             (total - m)::DOUBLE AS n, (count + b)::DOUBLE / total AS p FROM t),
s AS (SELECT *, 2 * (a * ln(a / (m * p)) + CASE WHEN b > 0 THEN b * ln(b / (n * p)) ELSE 0 END) AS score
      FROM p WHERE a * n > b * m)
SELECT channel, word, a::BIGINT AS count, b::BIGINT AS other_count, score FROM s WHERE score >= 10.83
"""


def top_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words in each hour of arrival."""
    lines = text_lines(spark, tables_dir).select(
        arrival_window_end_ms("arrival_ts", 3600).alias("window_end"), "line")
    counts = word_counts(lines, ["window_end"])
    ranked = top_n(counts, 10, group=["window_end"],
                   order=[F.col("count").desc(), F.col("word").asc()])
    return ranked.select("window_end", "rank", "word", "count")


TOP_WORDS_HOURLY_SQL = f"""
WITH c AS (
  SELECT window_end, word, count(*) AS count
  FROM (SELECT (floor(epoch_us(arrival_ts) / 3600000000) + 1)::BIGINT * 3600000 AS window_end,
               unnest({_SQL_TOKENS}) AS word FROM text_lines)
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word) AS rank FROM c)
SELECT window_end, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 10
"""


def window_word_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-second arrival window, a map from each word to its occurrences."""
    lines = text_lines(spark, tables_dir).select(
        arrival_window_end_ms("arrival_ts", 60).alias("window_end"), "line")
    counts = word_counts(lines, ["window_end"])
    return counts.groupBy("window_end").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("word_counts"))


def text_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily line and token statistics per channel."""
    lines = text_lines(spark, tables_dir).select(
        "channel", utc_date_of("arrival_ts").alias("arrival_date"), "line",
        tokens("line").alias("toks"))
    per_line = lines.groupBy("channel", "arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").isNull(), F.lit(1))).alias("null_lines"),
        F.count(F.when(F.col("line").isNotNull() & (F.size("toks") == 0), F.lit(1)))
         .alias("empty_lines"),
        F.sum(F.when(F.col("line").isNotNull(), F.size("toks")).otherwise(F.lit(0)))
         .cast("long").alias("tokens"),
        F.max(F.length("line")).cast("int").alias("max_chars"))
    distinct_words = (lines.select("channel", "arrival_date", F.explode("toks").alias("w"))
                      .distinct()
                      .groupBy("channel", "arrival_date")
                      .agg(F.count(F.lit(1)).alias("distinct_words")))
    out = per_line.join(distinct_words, ["channel", "arrival_date"], "left")
    return out.select("channel", "arrival_date", "lines", "null_lines", "empty_lines", "tokens",
                      F.coalesce(F.col("distinct_words"), F.lit(0)).alias("distinct_words"),
                      "max_chars")


TEXT_LINE_STATS_SQL = f"""
WITH l AS (
  SELECT channel, CAST(arrival_ts AS DATE) AS arrival_date, line, {_SQL_TOKENS} AS t
  FROM text_lines),
a AS (
  SELECT channel, arrival_date, count(*) AS lines,
         count(*) FILTER (WHERE line IS NULL) AS null_lines,
         count(*) FILTER (WHERE line IS NOT NULL AND len(t) = 0) AS empty_lines,
         coalesce(sum(len(t)), 0)::BIGINT AS tokens, max(length(line))::INTEGER AS max_chars
  FROM l GROUP BY 1, 2),
d AS (
  SELECT channel, arrival_date, count(DISTINCT w) AS distinct_words
  FROM (SELECT channel, arrival_date, unnest(t) AS w FROM l) GROUP BY 1, 2)
SELECT a.channel, a.arrival_date, lines, null_lines, empty_lines, tokens,
       coalesce(distinct_words, 0) AS distinct_words, max_chars
FROM a LEFT JOIN d USING (channel, arrival_date)
"""


def short_word_counts(lines: DataFrame, *, short_below: int = 5,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Running count of each word shorter than ``short_below``, per occurrence.

    Occurrences are ordered by (line seq, position).  The scan splits each
    word's occurrences into seq ranges so a hot word is spread over tasks.
    """
    toks = token_rows(lines, ["seq"]).where(F.length("token") < short_below)
    out = scan.running(toks.withColumnRenamed("token", "word"), [scan.count("running_count")],
                       order=["seq", "pos"], keys=["word"], rows_per_bucket=rows_per_bucket)
    return out.select("seq", "pos", "word", "running_count")


def short_word_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each word under five characters, one row per occurrence."""
    return short_word_counts(text_lines(spark, tables_dir))


SHORT_WORD_RUNNING_COUNT_SQL = f"""
WITH t AS (
  SELECT seq, CAST(p AS INTEGER) AS pos, t[p] AS word
  FROM (SELECT seq, {_SQL_TOKENS} AS t FROM text_lines),
       LATERAL (SELECT unnest(range(1, len(t) + 1)) AS p))
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t WHERE length(word) < 5
"""


def long_word_routes(lines: DataFrame, *, short_below: int = 5) -> DataFrame:
    """Tokens of exactly and more than ``short_below`` characters, tagged by route,
    the side outputs of the short-word running count."""
    toks = token_rows(lines, ["seq"]).where(F.length("token") >= short_below)
    return toks.select("seq", "pos", "token", route_by_length("token", short_below).alias("route"))


WINDOW_WORD_MAP_SQL = f"""
WITH c AS (
  SELECT window_end, word, count(*) AS count
  FROM (SELECT (floor(epoch_us(arrival_ts) / 60000000) + 1)::BIGINT * 60000 AS window_end,
               unnest({_SQL_TOKENS}) AS word FROM text_lines)
  GROUP BY 1, 2)
SELECT window_end, map_from_entries(list(struct_pack(k := word, v := count))) AS word_counts
FROM c GROUP BY 1
"""
