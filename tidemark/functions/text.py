"""Tokenising expressions.

A line is lower-cased with Unicode's default full case mapping (Spark's
``lower``: 'İ' becomes 'i' followed by U+0307), then every maximal run of
ASCII letters, digits and underscore is a token.  Everything else separates,
so accented letters split words ('Größe' gives 'gr', 'e').  The whole line is
tokenised, however long; null and empty lines have no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# After lower-casing no ASCII upper-case letter is left, so the class below is
# the ASCII word class [A-Za-z0-9_].
TOKEN_PATTERN = "[a-z0-9_]+"


def tokens(line: str | Column) -> Column:
    """Array of the line's tokens, in order (null for a null line)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def explode_tokens(df: DataFrame, line: str = "line", *, keep: list[str] | None = None,
                   pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token occurrence with its 1-based position in the line.

    ``keep`` lists the columns carried along (default: all but the line).
    Lines without tokens give no rows.
    """
    keep = [c for c in df.columns if c != line] if keep is None else keep
    return (df.select(*keep, F.posexplode(tokens(line)).alias("_p", token))
              .select(*keep, (F.col("_p") + 1).cast("int").alias(pos), token))


def route_by_length(token: str | Column, short_below: int = 5) -> Column:
    """Route a token by its length: 'main' (< n), 'equalFive' (= n), 'overFive' (> n)."""
    c = F.col(token) if isinstance(token, str) else token
    n = F.length(c)
    return (F.when(n < short_below, F.lit("main"))
             .when(n == short_below, F.lit("equalFive"))
             .otherwise(F.lit("overFive")))
