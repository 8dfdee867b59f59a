"""Top-N per group.

``row_number`` over a window partitioned by the group lets Spark plan a
``WindowGroupLimit``: each task keeps only its local top N per group before
the shuffle, so a group with millions of candidates ships at most N rows per
task.  Ties are broken by the given columns so results are deterministic.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, *, group: Sequence[str], order: Sequence[Column],
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n_by_count(df: DataFrame, n: int, *, group: Sequence[str], item: str,
                   count: str, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` items per group by ``count`` descending, then ``item`` ascending."""
    return top_n(df, n, group=group, order=[F.col(count).desc(), F.col(item).asc()],
                 rank_col=rank_col)
