"""Bucketed prefix scan: running aggregates in arrival order, at scale.

Many jobs need, for every row, an aggregate over all *earlier* rows in an
order (``seq``), optionally per key: running sums and counts, the greatest
event time seen so far (a watermark), the row number within a pane, the
previous row of a user.  A plain ``Window.partitionBy(keys).orderBy(seq)``
puts each key - and for a global order, the whole table - into one task, so
one hot key holding a third of the rows becomes the bottleneck.

This operator splits the order into buckets of contiguous ``seq`` ranges:

1. ``local``: the running aggregate inside each (keys, bucket) with a window
   partitioned by (keys, bucket) - one shuffle of the rows, many tasks even
   for a hot key or an unkeyed scan;
2. ``totals``: one row per (keys, bucket) by a partial-then-final aggregate,
   so only small partial results cross the network;
3. ``prefix``: the aggregate of all earlier buckets of the same key, from a
   window over the small totals table;
4. the prefix - for buckets that have an earlier bucket of the same key - is
   joined back on (keys, bucket) and combined with ``local``.

Because ``seq`` is unique, a bucket of width ``w`` holds at most ``w`` rows
per key; the width is chosen from the data so that buckets hold about
``rows_per_bucket`` rows, which bounds every task.  The join's small side is
the totals table; adaptive execution broadcasts it when its measured size is
under the broadcast threshold and shuffles it otherwise.

Supported aggregates combine associatively: ``count``, ``sum``, ``max``,
``min`` and ``last`` (the value at the latest row of the order, kept as the
greatest struct of the order columns and the value).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"

# Rows per bucket: enough that the per-bucket prefix table stays small, few
# enough that one task sorts a bucket comfortably in memory.
ROWS_PER_BUCKET = 1 << 20

# Rows that a task gets from a shuffle, about.
ROWS_PER_TASK = 1 << 18


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over enough tasks for its number of ``rows``.

    A task's memory then stays the same however large the table is.  Where the session's own
    number of shuffle partitions is enough, ``df`` is returned as it is.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column ``name`` of ``kind`` over ``expr``."""

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("count", "sum", "max", "min", "last"):
            raise ValueError(f"unsupported running aggregate {self.kind!r}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"{self.kind} needs an expression")


def count(name: str, expr: Column | None = None) -> Agg:
    """Rows so far (non-null values of ``expr`` when given)."""
    return Agg(name, "count", expr)


def total(name: str, expr: Column) -> Agg:
    """Sum of non-null values so far; null while all are null."""
    return Agg(name, "sum", expr)


def maximum(name: str, expr: Column) -> Agg:
    return Agg(name, "max", expr)


def minimum(name: str, expr: Column) -> Agg:
    return Agg(name, "min", expr)


def last(name: str, expr: Column) -> Agg:
    """Value of ``expr`` at the latest row so far in the scan order."""
    return Agg(name, "last", expr)


def _window_expr(agg: Agg, order: Sequence[str]) -> Column:
    if agg.kind == "count":
        return F.count(agg.expr if agg.expr is not None else F.lit(1))
    if agg.kind == "sum":
        return F.sum(agg.expr)
    if agg.kind == "max":
        return F.max(agg.expr)
    if agg.kind == "min":
        return F.min(agg.expr)
    return F.max(F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                          agg.expr.alias("v")))


def _prefix_expr(agg: Agg, col: str) -> Column:
    c = F.col(col)
    if agg.kind in ("count", "sum"):
        return F.sum(c)
    if agg.kind == "min":
        return F.min(c)
    return F.max(c)


def _combine(agg: Agg, prefix: Column, local: Column) -> Column:
    if agg.kind == "count":
        return F.coalesce(prefix, F.lit(0)) + local
    if agg.kind == "sum":
        return (F.when(prefix.isNull(), local)
                 .when(local.isNull(), prefix)
                 .otherwise(prefix + local))
    if agg.kind == "max":
        return F.greatest(prefix, local)
    if agg.kind == "min":
        return F.least(prefix, local)
    return F.greatest(prefix, local).getField("v")


def bucket_width(df: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> int:
    """Width of ``order_col`` ranges so that a bucket holds about ``rows_per_bucket`` rows."""
    return measure(df, order_col, rows_per_bucket)[0]


def measure(df: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> tuple[int, int]:
    """``bucket_width`` and the number of rows with an ``order_col``.

    Reads one column and returns three numbers to the Spark driver.  The
    default target is ``ROWS_PER_BUCKET``; the number of buckets grows with
    the data, so tasks stay the same size at any scale.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(order_col).alias("n")).first()
    return width_from_stats(stats["lo"], stats["hi"], stats["n"], rows_per_bucket), stats["n"]


def width_from_stats(lo: int | None, hi: int | None, n: int | None,
                     rows_per_bucket: int | None = None) -> int:
    """Bucket width from the least and greatest order value and the row count."""
    if not n:
        return 1
    if rows_per_bucket is None:
        rows_per_bucket = ROWS_PER_BUCKET
    span = int(hi) - int(lo) + 1
    return max(1, math.ceil(span * rows_per_bucket / n))


def running(df: DataFrame, aggs: Sequence[Agg], *, order: Sequence[str],
            keys: Sequence[str] = (), inclusive: bool = True,
            bucket: Column | None = None, width: int | None = None,
            rows_per_bucket: int | None = None, rows: int | None = None) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``inclusive`` includes the current row (``rowsBetween(unbounded, 0)``);
    otherwise only strictly earlier rows count.  ``order`` must be unique
    within a key and ascend with ``bucket``; by default the bucket is a range
    of the first order column (an integral column such as ``seq``) of
    ``width``, which is derived from the data when not given.  Key columns
    must not be null.  ``rows`` is the number of rows, where the caller knows
    it: large tables are dealt over more tasks (``deal``).
    """
    order = list(order)
    keys = list(keys)
    if bucket is None:
        if width is None:
            width, rows = measure(df, order[0], rows_per_bucket)
        bucket = F.floor(F.col(order[0]) / F.lit(width)) if width > 1 else F.col(order[0])
    x = df.withColumn(BUCKET, F.coalesce(bucket.cast("long"), F.lit(0).cast("long")))
    part = keys + [BUCKET]

    w_incl = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_excl = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = deal(x, rows or 0, *part)
    for a in aggs:
        local = local.withColumn(f"_i_{a.name}", _window_expr(a, order).over(w_incl))
        if not inclusive:
            local = local.withColumn(f"_l_{a.name}", _window_expr(a, order).over(w_excl))
        else:
            local = local.withColumn(f"_l_{a.name}", F.col(f"_i_{a.name}"))

    # Totals are summed before their shuffle, from the columns they need, so the rows
    # themselves are shuffled once, for the windows.
    totals = x.groupBy(*part).agg(*[_window_expr(a, order).alias(f"_t_{a.name}") for a in aggs])
    w_prefix = (Window.partitionBy(*keys) if keys else Window).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*part, F.count(F.lit(1)).over(w_prefix).alias("_earlier"),
                           *[_prefix_expr(a, f"_t_{a.name}").over(w_prefix)
                             .alias(f"_p_{a.name}") for a in aggs])
    # Only buckets with an earlier bucket of the same key carry a prefix.  Most
    # keys of a sparse key space sit in one bucket, so the joined table is
    # small; rows without a match take no prefix.
    prefix = prefix.where(F.col("_earlier") > 0).drop("_earlier")

    joined = local.join(prefix, on=part, how="left")
    out_cols = [c for c in df.columns if c not in {a.name for a in aggs}]
    return joined.select(*out_cols, *[
        _combine(a, F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name) for a in aggs])
