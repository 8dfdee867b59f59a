"""Watermarks and lateness, exact per row, for bounded input read in order.

For a table read as a stream in ``seq`` order, the watermark a row sees is
the greatest event time among *earlier* valid rows, minus a delay.  This is
an exclusive running maximum over a global order - computed with the
bucketed prefix scan, so the table is never funnelled into one task.

Classification with allowed lateness ``L`` for a window ending at ``end``
(exclusive, ms): on time when ``wm < end - 1`` (or no watermark yet), late
when ``end - 1 <= wm < end - 1 + L``, dropped otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan

ON_TIME, LATE, DROPPED, INVALID = "on_time", "late", "dropped", "invalid"

PREV_MAX = "prev_max_ts"


def with_prev_max(valid: DataFrame, *, ts: str = "timestamp", order: str = "seq",
                  rows_per_bucket: int | None = None, width: int | None = None,
                  rows: int | None = None) -> DataFrame:
    """Add ``prev_max_ts``: greatest ``ts`` among rows earlier in ``order`` (null for the first)."""
    return scan.running(valid, [scan.maximum(PREV_MAX, F.col(ts))], order=[order],
                        inclusive=False, rows_per_bucket=rows_per_bucket, width=width, rows=rows)


def watermark_ms(delay_ms: int, prev_max: str = PREV_MAX, unit_ms: int = 1000) -> Column:
    """Watermark in ms from the previous greatest time (in ``unit_ms`` units)."""
    return F.col(prev_max) * F.lit(unit_ms) - F.lit(delay_ms)


def classify(wm: Column, window_end: Column, allowed_lateness_ms: int = 0) -> Column:
    """on_time / late / dropped for a row with watermark ``wm`` in a window ending at ``window_end``."""
    last = window_end - F.lit(1)
    return (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
             .when(wm < last + F.lit(allowed_lateness_ms), F.lit(LATE))
             .otherwise(F.lit(DROPPED)))


def lateness_seconds(ts: str = "timestamp", prev_max: str = PREV_MAX) -> Column:
    """How far behind the greatest earlier time a row is (0 when not late)."""
    lag = F.col(prev_max) - F.col(ts)
    return F.when(lag > 0, lag).otherwise(F.lit(0))
