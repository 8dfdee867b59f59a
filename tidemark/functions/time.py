"""Event-time column expressions.

All windows are epoch-aligned in UTC and half-open ``[start, end)``.  Window
bounds are computed with integer arithmetic on epoch values, which is exact
for every 64-bit input (including broken clocks written in milliseconds) and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3_600
DAY_S = 86_400
HALF_DAY_S = 43_200
WEEK_S = 604_800

# Valid event times: March 2026 in UTC, as epoch seconds [from, until).
VALID_FROM_S = 1_772_323_200
VALID_UNTIL_S = 1_775_001_600


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_end_ms(ts_seconds: str | Column, size_seconds: int) -> Column:
    """Exclusive end, in epoch ms, of the tumbling window holding ``ts``.

    ``(floor(ts / size) + 1) * size * 1000`` written with ``pmod`` so that
    negative times and very large values stay exact.
    """
    ts = col_(ts_seconds)
    return (ts - F.pmod(ts, F.lit(size_seconds)) + F.lit(size_seconds)) * F.lit(1000)


def epoch_ms(ts_seconds: str | Column) -> Column:
    """Epoch seconds to epoch milliseconds."""
    return col_(ts_seconds) * F.lit(1000)


def utc_day(ts_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    ts = col_(ts_seconds)
    return F.date_from_unix_date(((ts - F.pmod(ts, F.lit(DAY_S))) / F.lit(DAY_S)).cast("int"))


def utc_date_of(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return utc_day(F.unix_seconds(col_(ts)))


def in_valid_range(ts_seconds: str | Column,
                   lo: int = VALID_FROM_S, hi: int = VALID_UNTIL_S) -> Column:
    """True when the time is not null and lies in ``[lo, hi)``."""
    ts = col_(ts_seconds)
    return ts.isNotNull() & (ts >= F.lit(lo)) & (ts < F.lit(hi))


def time_align(t_ms: str | Column, period_ms: int) -> tuple[Column, Column, Column]:
    """Offset of ``t`` within its period, the period start and the next boundary."""
    t = col_(t_ms)
    offset = F.pmod(t, F.lit(period_ms))
    start = t - offset
    return offset, start, start + F.lit(period_ms)


# Largest epoch second whose UTC rendering still has a four-digit year
# (9999-12-31 23:59:59) and the smallest (0001-01-01 00:00:00).
MAX_RENDERABLE_S = 253_402_300_799
MIN_RENDERABLE_S = -62_135_596_800


def _utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of epoch seconds in UTC, built from the UTC date
    and the seconds of the day so no session time zone is involved."""
    sod = F.pmod(ts, F.lit(DAY_S))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
                    F.lit(":"), two(F.pmod(sod, F.lit(60))))


def format_epoch_seconds(ts_seconds: str | Column) -> Column:
    """Epoch seconds as UTC 'yyyy-MM-dd HH:mm:ss'; null outside years 0001 to 9999."""
    ts = col_(ts_seconds)
    ok = ts.between(F.lit(MIN_RENDERABLE_S), F.lit(MAX_RENDERABLE_S))
    return F.when(ok, _utc_text(ts))


def format_epoch_millis(t_ms: str | Column) -> Column:
    """Epoch milliseconds as UTC 'yyyy-MM-dd HH:mm:ss' (whole seconds); null
    outside years 0001 to 9999."""
    t = col_(t_ms)
    ok = t.between(F.lit(MIN_RENDERABLE_S * 1000), F.lit(MAX_RENDERABLE_S * 1000 + 999))
    return F.when(ok, _utc_text(F.floor(t / 1000).cast("long")))
