"""Gap-based sessions without a per-user task.

A session of a user is a maximal run of rows, in time order, where each row
follows the previous one by at most ``gap`` seconds.  A plain
``lag`` over ``Window.partitionBy(user)`` sorts every user's rows in one task;
a crawler holding a third of all rows would then stall the job.  Here both
steps are bucketed prefix scans over (user, time bucket):

1. the previous row's time, across bucket borders, marks session starts;
2. a running count of starts numbers the sessions.

The result is one row per input row with ``session_no`` (1-based per user);
callers aggregate per (user, session_no) with partial aggregation, so even a
single giant session is summed map-side.

``session_sums`` is for callers that only need sums per session.  It adds up rows
that are sure to share a session before it looks for gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import scan

SESSION = "session_no"


def sessionize(df: DataFrame, *, user: str, ts: str, gap_seconds: int, tie: str = "seq",
               rows_per_bucket: int | None = None, width_seconds: int | None = None) -> DataFrame:
    """Add ``session_no`` to every row (user and time must not be null).

    Rows exactly ``gap_seconds`` apart share a session.  ``tie`` orders rows
    of equal time so the numbering is deterministic.  One shuffle of the rows:

    1. per (user, time bucket), ``lag`` marks session starts after the first
       row and a running sum counts them;
    2. per bucket: first and last time and the count of those starts, from
       the same shuffled rows;
    3. over each user's buckets (a small table): whether a bucket's first row
       starts a session (gap to the previous bucket's last time) and how many
       sessions began in earlier buckets;
    4. joined back, the session number is the sum of the three parts.
    """
    width, rows = (width_seconds, 0) if width_seconds else scan.measure(df, ts, rows_per_bucket)
    b = "_sbucket"
    x = df.withColumn(b, F.coalesce(F.floor(F.col(ts) / F.lit(width)).cast("long"),
                                    F.lit(0).cast("long")))
    w = Window.partitionBy(user, b).orderBy(ts, tie)
    gap = F.lit(gap_seconds)
    marked = scan.deal(x, rows, user, b).withColumn("_ls", F.coalesce((F.col(ts) - F.lag(ts).over(w) > gap).cast("int"),
                                            F.lit(0)))
    local = marked.withColumn("_lsum", F.sum("_ls").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = local.groupBy(user, b).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                        F.sum("_ls").alias("_starts"))
    wb = Window.partitionBy(user).orderBy(b)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    flagged = scan.deal(totals, rows, user).withColumn("_prev_last", F.max("_last").over(before)).withColumn(
        "_ff", (F.col("_prev_last").isNull()
                | (F.col("_first") - F.col("_prev_last") > gap)).cast("long"))
    prefix = flagged.withColumn(
        "_before", F.coalesce(F.sum(F.col("_ff") + F.col("_starts")).over(before),
                              F.lit(0).cast("long"))).select(user, b, "_ff", "_before")
    joined = local.join(prefix, [user, b], "inner")
    session = (F.col("_before") + F.col("_ff") + F.col("_lsum")).cast("long")
    return joined.select(*df.columns, session.alias(SESSION))


def session_sums(df: DataFrame, sums: dict[str, Column], *, user: str, ts: str, gap_seconds: int,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """One row per session: ``user``, ``first_ts``, ``last_ts`` and the ``sums`` over its rows.

    A user's rows in one slot of at most ``gap_seconds`` share a session, so slots are added up
    first.  Gaps are then looked for between slots, of which even a crawler has few.  Where rows
    are dense, slots are narrower, so that none holds more than a bucket's rows.
    """
    width, rows = scan.measure(df, ts, rows_per_bucket)
    slot = F.floor(F.col(ts) / F.lit(max(1, min(width, gap_seconds))))
    slotted = df.select(
        user, ts, slot.alias("_slot"), *[c.alias(name) for name, c in sums.items()])
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in sums]
    slots = scan.deal(slotted, rows, user, "_slot").groupBy(user, "_slot").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), *totals)
    in_time = Window.partitionBy(user).orderBy("_slot")
    starts = F.coalesce((F.col("first_ts") - F.lag("last_ts").over(in_time) > gap_seconds).cast("long"), F.lit(1))
    numbered = scan.deal(slots, rows, user).withColumn("_start", starts).withColumn(SESSION, F.sum("_start").over(in_time))
    return numbered.groupBy(user, SESSION).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *totals)
