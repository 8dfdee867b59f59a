"""User logic per key on a stream, with durable state and event-time timers.

``keyed_process`` runs two functions given by the user: one for the new rows of a key, one
for a timer that event time has passed.  Spark keeps the state of every key in RocksDB under
the query's checkpoint (``transformWithStateInPandas``), and a restart resumes from there.

Rows are never dropped for lateness; what a late row means is up to the user's logic.  To that
end event time travels apart from the rows, in one extra row per task.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from tidemark.functions.behavior import is_view
from tidemark.functions.time import HOUR_S, in_valid_range, window_end_ms
from tidemark.session import new_work_dir, ship_package
from tidemark.streaming.runner import ordered_stream, run_stateful

CLOCK = "_clock"


class Timers:
    """The timers of one key; times are epoch milliseconds of event time."""

    def __init__(self, handle: StatefulProcessorHandle, values: TimerValues):
        self._handle = handle
        self.now = values.getCurrentWatermarkInMs()

    def set(self, time_ms: int) -> None:
        """Call ``on_timer`` once event time has passed ``time_ms``; at once if it has."""
        self._handle.registerTimer(time_ms)

    def delete(self, time_ms: int) -> None:
        self._handle.deleteTimer(time_ms)


@dataclass(frozen=True)
class KeyedLogic:
    """What to do for a key.

    ``on_rows(key, rows, state, timers)`` gets the new rows of a key, and
    ``on_timer(key, time_ms, state, timers)`` a timer that is due.  Both return the new state
    and a frame of results, or None for no results.  ``key`` is a tuple.  A state is any value
    that JSON can hold; it is None at first, and returning None clears it.
    ``results`` is the schema of the results.  With ``order`` rows come sorted by that column.
    """

    on_rows: Callable[[tuple, pd.DataFrame, Any, Timers], tuple[Any, pd.DataFrame | None]]
    on_timer: Callable[[tuple, int, Any, Timers], tuple[Any, pd.DataFrame | None]]
    results: str
    order: str | None = None


class _Processor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic, columns: list[str]):
        self.logic = logic
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("state", T.StructType([T.StructField("json", T.StringType())]))

    def _step(self, function: Callable, key: tuple, what: Any, values: TimerValues) -> Iterator[pd.DataFrame]:
        before = self.held.get()[0] if self.held.exists() else None
        state, results = function(key, what, None if before is None else json.loads(before), Timers(self.handle, values))
        if state is not None:
            self.held.update((json.dumps(state),))
        elif before is not None:
            self.held.clear()
        return iter([] if results is None or not len(results) else [results])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows), ignore_index=True)
        frame.columns = self.columns  # Spark renames those that begin with an underscore
        frame = frame[frame[CLOCK].isna()].drop(columns=CLOCK)
        if not len(frame):
            return iter([])
        if self.logic.order:
            frame = frame.sort_values(self.logic.order, ignore_index=True)
        return self._step(self.logic.on_rows, key, frame, timerValues)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._step(self.logic.on_timer, key, expiredTimerInfo.getExpiryTimeInMs(), timerValues)

    def close(self) -> None:
        pass


def with_clock(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows without their event time, and after them a copy of the last one with the greatest.

    Event time is the column ``_clock``, in milliseconds.  The processor leaves the copy out.
    """
    newest, last = [], None
    for rows in batches:
        newest.extend(rows[CLOCK].dropna().nlargest(1))
        last = rows.tail(1) if len(rows) else last
        yield rows.assign(**{CLOCK: None})
    if newest:
        yield last.assign(**{CLOCK: int(max(newest))})


def keyed_process(rows: DataFrame, logic: KeyedLogic, *, keys: Sequence[str], time: str, delay: str = "0 seconds") -> DataFrame:
    """Run the user's ``logic`` per key over a stream; returns the stream of its results.

    ``time`` is a timestamp column; event time trails its greatest value by ``delay``.
    All new rows of a key come in one call, so pre-aggregate where one key may have very many.
    """
    ship_package(rows.sparkSession)
    timed = rows.withColumn(CLOCK, F.unix_millis(time)).drop(time)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in timed.schema.fields])
    return process_timed(timed.mapInPandas(with_clock, schema), logic, keys=keys, delay=delay)


def send_by_value(*objects: Any) -> None:
    """Pickle the modules of these functions and classes by value.

    The logic is also unpickled by a Python process beside the Spark driver, which does not see
    files added to the session.
    """
    for module in {x.__module__ for x in objects} - {"__main__"}:
        cloudpickle.register_pickle_by_value(sys.modules[module])


def process_timed(rows: DataFrame, logic: KeyedLogic, *, keys: Sequence[str], delay: str) -> DataFrame:
    """``keyed_process`` for rows that already carry their event time apart (``with_clock``)."""
    send_by_value(KeyedLogic, logic.on_rows, logic.on_timer)
    return rows.withColumn(CLOCK, F.timestamp_millis(CLOCK)).withWatermark(CLOCK, delay).groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=_Processor(logic, rows.columns), outputStructType=T.StructType.fromDDL(logic.results), outputMode="Append", timeMode="EventTime")


def run_keyed(results: DataFrame, work_dir: str, max_batches: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Process everything available now (or ``max_batches`` batches); returns all results so far.

    Results are appended to a table below ``work_dir``, exactly once, also after a restart.
    The state is split into ``state_partitions`` parts (default: the cluster's parallelism),
    a number that is fixed when the query first starts.
    """
    spark = results.sparkSession
    writer = results.writeStream.format("parquet").option("path", f"{work_dir}/results").option(
        "checkpointLocation", f"{work_dir}/checkpoint")
    run_stateful(spark, writer, max_batches, state_partitions)
    return spark.read.schema(results.schema).parquet(f"{work_dir}/results")


def held_states(spark: SparkSession, work_dir: str) -> DataFrame:
    """(key, state): what the logic holds for every key now, as JSON text."""
    return spark.read.format("statestore").option("stateVarName", "state").load(f"{work_dir}/checkpoint").select(
        "key", F.col("value.json").alias("state"))


# ------------------------------------------------------- views per item and hour

# Keys that the items of one window are dealt over.
PARTS = 16

COUNTED = "window_end long, part long, items array<long>, counts array<long>, time long"


def _count_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The views per item in each batch of rows, with one row per key, and the latest time among them."""
    key = ["window_end", "part"]
    for rows in batches:
        counts = rows.groupby([*key, "item_id"], as_index=False).agg(n=("time", "size"), time=("time", "max"))
        yield counts.groupby(key, as_index=False).agg(items=("item_id", list), counts=("n", list), time=("time", "max"))


def _count_views(key: tuple, rows: pd.DataFrame, state: dict | None, timers: Timers) -> tuple[dict, None]:
    """Add the rows to their items' counts; a new window gets a timer at its end."""
    if state is None:
        timers.set(int(key[0]))
    known = state or {"items": [], "counts": []}
    items, counts = (np.concatenate([np.array(known[c], dtype="int64"), *rows[c]]) for c in ("items", "counts"))
    merged = pd.Series(counts, items).groupby(level=0).sum()
    return {"items": merged.index.tolist(), "counts": merged.tolist()}, None


def _report_window(key: tuple, end: int, state: dict, timers: Timers) -> tuple[None, pd.DataFrame]:
    """Report the items of the window that has ended and forget them."""
    return None, pd.DataFrame({"item_id": state["items"], "window_end": end, "view_count": state["counts"]})


VIEW_COUNTS = KeyedLogic(_count_views, _report_window, "item_id long, window_end long, view_count long")


def hourly_views(stream: DataFrame, work_dir: str, max_batches: int | None = None) -> DataFrame:
    """Views per item and hour, each window reported by a timer at its end.

    A key costs several calls to the state store, so a window's items are dealt over ``PARTS``
    keys: their number grows with the hours and not with the items.  Tasks count their rows
    beforehand and send few of them on, also for a hot item.  Late views are reported by
    themselves and added up here.  Windows that are still open are read from the state.
    """
    spark = stream.sparkSession
    ship_package(spark)
    views = stream.where(in_valid_range("timestamp") & is_view()).select(
        window_end_ms("timestamp", HOUR_S).alias("window_end"), F.pmod(F.xxhash64("item_id"), F.lit(PARTS)).alias("part"),
        "item_id", F.col("timestamp").alias("time"))
    counted = views.mapInPandas(_count_items, COUNTED).withColumn("time", F.timestamp_seconds("time"))
    ended = run_keyed(keyed_process(counted, VIEW_COUNTS, keys=["window_end", "part"], time="time"), work_dir, max_batches)
    held = held_states(spark, work_dir).withColumn("state", F.from_json("state", "items array<long>, counts array<long>"))
    still_open = held.select("key.window_end", F.explode(F.arrays_zip("state.items", "state.counts")).alias("item")).select(
        F.col("item.items").alias("item_id"), "window_end", F.col("item.counts").alias("view_count"))
    return ended.unionByName(still_open).groupBy("item_id", "window_end").agg(F.sum("view_count").alias("view_count"))


def keyed_state_timers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly item views counted in keyed state and reported by event-time timers."""
    work = work_dir or new_work_dir(spark, "keyed_state_timers")
    return hourly_views(ordered_stream(spark, tables_dir, "user_behavior"), work)
