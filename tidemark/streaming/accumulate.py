"""User accumulators per key and window on a stream.

``accumulate_stream`` is the streaming form of ``operators.udf.accumulate``.  Every task folds
its new rows into partial states first, so a hot key sends few of them on.  Spark's state store
holds the merged states, those of many groups with the same window under one key, and an
event-time timer at the window's end reports them.  A late row is merged all the same and its
group reported again, under the next revision.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import DAY_S, in_valid_range
from tidemark.operators.udf import Accumulator, fold_states
from tidemark.session import new_work_dir, ship_package
from tidemark.streaming.keyed import CLOCK, KeyedLogic, Timers, held_states, keyed_process, run_keyed, send_by_value
from tidemark.streaming.runner import ordered_stream


# Keys of the state store that the groups of one window are dealt over.
PARTS = 32

# Group keys travel as JSON text.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

PACKED = f"end long, part long, groups array<string>, states array<string>, {CLOCK} long"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per key of the state store and batch, with the groups in it and their partial states."""
    for rows in batches:
        yield rows.groupby(["end", "part"], as_index=False).agg(
            groups=("group", list), states=("state", list), **{CLOCK: (CLOCK, "max")})


def accumulate_stream(rows: DataFrame, acc: Accumulator, work_dir: str, *, keys: Sequence[str], end_ms: str, time: str,
                      delay: str = "0 seconds", finish: Callable[[dict, Any], Any] | None = None,
                      max_batches: int | None = None) -> DataFrame:
    """Run ``acc`` per group of ``keys`` over all rows available; returns keys and ``result``.

    ``end_ms``, one of the keys, is the end of the group's window in epoch milliseconds, and
    ``time`` the event time of a row.  ``finish(group_keys, value)`` optionally turns a group's
    value into its result, a text.  Results are appended to a table below ``work_dir`` as windows
    end; this returns the latest of each group, and those of open windows from the state.
    """
    spark, keys = rows.sparkSession, list(keys)
    ship_package(spark)
    send_by_value(Accumulator, acc.merge, acc.result, *([finish] if finish else []))
    fields = [T.StructField(f.name, f.dataType) for f in rows.select(*keys).schema.fields]
    partial = T.StructType([*fields, T.StructField("_state", T.StringType()), T.StructField(CLOCK, T.LongType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        newest = []

        def watched() -> Iterator[pd.DataFrame]:
            for frame in batches:
                newest.extend(frame[CLOCK].dropna().nlargest(1))
                yield frame.drop(columns=CLOCK)

        for frame in fold_states(watched(), acc, keys):
            yield frame.assign(**{CLOCK: int(max(newest)) if newest else None})

    def report(state: dict, groups: list[str]) -> tuple[dict, pd.DataFrame]:
        state = {**state, "revision": state["revision"] + 1}
        return state, pd.DataFrame({"group": groups, "state": [state["groups"][g] for g in groups], "revision": state["revision"]})

    def on_rows(key: tuple, frame: pd.DataFrame, state: dict | None, timers: Timers) -> tuple[dict, pd.DataFrame | None]:
        if state is None:
            timers.set(int(key[0]))
            state = {"groups": {}, "revision": 0}
        groups, changed = state["groups"], {}
        for group, part in zip(chain(*frame["groups"]), chain(*frame["states"])):
            changed.setdefault(group, [groups[group]] if group in groups else []).append(part)
        for group, parts in changed.items():
            groups[group] = parts[0] if len(parts) == 1 else json.dumps(reduce(acc.merge, map(json.loads, parts)))
        return report(state, list(changed)) if state["revision"] else (state, None)

    def on_timer(key: tuple, _: int, state: dict, timers: Timers) -> tuple[dict, pd.DataFrame]:
        return report(state, list(state["groups"]))

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            groups = frame[keys].itertuples(index=False, name=None)
            found = [acc.result(json.loads(state)) for state in frame["_state"]]
            if finish is not None:
                found = [finish(dict(zip(keys, group)), value) for group, value in zip(groups, found)]
            yield frame[keys].assign(result=found, revision=frame["_revision"])

    def results(reported: DataFrame) -> DataFrame:
        """Keys, ``result`` and ``revision`` from the states of groups."""
        named = reported.select(F.from_json("group", T.StructType(fields), EXACT_TIMES).alias("k"),
                                F.col("state").alias("_state"), F.col("revision").alias("_revision")).select("k.*", "_state", "_revision")
        return named.mapInPandas(finished, T.StructType([*fields, T.StructField("result", T.StringType()), T.StructField("revision", T.LongType())]))

    folded = rows.withColumn(CLOCK, F.unix_millis(time)).drop(time).mapInPandas(fold, partial).select(
        F.col(end_ms).cast("long").alias("end"), F.pmod(F.xxhash64(*keys), F.lit(PARTS)).alias("part"),
        F.to_json(F.struct(*keys), EXACT_TIMES).alias("group"), F.col("_state").alias("state"), CLOCK)
    logic = KeyedLogic(on_rows, on_timer, "group string, state string, revision long")
    packed = folded.mapInPandas(_pack, PACKED).withColumn("time", F.timestamp_millis(CLOCK)).drop(CLOCK)
    reported = run_keyed(results(keyed_process(packed, logic, keys=["end", "part"], time="time", delay=delay)), work_dir, max_batches)
    held = held_states(spark, work_dir).select(F.from_json("state", "groups map<string, string>, revision long").alias("held")).where("held.revision = 0")
    # Nothing else of a key is selected here, or each of its groups would carry a copy of them all.
    still_open = held.select(F.explode("held.groups").alias("group", "state")).withColumn("revision", F.lit(0).cast("long"))
    return reported.groupBy(*keys).agg(F.max_by("result", "revision").alias("result")).unionByName(results(still_open).drop("revision"))


# ------------------------------------------------------------- active minutes

def _minutes(rows: pd.DataFrame) -> list[int]:
    return sorted(int(m) for m in rows["minute"].unique())


def _minutes_by_group(rows: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, list[int]]]:
    distinct = rows[[*keys, "minute"]].drop_duplicates().sort_values([*keys, "minute"])
    groups, minutes = distinct[keys], distinct["minute"].tolist()
    starts = np.flatnonzero((groups != groups.shift()).any(axis=1))
    for group, start, end in zip(groups.iloc[starts].itertuples(index=False, name=None), starts, [*starts[1:], len(minutes)]):
        yield group, minutes[start:end]


def _both(one: list[int], other: list[int]) -> list[int]:
    return sorted({*one, *other})


def _longest_stretch(minutes: list[int]) -> dict[str, int]:
    """The number of active minutes, and the earliest of the longest unbroken stretches."""
    best, start, previous = (0, 0), 0, None
    for minute in minutes:
        start = minute if previous is None or minute > previous + 1 else start
        best, previous = max(best, (minute - start + 1, -start)), minute
    return {"active_minutes": len(minutes), "longest_stretch": best[0], "start_minute": -best[1]}


# The minutes of a day in which a user was active, 1,440 at most.
ACTIVE_MINUTES = Accumulator(partial=_minutes, merge=_both, result=_longest_stretch, partial_by_group=_minutes_by_group)


def _as_json(_: dict, found: dict[str, int]) -> str:
    return json.dumps(found)


def active_minutes(stream: DataFrame, work_dir: str, max_batches: int | None = None) -> DataFrame:
    """Per user and UTC day, the active minutes and the longest unbroken stretch of them."""
    day = F.floor(F.col("timestamp") / DAY_S)
    rows = stream.where(in_valid_range("timestamp")).select(
        "user_id", ((day + 1) * DAY_S * 1000).alias("day_end"), F.floor(F.pmod("timestamp", F.lit(DAY_S)) / 60).alias("minute"),
        F.timestamp_seconds("timestamp").alias("time"))
    found = accumulate_stream(rows, ACTIVE_MINUTES, work_dir, keys=["user_id", "day_end"], end_ms="day_end", time="time",
                              finish=_as_json, max_batches=max_batches)
    found = found.withColumn("r", F.from_json("result", "active_minutes int, longest_stretch int, start_minute int"))
    start_s = F.col("day_end") / 1000 - DAY_S
    return found.select("user_id", F.date_from_unix_date((start_s / DAY_S).cast("int")).alias("day"), "r.active_minutes", "r.longest_stretch",
                        F.timestamp_seconds((start_s + F.col("r.start_minute") * 60).cast("long")).alias("stretch_start"))


def user_active_minutes_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Active minutes per user and day, computed on the clickstream read as a stream."""
    work = work_dir or new_work_dir(spark, "user_active_minutes_stream")
    return active_minutes(ordered_stream(spark, tables_dir, "user_behavior"), work)


USER_ACTIVE_MINUTES_SQL = """
WITH m AS (SELECT DISTINCT user_id, "timestamp" // 86400 AS d, "timestamp" // 60 AS minute FROM user_behavior
           WHERE "timestamp" >= 1772323200 AND "timestamp" < 1775001600),
g AS (SELECT *, minute - row_number() OVER (PARTITION BY user_id, d ORDER BY minute) AS stretch FROM m),
s AS (SELECT user_id, d, stretch, count(*) AS n, min(minute) AS start FROM g GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY user_id, d) AS total,
             row_number() OVER (PARTITION BY user_id, d ORDER BY n DESC, start) AS place FROM s)
SELECT user_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(total AS INTEGER) AS active_minutes,
       CAST(n AS INTEGER) AS longest_stretch, make_timestamp(start * 60000000) AS stretch_start
FROM r WHERE place = 1
"""
