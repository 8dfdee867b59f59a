"""User-supplied functions: row maps and predicates, flat maps, window accumulators.

Column expressions are the fast path and should be preferred.  When logic
needs Python, it runs on Arrow batches (``mapInPandas`` / ``applyInPandas``),
never row by row through the driver.

``accumulate`` runs a user's mergeable accumulator per key and window in two
steps, like a combiner: every task folds its own rows into one partial state
per group (``mapInPandas``), only those partial states are shuffled, and
``applyInPandas`` merges them and finishes each group.  A hot key therefore
ships one small state per task, not its rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package

RowFunction = Callable[[pd.DataFrame], pd.DataFrame]


def map_rows(df: DataFrame, fn: Callable[[DataFrame], Column] | RowFunction,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Apply a user map.  A function returning a ``Column`` runs in the JVM;
    otherwise ``fn`` maps each pandas batch to a batch with ``schema``."""
    if schema is None:
        return df.select(fn(df))
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def filter_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows where a vectorised user predicate over a pandas batch is true."""
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda it: (pdf[predicate(pdf).fillna(False).astype(bool)]
                                      for pdf in it), df.schema)


def key_rows(df: DataFrame, key_fn: Callable[[pd.DataFrame], pd.Series],
             key_type: T.DataType = T.LongType(), name: str = "key") -> DataFrame:
    """Add a user-computed key column (for grouping or partitioning)."""
    schema = T.StructType(df.schema.fields + [T.StructField(name, key_type)])
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda it: (pdf.assign(**{name: key_fn(pdf)}) for pdf in it), schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Apply a user one-to-many function to each pandas batch; an output may carry
    a ``tag`` column naming its side output."""
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def side_output(df: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    """The rows routed to one tagged output."""
    return df.where(F.col(tag_col) == F.lit(tag))


# Groups whose states or results a task holds before handing them on.
HELD_GROUPS = 20_000


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate: ``partial`` folds a pandas frame of one group's
    rows into a JSON-serialisable state, ``merge`` combines states, ``result``
    turns the final state into the output value.

    ``partial_by_group(frame, keys)``, when given, folds a whole batch at once
    and yields ``(group key tuple, state)`` pairs; it avoids one Python call
    per group and is preferred for many small groups.
    """

    partial: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    partial_by_group: Callable[[pd.DataFrame, list[str]], Iterable[tuple[tuple, Any]]] | None = None


def fold_states(batches: Iterator[pd.DataFrame], acc: Accumulator, keys: list[str]) -> Iterator[pd.DataFrame]:
    """Partial states of a task's rows: keys and ``_state``, at most ``HELD_GROUPS`` at a time."""

    def as_frame(states: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame([list(g) + [json.dumps(s)] for g, s in states.items()], columns=keys + ["_state"])

    states: dict[tuple, Any] = {}
    for pdf in batches:
        if acc.partial_by_group is not None:
            pairs = acc.partial_by_group(pdf, keys)
        else:
            pairs = ((g if isinstance(g, tuple) else (g,), acc.partial(part))
                     for g, part in pdf.groupby(keys, dropna=False, sort=False))
        for group, state in pairs:
            states[group] = state if group not in states else acc.merge(states[group], state)
            if len(states) >= HELD_GROUPS:
                yield as_frame(states)
                states = {}
    if states:
        yield as_frame(states)


def accumulate(df: DataFrame, acc: Accumulator, *, keys: Sequence[str],
               finish: Callable[[dict, Any], Any] | None = None,
               result_type: T.DataType = T.StringType()) -> DataFrame:
    """Run ``acc`` per group of ``keys``; output keys and ``result``.

    Every task folds its rows into partial states, and hands them on whenever it
    holds ``HELD_GROUPS`` groups.  The states are dealt and sorted by key and
    merged group by group, so a task holds one group's state at a time and a hot
    key ships few states per input task.
    ``finish(group_keys, value)`` optionally post-processes each group's
    result (the per-window function).  States travel between steps as JSON.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("_state", T.StringType())])

    out_schema = T.StructType(key_fields + [T.StructField("result", result_type)])

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = ((tuple(None if pd.isna(k) else k for k in row[:-1]), json.loads(row[-1]))
                  for pdf in batches for row in pdf.itertuples(index=False, name=None))
        done = []
        for group, parts in groupby(states, key=itemgetter(0)):
            value = acc.result(reduce(acc.merge, (state for _, state in parts)))
            if finish is not None:
                value = finish(dict(zip(keys, group)), value)
            done.append([*group, value])
            if len(done) >= HELD_GROUPS:
                yield pd.DataFrame(done, columns=keys + ["result"])
                done = []
        if done:
            yield pd.DataFrame(done, columns=keys + ["result"])

    ship_package(df.sparkSession)
    partials = df.mapInPandas(lambda batches: fold_states(batches, acc, keys), partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(combine, out_schema)
