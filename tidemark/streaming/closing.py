"""Event-time groups that a stream emits once no later row can reach them.

A ``foreachBatch`` job decides row by row what is in time and hands on partial results; Spark's
own event-time aggregation merges them in its state store and emits a group when the watermark
has passed its window.  Beside the partial results of a batch goes one row with the greatest
event time seen, since rows that count nowhere move the watermark too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.streaming.runner import run_stateful
from tidemark.streaming.state import BatchStore, path_exists, write_once

TIME, CLOCK = "_time", "_clock"


class ClosingGroups:
    """Sums per ``key`` and event-time window, merged over batches.

    ``window`` is the window of a partial result, made from its column ``_time``, a timestamp,
    and ``sums`` and ``greatest`` name the columns to add up and to take the greatest of.
    A window closes ``delay_ms`` after its end.
    """

    def __init__(self, store: BatchStore, name: str, *, key: str, window: Column, sums: list[str],
                 greatest: list[str] | None = None, delay_ms: int = 0):
        self.spark = store.spark
        self.folder = f"{store.root}/closing/{name}"
        self.key = key
        self.window = window
        self.values = [*sums, *(greatest or [])]
        self.merged = [*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in greatest or []]]
        self.delay = f"{delay_ms} milliseconds"

    def _shaped(self, groups: DataFrame) -> DataFrame:
        return groups.where(~F.col(CLOCK)).select(self.key, F.unix_seconds("window.start").alias("start"),
                                                  F.unix_seconds("window.end").alias("end"), *self.values)

    def add(self, partial: DataFrame, newest_s: int | None, batch_id: int,
            emit: Callable[[DataFrame, int], None]) -> None:
        """Merge a batch's partial results; ``emit(groups, number)`` gets those that close.

        Groups have the key, ``start`` and ``end`` of their window in seconds, and the values.
        A replayed batch is not merged twice, and a replayed ``number`` replaces the earlier one.
        """
        rows = partial.select(self.key, TIME, *self.values, F.lit(False).alias(CLOCK))
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        if newest_s is not None:
            clock = self.spark.range(1).select(*[
                {TIME: F.timestamp_seconds(F.lit(newest_s)), CLOCK: F.lit(True), self.key: F.lit(None)}.get(f.name, F.lit(0))
                .cast(f.dataType).alias(f.name) for f in schema])
            rows = rows.unionByName(clock)
        write_once(rows, f"{self.folder}/partial/batch_id={batch_id}")
        groups = (self.spark.readStream.schema(schema).parquet(f"{self.folder}/partial/batch_id=*")
                  .withWatermark(TIME, self.delay).groupBy(self.key, CLOCK, self.window.alias("window")).agg(*self.merged))
        run_stateful(self.spark, self._shaped(groups).writeStream.outputMode("append").foreachBatch(emit).option(
            "checkpointLocation", f"{self.folder}/checkpoint"))

    def still_open(self) -> DataFrame | None:
        """The groups that have not closed, read from Spark's state store; None before the first batch."""
        if not path_exists(self.spark, f"{self.folder}/checkpoint"):
            return None
        held = self.spark.read.format("statestore").load(f"{self.folder}/checkpoint")
        # Session windows hold their keys in the value as well.
        names = [self.key, CLOCK, "window"]
        in_value = len(held.schema["value"].dataType) > len(self.values)

        def named(part: str, names: list[str]) -> Column:
            """Several sums have the same name in the state, so fields are taken by position."""
            fields = held.schema[part].dataType.fields
            return F.col(part).cast(T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, fields)])).alias(part)

        row = (held.select(named("value", [*names, *self.values])).select("value.*") if in_value
               else held.select(named("key", names), named("value", self.values)).select("key.*", "value.*"))
        return self._shaped(row)
