"""Logic given by the user: keyed processing, accumulators on streams, running folds.

All rows that are built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_streaming import _split
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import accumulate, keyed, running, text
from tidemark.streaming.runner import ordered_stream

VIEWS_SQL = """
SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end, count(*) AS view_count
FROM user_behavior WHERE behavior = 'pv' AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2"""


def test_hourly_views_by_timers_over_batches_and_a_restart(spark, sf0001, tmp_path):
    source = _split(sf0001, "user_behavior", 4)
    keyed.hourly_views(ordered_stream(spark, source, "user_behavior", 1), str(tmp_path), max_batches=2)
    got = keyed.hourly_views(ordered_stream(spark, source, "user_behavior", 1), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "results")).count() > 0
    assert_same(got, VIEWS_SQL, sf0001)


def test_hourly_views_hold_many_items_per_key(spark, tmp_path):
    # Ids beyond 2^53 must stay exact.
    start, base = 1_772_323_200, (1 << 60) + 1
    rows = [(seq, 1, base + seq % 500, None, "pv", start + seq) for seq in range(1500)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.parquet(str(tmp_path / "user_behavior.parquet"))
    got = keyed.hourly_views(ordered_stream(spark, str(tmp_path), "user_behavior"), str(tmp_path / "work"))
    assert {tuple(r) for r in got.collect()} == {(base + i, (start + 3600) * 1000, 3) for i in range(500)}
    assert keyed.held_states(spark, str(tmp_path / "work")).count() <= keyed.PARTS


def _on_order(key, rows, state, timers):
    """An order waits for its payment for a minute; a payment ends the wait."""
    for row in rows.itertuples():
        if row.kind == "order":
            state = {"due": row.ms + 60_000, "seen": [*(state or {}).get("seen", []), row.seq]}
            timers.set(state["due"])
        elif state:
            timers.delete(state["due"])
            state = None
    return state, None


def _unpaid(key, time_ms, state, timers):
    return None, pd.DataFrame({"id": [key[0]], "due": [time_ms], "rows": [len(state["seen"])]})


def test_keyed_process_with_timers_that_are_deleted(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ms = int(start.timestamp() * 1000)
    batches = [[(2, 1, "order", 0), (1, 2, "order", 0)], [(4, 1, "pay", 30), (3, 3, "order", 40)], [(5, 9, "pay", 500)],
               [(6, 5, "order", 20)], [(7, 9, "pay", 900)]]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame([(seq, k, kind, ms + s * 1000, start + dt.timedelta(seconds=s)) for seq, k, kind, s in rows],
                                      "seq long, id long, kind string, ms long, time timestamp")
        frame.coalesce(1).write.parquet(str(tmp_path / "in" / f"part-{i}"))
        os.utime(next((tmp_path / "in" / f"part-{i}").glob("*.parquet")), (1_700_000_000 + i, 1_700_000_000 + i))
    logic = keyed.KeyedLogic(_on_order, _unpaid, "id long, due long, rows long", order="seq")

    def run(max_batches=None):
        stream = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in" / "part-*"))
        return keyed.run_keyed(keyed.keyed_process(stream, logic, keys=["id"], time="time"), str(tmp_path / "work"), max_batches)

    run(max_batches=2)
    # The late order of key 5 is due at once.
    assert sorted(tuple(r) for r in run().collect()) == [(2, ms + 60_000, 1), (3, ms + 100_000, 1), (5, ms + 80_000, 1)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_active_minutes_over_batches_and_a_restart(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    source = _split(tables, "user_behavior", 4)
    accumulate.active_minutes(ordered_stream(spark, source, "user_behavior", 1), str(tmp_path), max_batches=2)
    got = accumulate.active_minutes(ordered_stream(spark, source, "user_behavior", 1), str(tmp_path))
    assert_same(got, accumulate.USER_ACTIVE_MINUTES_SQL, tables)


def test_streamed_accumulators_hold_many_groups_per_key(spark, tmp_path):
    start = 1_772_323_200
    rows = [(seq, seq % 500, 1, None, "pv", start + 60 * (seq // 500)) for seq in range(1500)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.parquet(str(tmp_path / "user_behavior.parquet"))
    got = accumulate.active_minutes(ordered_stream(spark, str(tmp_path), "user_behavior"), str(tmp_path / "work"))
    assert sorted((r.user_id, r.active_minutes, r.longest_stretch) for r in got.collect()) == [(i, 3, 3) for i in range(500)]
    assert keyed.held_states(spark, str(tmp_path / "work")).count() <= accumulate.PARTS


def test_line_stream_keeps_every_line_and_stamps_it(spark, sf0001):
    before = dt.datetime.now()
    got = text.line_stream_stamped(spark, sf0001)
    lines = spark.read.schema(SCHEMAS["text_lines"]).parquet(f"{sf0001}/text_lines.parquet").select("seq", "channel", "line", "arrival_ts")
    assert got.count() == lines.count() and got.drop("ingested_at").exceptAll(lines).count() == 0
    stamps = got.agg(F.min("ingested_at"), F.max("ingested_at"), F.count("ingested_at")).first()
    assert before - dt.timedelta(seconds=1) <= stamps[0] <= stamps[1] <= dt.datetime.now() and stamps[2] == lines.count()
