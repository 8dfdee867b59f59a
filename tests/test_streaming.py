"""Stream jobs: stop after one micro-batch, restart from the checkpoint, and
compare the final result with the exact batch form (and its SQL)."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same, duckdb_frame, rows
from tidemark.operators.sessions import session_sums
from tidemark.plans import firing as fr
from tidemark.plans import late_data as ld
from tidemark.plans import words as wd
from tidemark.streaming import feed as stream_feed
from tidemark.streaming import runner as stream_runner
from tidemark.streaming import running, watermarked
from tidemark.streaming import text as stream_text


def _split(table_dir: str, name: str, parts: int) -> str:
    """Copy one table into ``parts`` files ordered by seq, delivered in that order."""
    out = tempfile.mkdtemp(prefix=f"stream-src-{name}-")
    table = pq.read_table(os.path.join(table_dir, f"{name}.parquet"))
    order = "seq" if "seq" in table.column_names else "line_no"
    table = table.sort_by([("file_name", "ascending"), (order, "ascending")]
                          if "file_name" in table.column_names else order)
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out, f"{name}-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    assert pc.sum(pc.is_null(table[order])).as_py() == 0
    return out


def _work() -> str:
    return tempfile.mkdtemp(prefix="stream-work-")


def _restarted(job, src, table):
    job.run(stream_runner.ordered_stream(job.spark, src, table, max_files_per_trigger=1), max_batches=1)
    job.run(stream_runner.ordered_stream(job.spark, src, table, max_files_per_trigger=1))


@pytest.fixture(scope="module")
def behavior_src(sf0001):
    return _split(sf0001, "user_behavior", 3)


def test_hot_items_stream_restart(spark, sf0001, behavior_src):
    job = watermarked.HourlyViewsStream(spark, _work(), rank=True)
    _restarted(job, behavior_src, "user_behavior")
    job.flush()
    assert_same(job.panes(), ld.HOT_ITEMS_HOURLY_STREAM_SQL, sf0001)
    assert_same(job.top3(), ld.HOT_ITEMS_TOP3_STREAM_SQL, sf0001)


def test_bounded_watermark_stream(spark, sf0001, behavior_src):
    job = watermarked.HourlyViewsStream(spark, _work(), delay_ms=ld.BOUNDED_DELAY_MS)
    _restarted(job, behavior_src, "user_behavior")
    job.flush()
    assert_same(job.panes(), ld.HOT_ITEMS_BOUNDED_WATERMARK_SQL, sf0001)


def test_dedup_stream_restart(spark, sf0001, behavior_src):
    job = watermarked.DedupStream(spark, _work())
    _restarted(job, behavior_src, "user_behavior")
    assert_same(job.kept(), ld.BEHAVIOR_STREAM_DEDUP_SQL, sf0001)


def test_sessions_stream_restart(spark, sf0001, behavior_src):
    job = watermarked.SessionStream(spark, _work())
    _restarted(job, behavior_src, "user_behavior")
    job.flush()
    assert_same(job.sessions(), ld.USER_SESSIONS_STREAM_SQL, sf0001)


@pytest.mark.parametrize("options,sql", [
    ({}, fr.HOT_ITEMS_FEED_SQL), ({"every": 32, "purge": True}, fr.HOT_ITEMS_FEED_PURGE_SQL)])
def test_feed_streams_restart(spark, sf0001, behavior_src, options, sql):
    job = running.FeedStream(spark, _work(), **options)
    _restarted(job, behavior_src, "user_behavior")
    assert_same(job.records(), sql, sf0001)


def test_short_words_stream_restart(spark, sf0001):
    src = _split(sf0001, "text_lines", 3)
    job = running.ShortWordStream(spark, _work())
    _restarted(job, src, "text_lines")
    assert_same(job.rows(), wd.SHORT_WORD_RUNNING_COUNT_SQL, sf0001)
    side = job.side().toPandas()
    assert set(side["route"]) <= {"equalFive", "overFive"}
    assert (side["token"].str.len() >= 5).all()


def test_text_ingest_restart(spark, sf0001):
    src = _split(sf0001, "text_lines", 3)
    work = _work()
    stream = stream_runner.ordered_stream(spark, src, "text_lines", max_files_per_trigger=1)
    stream_text.ingest_text(stream, f"{work}/t", f"{work}/c", max_batches=1)
    stream_text.ingest_text(stream_runner.ordered_stream(spark, src, "text_lines", max_files_per_trigger=1),
                   f"{work}/t", f"{work}/c")
    assert_same(stream_text.read_ingested(spark, f"{work}/t"), stream_text.TEXT_STREAM_INGEST_SQL, sf0001)


def test_stream_query_functions(spark, sf0001):
    got = watermarked.hot_items_hourly_stream(spark, sf0001)
    assert_same(got, ld.HOT_ITEMS_HOURLY_STREAM_SQL, sf0001)
    assert rows(got.toPandas(), got.columns)


def test_keyed_state_timers_count_every_pane(spark, sf0001):
    from tidemark.streaming import keyed
    got = keyed.keyed_state_timers(spark, sf0001)
    want_sql = """
        SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
               count(*) AS view_count
        FROM user_behavior WHERE behavior = 'pv'
          AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600
        GROUP BY 1, 2"""
    assert_same(got, want_sql, sf0001)


def test_windowed_word_count_stream_restart(spark, sf0001):
    src = _split(sf0001, "text_lines", 3)
    job = stream_text.WindowedWordCountStream(spark, _work())
    _restarted(job, src, "text_lines")
    job.flush()
    assert_same(job.firings(), fr.WORD_COUNT_WINDOWED_SQL, sf0001)


def test_feed_ingest_stream_is_idempotent(spark, sf0001):
    from tidemark.plans import ingest as ig
    src = _split(sf0001, "behavior_feed", 3)
    job = stream_feed.FeedIngestStream(spark, _work())
    _restarted(job, src, "behavior_feed")
    assert_same(job.typed(), ig.BEHAVIOR_CSV_INGEST_SQL, sf0001)


def test_dedup_and_sessions_streams_on_dirty_rows(spark, odd):
    # The odd tables hold nulls, replays and repeated keys.
    src = _split(odd, "user_behavior", 4)
    dedup = watermarked.DedupStream(spark, _work())
    _restarted(dedup, src, "user_behavior")
    assert_same(dedup.kept(), ld.BEHAVIOR_STREAM_DEDUP_SQL, odd)
    sessions = watermarked.SessionStream(spark, _work())
    _restarted(sessions, src, "user_behavior")
    sessions.flush()
    assert_same(sessions.sessions(), ld.USER_SESSIONS_STREAM_SQL, odd)


def test_native_watermark_keeps_at_least_the_exact_rows(spark, sf0001, behavior_src):
    from tidemark.streaming import native
    work = _work()
    stream = stream_runner.ordered_stream(spark, behavior_src, "user_behavior",
                                          max_files_per_trigger=1)
    native.run_hourly_views_appended(spark, stream, work, max_batches=1)
    got = native.run_hourly_views_appended(
        spark, stream_runner.ordered_stream(spark, behavior_src, "user_behavior",
                                            max_files_per_trigger=1), work).toPandas()
    exact = duckdb_frame(ld.HOT_ITEMS_HOURLY_STREAM_SQL, sf0001)
    total = duckdb_frame("""
        SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
               count(*) AS n FROM user_behavior WHERE behavior = 'pv'
          AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2""", sf0001)
    assert got["window_end"].max() == total["window_end"].max()
    assert len(got) > 0 and not got.duplicated(["item_id", "window_end"]).any()
    m = got.merge(total, on=["item_id", "window_end"]).merge(
        exact, on=["item_id", "window_end"], how="left", suffixes=("", "_exact"))
    assert len(m) == len(got)
    assert (m["view_count"] <= m["n"]).all()
    assert (m["view_count"] >= m["view_count_exact"].fillna(0)).all()


def test_session_stream_adds_up_rows_before_it_looks_for_gaps(spark, tmp_path, monkeypatch):
    plans = []

    def noted(*args, **options):
        found = session_sums(*args, **options)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(watermarked, "session_sums", noted)
    rows = [(i, 1 + i % 2, 5, 1, "pv", 1_772_323_200 + t) for i, t in enumerate([0, 10, 1_800, 1_811, 3_700, 3_700])]
    job = watermarked.SessionStream(spark, str(tmp_path))
    job.process(spark.createDataFrame(rows, watermarked.BEHAVIOR), 0)
    job.flush()
    got = sorted((r.user_id, r.session_start.timestamp() - 1_772_323_200, r.events) for r in job.sessions().collect())
    assert got == [(1, 0, 2), (1, 3_700, 1), (2, 10, 1), (2, 1_811, 1), (2, 3_700, 1)]
    assert re.search(r"Aggregate \[user_id#\d+L?, _slot#\d+L?\]", plans[0]), plans[0]
