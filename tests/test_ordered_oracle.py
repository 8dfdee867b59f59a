"""Watermark, lateness and firing jobs against their SQL statements, run by DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import firing as fr
from tidemark.plans import late_data as ld

CASES = [
    (ld.late_row_audit, ld.LATE_ROW_AUDIT_SQL),
    (ld.hot_items_hourly_watermarked, ld.HOT_ITEMS_HOURLY_STREAM_SQL),
    (ld.hot_items_top3_watermarked, ld.HOT_ITEMS_TOP3_STREAM_SQL),
    (ld.hot_items_bounded_watermark, ld.HOT_ITEMS_BOUNDED_WATERMARK_SQL),
    (ld.hot_items_late_updates, ld.HOT_ITEMS_LATE_UPDATES_SQL),
    (ld.on_time_accuracy_hourly, ld.ON_TIME_ACCURACY_HOURLY_SQL),
    (ld.late_arrival_stats, ld.LATE_ARRIVAL_STATS_SQL),
    (ld.behavior_stream_dedup_exact, ld.BEHAVIOR_STREAM_DEDUP_SQL),
    (ld.user_sessions_watermarked, ld.USER_SESSIONS_STREAM_SQL),
    (fr.behavior_every_n, fr.BEHAVIOR_EVERY_N_SQL),
    (fr.behavior_every_n_purge, fr.BEHAVIOR_EVERY_N_PURGE_SQL),
    (fr.hot_items_feed, fr.HOT_ITEMS_FEED_SQL),
    (fr.hot_items_feed_purge, fr.HOT_ITEMS_FEED_PURGE_SQL),
    (fr.item_count_delay_fire, fr.ITEM_COUNT_DELAY_FIRE_SQL),
    (fr.hot_items_early_results, fr.HOT_ITEMS_EARLY_RESULTS_SQL),
    (fr.word_count_windowed, fr.WORD_COUNT_WINDOWED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables)
