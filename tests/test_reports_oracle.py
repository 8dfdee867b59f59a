"""Batch jobs against their SQL statements of the result, run by DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import clickstream as cs
from tidemark.plans import event_time as et
from tidemark.plans import hot_items as hi
from tidemark.plans import users as us

CASES = [
    (hi.hot_items_hourly, hi.HOT_ITEMS_HOURLY_SQL),
    (hi.hot_items_top3, hi.HOT_ITEMS_TOP3_SQL),
    (hi.hot_items_report, hi.HOT_ITEMS_REPORT_SQL),
    (hi.hot_items_sliding, hi.HOT_ITEMS_SLIDING_SQL),
    (hi.hot_items_daily_top10, hi.HOT_ITEMS_DAILY_TOP10_SQL),
    (hi.hot_categories_hourly_top3, hi.HOT_CATEGORIES_HOURLY_TOP3_SQL),
    (hi.category_top_items_daily, hi.CATEGORY_TOP_ITEMS_DAILY_SQL),
    (cs.conversion_funnel_daily, cs.CONVERSION_FUNNEL_DAILY_SQL),
    (cs.item_conversion_rate, cs.ITEM_CONVERSION_RATE_SQL),
    (cs.user_daily_activity, cs.USER_DAILY_ACTIVITY_SQL),
    (cs.trending_items_hourly, cs.TRENDING_ITEMS_HOURLY_SQL),
    (cs.item_distinct_users_hourly, cs.ITEM_DISTINCT_USERS_HOURLY_SQL),
    (cs.user_burst_peaks, cs.USER_BURST_PEAKS_SQL),
    (cs.repeat_buyers, cs.REPEAT_BUYERS_SQL),
    (cs.hourly_view_anomalies, cs.HOURLY_VIEW_ANOMALIES_SQL),
    (cs.user_sessions, cs.USER_SESSIONS_SQL),
    (cs.session_funnel, cs.SESSION_FUNNEL_SQL),
    (us.active_users_daily, us.ACTIVE_USERS_DAILY_SQL),
    (us.user_retention_cohorts, us.USER_RETENTION_COHORTS_SQL),
    (us.purchase_journeys, us.PURCHASE_JOURNEYS_SQL),
    (us.next_items_viewed, us.NEXT_ITEMS_VIEWED_SQL),
    (et.format_event_time, et.FORMAT_EVENT_TIME_SQL),
    (et.event_times, et.EVENT_TIMES_SQL),
    (hi.views, hi.FILTER_BEHAVIOR_SQL),
    (et.event_time_alignment, et.EVENT_TIME_ALIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables)
