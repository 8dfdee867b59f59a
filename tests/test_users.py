"""Steps between views do not depend on how a user's views are spread over tasks."""

from __future__ import annotations

from tidemark.functions.behavior import is_view
from tidemark.functions.time import in_valid_range
from tidemark.plans.users import next_views
from tidemark.sources.tables import user_behavior


def test_next_views_cross_bucket_borders(spark, sf0001):
    views = user_behavior(spark, sf0001).where(in_valid_range("timestamp") & is_view())
    whole, split = next_views(views), next_views(views, rows_per_bucket=100)
    assert whole.count() > 0
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
