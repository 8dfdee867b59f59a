"""The bucketed prefix scan: small goldens and many-bucket runs against SQL."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import TABLES, assert_same
from tidemark.operators import scan
from tidemark.plans import clickstream, firing, late_data, users
from tidemark.plans import words as wd


def _pairs(spark, rows):
    data = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, key long, value long")


def test_last_and_exclusive_frames(spark):
    df = spark.createDataFrame([(s, (s * 7) % 5) for s in range(1, 40)], "seq long, v long")
    out = scan.running(df, [scan.last("prev", F.col("v")), scan.count("n")],
                       order=["seq"], inclusive=False, width=4).orderBy("seq").collect()
    vals = [(s * 7) % 5 for s in range(1, 40)]
    assert [r.prev for r in out] == [None] + vals[:-1]
    assert [r.n for r in out] == list(range(0, 39))


def test_short_words_many_buckets(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    assert_same(wd.short_word_counts(lines, rows_per_bucket=32),
                wd.SHORT_WORD_RUNNING_COUNT_SQL, sf001)


def test_sessions_many_buckets(spark, sf001):
    from tidemark.functions.time import in_valid_range
    from tidemark.plans import clickstream as cs
    rows = spark.read.parquet(os.path.join(sf001, "user_behavior.parquet")).where(
        in_valid_range("timestamp"))
    assert_same(cs.sessions_of(rows, rows_per_bucket=16), cs.USER_SESSIONS_SQL, sf001)


# The columns that the rows of a job are dealt by, from step to step.
DEALT = [
    (late_data.hot_items_late_updates, late_data.HOT_ITEMS_LATE_UPDATES_SQL, "_scan_bucket"),
    (late_data.hot_items_late_updates, late_data.HOT_ITEMS_LATE_UPDATES_SQL, "item_id, window_end"),
    (users.purchase_journeys, users.PURCHASE_JOURNEYS_SQL, "user_id, item_id"),
    (firing.behavior_every_n_purge, firing.BEHAVIOR_EVERY_N_PURGE_SQL, "behavior, window_end, _scan_bucket"),
    (firing.behavior_every_n_purge, firing.BEHAVIOR_EVERY_N_PURGE_SQL, "behavior, window_end, _chunk"),
    (clickstream.user_sessions, clickstream.USER_SESSIONS_SQL, "user_id, _slot"),
    (clickstream.user_sessions, clickstream.USER_SESSIONS_SQL, "user_id"),
]


@pytest.mark.parametrize("job, sql, keys", DEALT, ids=[f"{job.__name__} by {keys}" for job, _, keys in DEALT])
def test_larger_tables_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch, job, sql, keys):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    n = F.col("seq")
    rows = spark.range(2_000).select(F.col("id").alias("seq")).select(
        n, (n * n % 7).alias("user_id"), (n % 3).alias("item_id"), F.lit(1).alias("category_id"),
        F.when(n % 11 == 0, "buy").when(n % 5 == 0, "cart").otherwise("pv").alias("behavior"),
        (F.lit(1_772_323_200) + n * 170 - n * n % 3_900).alias("timestamp")).toPandas()
    for table in TABLES:  # the SQL side opens them all
        rows.to_parquet(f"{tmp_path}/{table}.parquet")
    out = job(spark, str(tmp_path))
    plan = re.sub(r"#\d+L?", "", out._jdf.queryExecution().executedPlan().toString())
    tasks = re.findall(rf"hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan)
    assert tasks and all(int(t) >= 15 for t in tasks), plan
    assert_same(out, sql, str(tmp_path))
