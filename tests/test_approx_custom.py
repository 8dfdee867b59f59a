"""Approximate jobs against exact counts, user functions against brute force,
and keyed merges against SQL and by idempotence."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_frame
from tidemark.plans import approx, custom


def test_distinct_users_within_bounds(spark, sf001):
    got = approx.item_distinct_users_approx(spark, sf001).toPandas()
    exact = duckdb_frame("""
        SELECT item_id, CAST(to_timestamp("timestamp") AS DATE) AS day,
               count(DISTINCT user_id) AS n
        FROM user_behavior WHERE behavior = 'pv'
          AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2""", sf001)
    exact["day"] = exact["day"].dt.date
    m = got.merge(exact, on=["item_id", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    err = (m["viewers_est"] - m["n"]).abs() / m["n"]
    assert (err <= 0.15).all()
    assert (err <= 0.05).mean() >= 0.95
    small = m[m["n"] <= 2]
    assert ((small["viewers_est"] - small["n"]).abs() <= 1).all()


def test_heavy_hitters_bounds(spark, sf001):
    got = approx.heavy_hitter_items_approx(spark, sf001).toPandas()
    exact = duckdb_frame("""
        WITH c AS (SELECT CAST(to_timestamp("timestamp") AS DATE) AS day, item_id, count(*) AS v
                   FROM user_behavior WHERE behavior = 'pv'
                     AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2)
        SELECT *, sum(v) OVER (PARTITION BY day) AS n FROM c""", sf001)
    exact["day"] = exact["day"].dt.date
    must = exact[exact["v"] > 0.01 * exact["n"]]
    reported = set(zip(got["day"], got["item_id"]))
    assert set(zip(must["day"], must["item_id"])) <= reported
    m = got.merge(exact, on=["day", "item_id"])
    assert len(m) == len(got)
    assert (m["v"] >= 0.005 * m["n"]).all()
    assert ((m["views_est"] - m["v"]).abs() <= 0.001 * m["n"]).all()


def test_quantiles_are_population_values(spark, sf001):
    got = approx.item_view_quantiles_approx(spark, sf001).toPandas().set_index("window_end")
    pop = duckdb_frame("""
        SELECT (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end, item_id,
               count(*) AS v
        FROM user_behavior WHERE behavior = 'pv'
          AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2""", sf001)
    for we, grp in pop.groupby("window_end"):
        vals = sorted(grp["v"])
        n = len(vals)
        row = got.loc[we]
        assert row["items"] == n
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_vocabulary_and_top_words(spark, sf001):
    got = approx.vocabulary_size_approx(spark, sf001).toPandas()
    exact = duckdb_frame("""
        SELECT channel, CAST(arrival_ts AS DATE) AS arrival_date, count(DISTINCT w) AS n,
               count(*) AS tokens
        FROM (SELECT channel, arrival_ts, unnest(regexp_extract_all(
                lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS w FROM text_lines)
        GROUP BY 1, 2""", sf001)
    exact["arrival_date"] = exact["arrival_date"].dt.date
    m = got.merge(exact, on=["channel", "arrival_date"])
    assert len(m) == len(got) == len(exact)
    assert (m["tokens_x"] == m["tokens_y"]).all()
    err = (m["words_est"] - m["n"]).abs() / m["n"]
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95
    top = approx.top_words_approx(spark, sf001).toPandas()
    total = int(m["tokens_x"].sum())
    assert (top["count_est"] > 0.001 * total).all()


def test_custom_row_function_matches_columns(spark, sf001):
    got = custom.custom_row_function(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/user_behavior.parquet").where(
        F.lower(F.trim(F.col("behavior"), F.lit(" \t"))) == "pv")
    assert got.count() == rows.count()
    assert got.where(F.col("key") != F.col("item_id") % 64).count() == 0


def test_custom_flat_map_matches_tokens(spark, sf001):
    from tidemark.plans import words
    got = custom.custom_flat_map(spark, sf001)
    want = words.line_tokens(spark, sf001)
    # The user function lower-cases with Python; both agree on these tables.
    assert got.select("seq", "pos", "word").exceptAll(
        want.withColumnRenamed("token", "word")).count() == 0
    assert got.count() == want.count()


def test_window_accumulator_equals_group_count(spark, sf0001):
    got = custom.custom_window_accumulator(spark, sf0001).toPandas()
    exact = duckdb_frame("""
        SELECT item_id, (floor("timestamp" / 3600) + 1)::BIGINT * 3600000 AS window_end,
               behavior, count(*) AS n
        FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
          AND "timestamp" >= 1772323200 AND "timestamp" < 1775001600 GROUP BY 1, 2, 3""",
                         sf0001)
    want = {}
    for r in exact.itertuples():
        want.setdefault((r.item_id, r.window_end), {})[r.behavior] = r.n
    assert len(got) == len(want)
    for r in got.itertuples():
        rec = json.loads(r.result)
        assert rec["window_end"] == r.window_end
        assert rec["count"] == want[(r.item_id, r.window_end)]


@pytest.mark.parametrize("job,sql", [
    (custom.user_item_state_merge, custom.USER_ITEM_STATE_MERGE_SQL),
    (custom.user_profile_upsert, custom.USER_PROFILE_UPSERT_SQL),
    (custom.view_count_upsert, custom.VIEW_COUNT_UPSERT_SQL),
    (custom.view_counts_top_n, custom.VIEW_COUNTS_TOP_N_SQL),
], ids=["user_item_state_merge", "user_profile_upsert", "view_count_upsert", "view_counts_top_n"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merges_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables)


def test_upserts_are_idempotent(spark, sf0001, tmp_path):
    emissions = spark.read.parquet(f"{sf0001}/view_counts.parquet")
    schema = "item_id long, window_end long, view_count long, last_seq long"
    halves = emissions.randomSplit([0.5, 0.5], seed=7)
    root = str(tmp_path / "panes")

    from pyspark.sql import types as T
    st = T._parse_datatype_string(schema)
    for part in (halves[1], halves[0], halves[1], emissions):
        table = custom.upsert_table(spark, root, part, custom.latest_panes, st)
    want = custom.view_count_upsert(spark, sf0001)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_merged_sketches_keep_the_bound(spark, sf001):
    from tidemark.functions.behavior import is_view, valid_known
    from tidemark.functions.time import utc_day
    views = (spark.read.parquet(f"{sf001}/user_behavior.parquet")
             .where(valid_known() & is_view())
             .select("item_id", utc_day("timestamp").alias("day"), "user_id", "seq"))
    parts = [views.where(F.pmod("seq", F.lit(3)) == i) for i in range(3)]
    sketches = approx.distinct_sketches(parts[0], ["item_id", "day"], "user_id")
    for p in parts[1:]:
        sketches = sketches.unionByName(approx.distinct_sketches(p, ["item_id", "day"], "user_id"))
    merged = approx.merge_sketches(sketches, ["item_id", "day"]).select(
        "item_id", "day", F.hll_sketch_estimate("sketch").alias("est"))
    exact = views.groupBy("item_id", "day").agg(F.count_distinct("user_id").alias("n"))
    m = merged.join(exact, ["item_id", "day"]).toPandas()
    assert len(m) == exact.count()
    err = (m["est"] - m["n"]).abs() / m["n"]
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_state_and_profile_merges_are_idempotent(spark, sf0001, tmp_path):
    from pyspark.sql import types as T
    from tidemark.functions.behavior import is_known, valid_known
    rows = spark.read.parquet(f"{sf0001}/user_behavior.parquet")
    events = rows.where(is_known() & F.col("timestamp").isNotNull()).select(
        "user_id", "item_id", "behavior", "timestamp", "seq")
    state_schema = T._parse_datatype_string(
        "user_id long, item_id long, behavior string, timestamp long, seq long")
    halves = events.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[1], halves[0], halves[1]):
        state = custom.upsert_table(spark, str(tmp_path / "state"), part, custom.latest_state,
                                    state_schema)
    want = custom.user_item_state_merge(spark, sf0001)
    assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0

    increments = custom.daily_increments(rows.where(valid_known()))
    inc_schema = increments.schema
    days = [r.day for r in increments.select("day").distinct().orderBy("day").collect()]
    for day in days + days[:1]:
        table = custom.upsert_table(spark, str(tmp_path / "profile"),
                                    increments.where(F.col("day") == day),
                                    custom.merge_increments, inc_schema)
    got = custom.profiles(table)
    want = custom.user_profile_upsert(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
