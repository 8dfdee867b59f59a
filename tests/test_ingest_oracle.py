"""Feed ingest, audit, cleaning and de-duplication against SQL and by law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import ingest as ig
from tidemark.sources import feed as fd
from tidemark.sources.tables import user_behavior

CASES = [
    (ig.behavior_csv_ingest, ig.BEHAVIOR_CSV_INGEST_SQL),
    (ig.feed_file_audit, ig.FEED_FILE_AUDIT_SQL),
    (ig.hot_items_from_feed, ig.HOT_ITEMS_FROM_FEED_SQL),
    (ig.behavior_clean, ig.BEHAVIOR_CLEAN_SQL),
    (ig.behavior_dedup, ig.BEHAVIOR_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables)


def test_line_rules(spark):
    # Made-up feed lines covering each rule.
    lines = [
        ("f", 1, "1,2,3,pv,4"), ("f", 2, "1,2,3,pv,4\r"), ("f", 3, "1,2,3,pv,4\r\r"),
        ("f", 4, ""), ("f", 5, "user_id,item_id,category_id,behavior,timestamp"),
        ("f", 6, " 1,2,3,pv,4"), ("f", 7, "1,2,,pv,4"), ("f", 8, "1,2,3,pv"),
        ("f", 9, "1,2,3,pv,4,web"), ("f", 10, "1;2;3;pv;4"), ("f", 11, "1,2,3,\"pv\",4"),
        ("f", 12, "99999999999999999999,2,3,pv,4"), ("f", 13, "1,2,3000000000,pv,4"),
        ("f", 14, "-1,2,-3,PV ,1772409669000"), ("f", 15, "+1,2,3,pv,4"), ("f", 16, "1,x2,3,pv,4"),
        ("f", 17, "  \t "), ("f", 18, "1,2,3,,4"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: r.status for r in fd.parse_lines(df).collect()}
    good = {1, 2, 11, 14, 18}
    skipped = {4, 5, 17}
    assert {k for k, v in got.items() if v == "good"} == good
    assert {k for k, v in got.items() if v == "skipped"} == skipped
    assert {k for k, v in got.items() if v == "bad"} == set(range(1, 19)) - good - skipped


def test_clean_law(spark, odd):
    behavior = user_behavior(spark, odd)
    classified = ig.classify_rows(behavior)
    clean = ig.clean_rows(classified)
    aside = ig.set_aside_rows(classified)
    assert clean.count() + aside.count() == behavior.count()
    assert aside.where(F.col("reason").isNull()).count() == 0


def test_load_feed_is_idempotent(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/behavior_feed.parquet")
    table, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    first = ig.load_feed(spark, feed, table, quarantine).count()
    again = ig.load_feed(spark, feed.union(feed), table, quarantine).count()
    assert first == again == ig.fd.good_rows(ig.parse_feed(feed)).count()


def test_read_and_stream_delivered_files(spark, tmp_path):
    from tidemark.streaming import feed as stream_feed
    src = tmp_path / "feed"
    src.mkdir()
    # Made-up delivered files: a header, a carriage return, a bad line, a blank line.
    (src / "behavior-1.csv").write_text(
        "user_id,item_id,category_id,behavior,timestamp\n1,2,3,pv,1772409669\r\n"
        "1,x,3,pv,1772409669\n\n")
    (src / "behavior-2.csv").write_text("4,5,6,buy,1772409700\n")
    lines = fd.read_feed_files(spark, str(src))
    parsed = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.status
              for r in fd.parse_lines(lines).collect()}
    assert parsed == {("behavior-1.csv", 1): "skipped", ("behavior-1.csv", 2): "good",
                      ("behavior-1.csv", 3): "bad", ("behavior-1.csv", 4): "skipped",
                      ("behavior-2.csv", 1): "good"}
    job = stream_feed.FeedIngestStream(spark, str(tmp_path / "work"))
    job.run(fd.feed_file_stream(spark, str(src)))
    job.run(fd.feed_file_stream(spark, str(src)))
    got = sorted((r.user_id, r.behavior) for r in job.typed().collect())
    assert got == [(1, "pv"), (4, "buy")]


def test_csv_scan_agrees_with_ingest_and_audit(spark, odd):
    scanned = ig.csv_scan(spark, odd)
    good = scanned.where(F.col("status") == "good").drop("status", "reason").distinct()
    assert good.exceptAll(ig.behavior_csv_ingest(spark, odd)).count() == 0
    assert ig.behavior_csv_ingest(spark, odd).exceptAll(good).count() == 0
    per_file = scanned.distinct().groupBy("file_name", "status").count().collect()
    audit = {r.file_name: r for r in ig.feed_file_audit(spark, odd).collect()}
    for r in per_file:
        assert getattr(audit[r.file_name], r.status) == r["count"]
    assert scanned.where((F.col("status") != "good") & F.col("reason").isNull()).count() == 0
