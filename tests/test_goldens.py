"""Small hand-built inputs with known outputs for every emission policy,
watermark rule, session gap, tokeniser and record format."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.functions.time import format_epoch_millis, time_align, window_end_ms
from tidemark.operators import watermark as wmk
from tidemark.plans import clickstream, firing

KEYS = "a b a a b a a a b a b b".split()


def _keyed(spark):
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(KEYS)], "seq long, key string")


def _views(spark):
    # One 12-hour window; the key is the item.
    items = {"a": 1, "b": 2}
    return spark.createDataFrame([(i + 1, items[k], 100 + i) for i, k in enumerate(KEYS)],
                                 "seq long, item_id long, timestamp long")


def test_every_n_global(spark):
    out = firing.feed_every_n(_views(spark), 6, rows_per_bucket=2).orderBy("seq").collect()
    assert [(r.seq, r.item_id, r.view_count) for r in out] == [(6, 1, 4), (12, 2, 5)]
    assert out[0].record == "item:1, count:4,43200000"


def test_every_n_purge_global(spark):
    out = firing.feed_every_n_purge(_views(spark), 3, rows_per_bucket=2).orderBy("seq").collect()
    assert [(r.seq, r.item_id, r.view_count) for r in out] == [
        (3, 1, 2), (6, 1, 2), (9, 2, 3), (12, 2, 2)]


def _times(spark, secs):
    return spark.createDataFrame([(i + 1, "k", s * 1_000_000, s * 1000) for i, s in enumerate(secs)],
                                 "seq long, key string, t_us long, t long")


def _arrivals(spark, secs):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(secs)],
                                 "seq long, timestamp long")


def test_ascending_watermark_drops_late_rows(spark):
    rows = wmk.with_prev_max(_arrivals(spark, [1, 12, 2, 25, 3]), rows_per_bucket=2)
    we = window_end_ms("timestamp", 10)
    status = rows.select("seq", we.alias("end"),
                         wmk.classify(wmk.watermark_ms(1), we, 0).alias("s")).orderBy("seq")
    got = [(r.end, r.s) for r in status.collect()]
    assert got == [(10000, "on_time"), (20000, "on_time"), (10000, "dropped"),
                   (30000, "on_time"), (10000, "dropped")]


def test_allowed_lateness_keeps_one_late_row(spark):
    rows = wmk.with_prev_max(_arrivals(spark, [1, 12, 2, 25, 3]))
    we = window_end_ms("timestamp", 10)
    status = rows.select("seq", wmk.classify(wmk.watermark_ms(1), we, 10_000).alias("s"))
    assert [r.s for r in status.orderBy("seq").collect()] == [
        "on_time", "on_time", "late", "on_time", "dropped"]


def test_session_gap_is_inclusive(spark):
    rows = spark.createDataFrame([(1, 7, "pv", 0), (2, 7, "pv", 10), (3, 7, "buy", 21),
                                  (4, 8, None, 5)],
                                 "seq long, user_id long, behavior string, timestamp long")
    out = clickstream.sessions_of(rows, gap_seconds=10, rows_per_bucket=1)
    got = sorted((r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.events,
                  r.views, r.buys) for r in out.collect())
    assert got == [(7, 0, 20, 2, 2, 0), (7, 21, 31, 1, 0, 1), (8, 5, 15, 1, 0, 0)]


def test_tokens(spark):
    # Made-up lines covering punctuation, apostrophes, accents and empties.
    df = spark.createDataFrame([("To be,--",), ("'tis a",), ("--",), ("",), ("Größe été_1",),
                                (None,), ("İstanbul",)], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [["to", "be"], ["tis", "a"], [], [], ["gr", "e", "t", "_1"], None,
                   ["i", "stanbul"]]


def test_formats(spark):
    df = spark.createDataFrame([(1564022988062,)], "t long")
    off, start, nxt = time_align(F.col("t"), 60_000)
    r = df.select(format_epoch_millis("t").alias("s"), off.alias("o"), start.alias("a"),
                  nxt.alias("b")).first()
    assert (r.s, r.o, r.a, r.b) == ("2019-07-25 02:49:48", 48062, 1564022940000, 1564023000000)


def test_line_stream_stamps_arrival(spark, tmp_path):
    from tidemark.sources.streams import line_stream, literal_rows
    src = tmp_path / "in"
    src.mkdir()
    # Made-up lines of verse-like text for the stream.
    (src / "a.txt").write_text("To be, or not\nthat is\n")
    got = []
    q = (line_stream(spark, str(src)).writeStream
         .foreachBatch(lambda b, i: got.extend(b.collect()))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.line for r in got) == ["To be, or not", "that is"]
    assert all(r.arrival_ts is not None for r in got)
    rows = literal_rows(spark, [(2, 6), (5, 3)], "key long, value long").collect()
    assert [(r.seq, r.key, r.value) for r in rows] == [(1, 2, 6), (2, 5, 3)]


def test_dates_and_text_ignore_the_session_time_zone(spark):
    from tidemark.functions.time import format_epoch_seconds, utc_date_of, utc_day
    df = spark.createDataFrame([(1564022988, 0, -1, 253402300799)], "a long, b long, c long, d long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(format_epoch_seconds("a").alias("a"), format_epoch_seconds("b").alias("b"),
                      format_epoch_seconds("c").alias("c"), format_epoch_seconds("d").alias("d"),
                      utc_day("a").alias("day"),
                      utc_date_of(F.timestamp_seconds(F.lit(1772409599))).alias("d2")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.a, r.b, r.c, r.d) == ("2019-07-25 02:49:48", "1970-01-01 00:00:00",
                                    "1969-12-31 23:59:59", "9999-12-31 23:59:59")
    assert str(r.day) == "2019-07-25" and str(r.d2) == "2026-03-01"
