"""Streams over tables stored as folders, empty snapshots, and late tokens."""

from __future__ import annotations

import datetime as dt

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import custom, firing
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import running, text, watermarked
from tidemark.streaming.runner import ordered_stream


def _same(left, right):
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


@pytest.mark.parametrize("job,table", [
    (watermarked.hot_items_hourly_stream, "user_behavior"), (running.rolling_sum_stream, "pairs"),
    (text.text_stream_ingest, "text_lines"), (text.word_count_windowed_stream, "text_lines")])
def test_stream_reads_a_folder_of_parts(spark, sf0001, tmp_path, job, table):
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet").where(F.col("seq").bitwiseAND(7) == 0)
    rows.orderBy("seq").coalesce(1).write.option("maxRecordsPerFile", 400).parquet(str(tmp_path / f"{table}.parquet"))
    single = tmp_path / "single"
    single.mkdir()
    source = pq.read_table(f"{sf0001}/{table}.parquet")
    pq.write_table(source.filter(pc.equal(pc.bit_wise_and(source["seq"], 7), 0)), single / f"{table}.parquet")
    got = job(spark, str(tmp_path))
    assert got.count() > 0
    _same(got, job(spark, str(single)))


def _batches(spark, folder, table, batches):
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, SCHEMAS[table])
        frame.coalesce(1).write.parquet(str(folder / f"{table}-{i}.parquet"))
    return ordered_stream(spark, str(folder), table, max_files_per_trigger=1)


def test_flush_does_not_repeat_a_pane_after_an_empty_snapshot(spark, tmp_path):
    hour = 1_772_420_400
    job = watermarked.HourlyViewsStream(spark, str(tmp_path / "work"))
    job.run(_batches(spark, tmp_path, "user_behavior", [
        [(1, 1, 5, 1, "pv", hour), (2, 2, 5, 1, "pv", hour + 1)], [(3, 1, 5, 1, "cart", hour + 7200)]]))
    job.flush()
    assert [tuple(r) for r in job.panes().collect()] == [(5, (hour + 3600) * 1000, 2)]


def test_late_tokens_are_counted(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 12, 0, 1, tzinfo=dt.timezone.utc)
    job = text.WindowedWordCountStream(spark, str(tmp_path / "work"))
    job.run(_batches(spark, tmp_path, "text_lines", [
        [(1, start, "a", "early word")], [(2, start + dt.timedelta(minutes=9), "a", "now")],
        [(3, start + dt.timedelta(seconds=3), "a", "word lost")]]))
    job.flush()
    (tmp_path / "all").mkdir()
    spark.read.schema(SCHEMAS["text_lines"]).parquet(str(tmp_path / "text_lines-*.parquet")).write.parquet(
        str(tmp_path / "all" / "text_lines.parquet"))
    _same(job.firings(), firing.word_count_windowed(spark, str(tmp_path / "all")))


def test_only_the_hours_of_late_tokens_are_read_again(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 3, 2, 12, 0, 1, tzinfo=dt.timezone.utc)
    job = text.WindowedWordCountStream(spark, str(tmp_path / "work"))
    asked, read = [], job.log.read
    monkeypatch.setattr(job.log, "read", lambda batch_id, hours: asked.append((batch_id, len(hours))) or read(batch_id, hours))
    job.run(_batches(spark, tmp_path, "text_lines", [
        [(i, start + dt.timedelta(hours=i), "a", "word")] for i in range(3)] + [[(3, start, "a", "word")]]))
    job.flush()
    assert asked == [(3, 1)]
    assert job.firings().where("window_end = fire_time").agg({"count": "sum"}).first()[0] == 4


def test_an_emptied_table_stays_empty(spark, tmp_path):
    schema = custom.LATEST_PANES
    row = spark.createDataFrame([(1, 2, 3, 4)], schema)
    custom.upsert_table(spark, str(tmp_path), row, lambda held, new: held.unionByName(new), schema)
    custom.upsert_table(spark, str(tmp_path), row, lambda held, new: held.limit(0), schema)
    assert custom.upsert_table(spark, str(tmp_path), row, lambda held, new: held, schema).count() == 0


def test_row_function_gets_rows_without_a_time(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 5, 1, "pv", None), (2, 1, 6, 1, "pv", 1_772_420_400)], SCHEMAS["user_behavior"])
    rows.write.parquet(str(tmp_path / "user_behavior.parquet"))
    assert custom.custom_row_function(spark, str(tmp_path)).count() == 2


def test_a_job_stopped_before_its_commit_resumes(spark, tmp_path):
    class Stopping(running.RollingSumStream):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after the output was written")

    work = str(tmp_path / "work")
    rows = [[(1, 7, 10), (2, 8, None)], [(3, 7, 5), (4, 8, 1)], [(5, 7, None), (6, 7, 2)]]
    with pytest.raises(Exception, match="stopped after"):
        Stopping(spark, work).run(_batches(spark, tmp_path, "pairs", rows))
    got = running.rolling_sum_stream(spark, str(tmp_path), work)
    assert sorted((r["seq"], r["running_sum"]) for r in got.collect()) == [
        (1, 10), (2, None), (3, 15), (4, 1), (5, 15), (6, 17)]
