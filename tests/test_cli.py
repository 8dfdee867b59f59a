"""The command-line runner writes results and side outputs as tables."""

from __future__ import annotations

import os

from tidemark import cli


def test_every_job_is_listed():
    assert len(cli.JOBS) >= 60
    assert all(callable(f) for f in cli.JOBS.values())


def test_run_writes_result_and_side_output(spark, sf0001, tmp_path):
    out = str(tmp_path)
    path = cli.run(spark, "late_row_audit", sf0001, out)
    assert spark.read.parquet(path).count() == spark.read.parquet(
        os.path.join(sf0001, "user_behavior.parquet")).count()
    dropped = spark.read.parquet(f"{out}/late_row_audit_sides/dropped")
    assert set(r.status for r in dropped.select("status").distinct().collect()) <= {"dropped"}
    path = cli.run(spark, "route_word_lengths", sf0001, out)
    routes = {d for d in os.listdir(f"{out}/route_word_lengths_routes") if d.startswith("route=")}
    assert routes == {"route=main", "route=equalFive", "route=overFive"}


def test_command_line_lists_jobs(capsys):
    import pytest
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    out = capsys.readouterr().out
    assert "--tables" in out and "hot_items_top3" in out
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--tables", "t", "--out", "o"])
