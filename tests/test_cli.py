"""The command line runs a job and writes its result table."""

import os

from pingworks.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "congestion")
    assert main(["congestion_by_hour", sf0001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {"hour", "percentage"} <= set(rows[0].asDict())


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "stop_arrivals_fleet" in names and "map_match_tracks" in names
