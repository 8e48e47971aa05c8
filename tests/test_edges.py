"""Skew, time zones, empty input and exact limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pingworks.operators.sequences import with_previous
from pingworks.plans import arrivals, congestion, distance, stops
from pingworks.schema import PING_SCHEMA
from tests.fixtures import ARRIVALS, CONGESTION, pings_frame


def test_hot_vehicle_is_spread_over_tasks(spark):
    """One vehicle holds 40% of the rows; after slicing no task holds more than a fifth of them."""
    n = 20000
    rows = spark.range(n).select(
        F.when(F.col("id") % 5 < 2, F.lit(1)).otherwise(F.col("id") % 97 + 2).cast("long").alias("vehicle_id"),
        F.timestamp_add("SECOND", (F.col("id") * 7) % 86400, F.lit("2013-01-07 00:00:00").cast("timestamp_ntz"))
        .alias("ts"),
        (F.col("id") % 3).alias("stop_id"),
    )
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:  # as many tasks on every machine
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        _check_spread(with_previous(rows, ["vehicle_id"], ["ts", "stop_id"], ["ts"], slice_seconds=900))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _check_spread(out):
    per_task = out.where(F.col("vehicle_id") == 1).groupBy(F.spark_partition_id().alias("p")).count().collect()
    hot = sum(r["count"] for r in per_task)
    assert hot == 8000 and len(per_task) > 1
    assert max(r["count"] for r in per_task) <= hot / 5


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_ignore_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        pings = pings_frame(spark, CONGESTION)
        got = [tuple(r) for r in congestion.congestion_by_hour(
            pings, **congestion.DEFAULT_BOX, hours=congestion.DEFAULT_HOURS).collect()]
        arr = [tuple(r) for r in arrivals.stop_arrivals(pings_frame(spark, ARRIVALS), 33145, "2013-01-02").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("08", 50.0, 4, 2), ("07", 33.33, 3, 1)]
    assert arr[0] == (40, 100, "08:00:00", 1) and len(arr) == 5


def test_empty_input(spark):
    empty = spark.createDataFrame([], PING_SCHEMA)
    assert congestion.congestion_by_hour(empty, **congestion.DEFAULT_BOX, hours=["07"]).count() == 0
    assert arrivals.stop_arrivals_fleet(empty).count() == 0
    assert distance.distance_histogram(empty, 50, 28.0, "2013-01-07").count() == 0
    assert stops.top_stops_by_vehicles(empty).count() == 0
    assert congestion.congestion_by_hour(empty, **congestion.DEFAULT_BOX, hours=[]).count() == 0


def test_speed_exactly_at_limit_counts(spark):
    # Made-up track of two reports 40 s apart; the limit is set to exactly their speed.
    t0 = dt.datetime(2013, 1, 7, 8, 0, 0)
    rows = [(t0, 40, None, 0, -6.25, 53.30, 0, 1, -1, 0, t0),
            (t0 + dt.timedelta(seconds=40), 40, None, 0, -6.25, 53.31, 0, 1, -1, 0, t0)]
    df = spark.createDataFrame(rows, PING_SCHEMA)
    speed = distance.trajectory_segments(df, 1000.0).collect()[0].speed_mps
    at_limit = distance.trajectory_segments(df, speed).collect()[0]
    assert at_limit.accepted_km == at_limit.distance_m / 1000 and at_limit.accepted_km > 1.1
    just_over = distance.trajectory_segments(df, speed * (1 - 1e-9)).collect()[0]
    assert just_over.accepted_km == 0.0
