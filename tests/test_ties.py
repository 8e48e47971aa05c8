"""Equal reports: results may not depend on the order in which Spark happens to hold them."""

import os

import pytest
from pyspark.sql import functions as F

from pingworks.plans import arrivals, patterns, vehicles
from pingworks.plans.conflicts import resolve_conflicting_reports, without_losers
from pingworks.sources.readers import read_pattern_stops, read_pings, table_path
from pingworks.sources.sinks import shared_dir
from tests.fixtures import pings_frame


def _plan(name, root, spark):
    pings = read_pings(spark, table_path(root, "bus_pings")).where(F.col("ts") < "2013-01-06").unionAll(
        read_pings(spark, table_path(root, "bus_pings")).where(F.col("ts") < "2013-01-03"))
    if name == "dwell":
        return arrivals, lambda: arrivals.stop_dwell_times(pings)
    if name == "sessions":
        return vehicles, lambda: vehicles.vehicle_service_sessions(pings)
    stops = read_pattern_stops(spark, table_path(root, "pattern_stops"))
    return patterns, lambda: patterns.infer_missing_patterns(pings, stops)


@pytest.mark.parametrize("name", ["dwell", "sessions", "patterns"])
def test_redistributed_rows_give_the_same_result(spark, data_dir, monkeypatch, name):
    module, run = _plan(name, os.path.join(data_dir, "sf0.001"), spark)
    expected = sorted(map(repr, run().collect()))
    fill = module.fill_forward
    monkeypatch.setattr(module, "fill_forward", lambda df, *a, **k: fill(df.repartition(5, F.rand(3)), *a, **k))
    assert sorted(map(repr, run().collect())) == expected


def test_conflicts_go_by_track_then_by_order(spark):
    # Made-up reports: a sure position, a conflict near it, one with equal distances, and a vehicle without a past.
    text = """\
2013-01-07 08:00:00,40,P,0,-6.25,53.30,0,1,100,0
2013-01-07 08:01:00,40,P,0,-6.25,53.40,0,1,100,0
2013-01-07 08:01:00,40,P,0,-6.25,53.31,0,1,100,0
2013-01-07 08:01:00,40,P,0,-6.25,53.31,0,1,100,0
2013-01-07 08:02:00,40,P,0,-6.25,53.30,9,1,100,0
2013-01-07 08:02:00,40,P,0,-6.25,53.30,5,1,100,0
2013-01-07 08:00:00,41,P,0,-6.25,53.50,0,2,100,0
2013-01-07 08:00:00,41,P,0,-6.25,53.20,0,2,100,0
"""
    pings = pings_frame(spark, text)
    out = resolve_conflicting_reports(pings, shared_dir(spark, "conflicts"))
    kept = sorted((r.vehicle_id, str(r.ts)[11:16], r.lat, r.delay_s, r.reports) for r in out.collect() if r.kept)
    assert kept == [(1, "08:01", 53.31, 0, 2), (1, "08:02", 53.30, 5, 2), (2, "08:00", 53.20, 0, 2)]
    assert out.count() == 6 and without_losers(pings, out).count() == 5
