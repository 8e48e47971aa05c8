"""Golden results of the core analyses on hand-made feeds."""

import pytest
from pyspark.sql import functions as F

from pingworks.plans import arrivals, congestion, distance, stops
from pingworks.sources import rawlines
from tests.fixtures import ARRIVALS, BUSIEST, CONGESTION, DISTANCE, MALFORMED, lines_frame, pings_frame


@pytest.mark.parametrize("partitions", [None, 3])
def test_congestion_by_hour(spark, partitions):
    pings = pings_frame(spark, CONGESTION, partitions)
    out = congestion.congestion_by_hour(pings, **congestion.DEFAULT_BOX, hours=["07", "08", "09", "08", "7"])
    assert [tuple(r) for r in out.collect()] == [("08", 50.0, 4, 2), ("07", 33.33, 3, 1)]


def _report(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("partitions", [None, 4])
def test_three_arrival_definitions(spark, partitions):
    pings = pings_frame(spark, ARRIVALS, partitions)
    args = (pings, 33145, "2013-01-02", 60)
    assert _report(arrivals.stop_first_visits(*args)) == [
        (40, 100, "08:00:00", 1), (40, 200, "08:05:00", 1), (41, 300, "08:20:00", 1)]
    assert _report(arrivals.stop_arrivals_by_line(*args)) == [
        (40, 100, "08:00:00", 1), (40, 200, "08:05:00", 1), (40, 100, "08:10:00", 0), (41, 300, "08:20:00", 1)]
    assert _report(arrivals.stop_arrivals(*args)) == [
        (40, 100, "08:00:00", 1), (40, 200, "08:05:00", 0), (40, 100, "08:10:00", 0), (41, 300, "08:20:00", 1),
        (40, 100, "08:30:00", 1)]


def test_busiest_stops_keeps_ties_and_sorts_numerically(spark):
    out = stops.busiest_stops(pings_frame(spark, BUSIEST), "2013-01-07 06:30:00", 1800)
    assert [(r.stop_id, list(r.vehicle_ids)) for r in out.collect()] == [(100, [9, 10]), (200, [3, 4])]


def test_busiest_stops_empty_input(spark):
    out = stops.busiest_stops(pings_frame(spark, BUSIEST), "2014-01-01 00:00:00", 60)
    assert out.collect() == []


def test_daily_distance(spark):
    km = distance.vehicle_daily_distance(pings_frame(spark, DISTANCE, 2).where(F.col("ts") < "2013-01-08"))
    got = sorted((r.vehicle_id, round(r.km, 3)) for r in km.collect())
    assert got == [(1, 2.224), (2, 2.224), (3, 0.0), (4, 0.0), (5, 1.668)]


def test_distance_histogram_and_buckets(spark):
    pings = pings_frame(spark, DISTANCE, 3)
    hist = distance.distance_histogram(pings, 1, 28.0, "2013-01-07")
    assert _report(hist) == [(0, "0_1", 2), (1, "1_2", 1), (2, "2_3", 2)]
    per_vehicle = distance.vehicle_distance_buckets(pings, 1, 28.0, "2013-01-07")
    assert _report(per_vehicle) == [(0, "0_1", 1, 3), (1, "1_2", 1, 5), (2, "2_3", 1, 1), (2, "2_3", 1, 2)]


def test_malformed_lines(spark):
    lines = lines_frame(spark, MALFORMED)
    flags = [r.is_valid for r in rawlines.ingest_lines(lines).orderBy("line_no").collect()]
    assert flags == [True, True, False, False, False, False]
    reasons = [r.reason for r in rawlines.rejected_lines(lines).orderBy("line_no").collect()]
    assert reasons == ["field_count", "field_count", "bad_number", "bad_time"]
    loose = rawlines.permissive_pings(lines).orderBy("line_no").collect()
    assert len(loose) == 6
    assert loose[1].pattern_id is None and loose[4].delay_s is None and loose[5].ts is None
    assert loose[2].at_stop is None and loose[3].at_stop == 1


def test_strict_parse_edges(spark):
    # Made-up raw lines: byte-order mark, carriage return, tabs, empty line, header, int overflow, T separator.
    text = ("﻿2013-01-07 08:00:00,40,P,0,-6.25,53.30,0,1,100,1\r\n"
            "\t2013-01-07 08:00:00 , 40 ,,0,-6.25,53.30,0,1,100,1\t\n"
            "\n"
            "ts,line_id,pattern_id,congestion,lon,lat,delay_s,vehicle_id,stop_id,at_stop\n"
            "2013-01-07 08:00:00,40,,0,-6.25,53.30,99999999999,1,100,1\n"
            "2013-01-07T08:00:00,40,,0,-6.25,53.30,0,1,100,1\n")
    rows = [("f", i + 1, v) for i, v in enumerate(text.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.line_no: (r.n_fields, r.reason) for r in rawlines.rejected_lines(lines).collect()}
    assert got == {3: (0, "empty"), 4: (10, "bad_time"), 5: (10, "bad_number"), 6: (10, "bad_time"),
                   7: (0, "empty")}
    ok = rawlines.ingest_lines(lines).where("is_valid").orderBy("line_no").collect()
    assert [r.line_no for r in ok] == [1, 2] and ok[0].pattern_id == "P" and ok[1].pattern_id is None
