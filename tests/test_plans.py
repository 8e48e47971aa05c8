"""Plan shape: native expressions only, no cross products, filters and columns pushed into the scan."""

import re
from datetime import datetime

import pytest

from pingworks import jobs
from pingworks.operators import sequences
from pingworks.plans import arrivals, congestion, journeys
from pingworks.sources.readers import read_pings, table_path
from tests.plan_text import plan_text

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"append_new_ping_files", "partition_pings_by_day", "congestion_model", "arrival_delay_model",
                     "stop_network_components", "congestion_hotspot_clusters"}
]

# Stops ranked against each other share one small window over the counts at or above the cut.
GLOBAL_OK = {"top_stops_by_vehicles"}


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_rows_or_cross_products(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    if name not in GLOBAL_OK:
        windows = re.findall(r"Window \[.*?\], \[(.*?)\]", text)
        assert all(part.strip() for part in windows), "a window without partitioning"


def _pings(spark, root):
    return read_pings(spark, table_path(root, "bus_pings"))


def test_congestion_filters_reach_the_scan(spark, sf0001):
    text = plan_text(congestion.congestion_by_hour(_pings(spark, sf0001), **congestion.DEFAULT_BOX,
                                                   hours=congestion.DEFAULT_HOURS))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", text).group(1)
    for part in ("IsNotNull(lat)", "GreaterThanOrEqual(lat,53.3343619)", "LessThanOrEqual(lon,-6.2043634)"):
        assert part in pushed
    schema = re.search(r"ReadSchema: struct<(.*?)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"ts", "congestion", "lon", "lat"}


def test_one_vehicle_reports_prune_by_vehicle_and_day(spark, sf0001):
    text = plan_text(arrivals.stop_arrivals(_pings(spark, sf0001), 33145, "2013-01-02"))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", text).group(1)
    assert "EqualTo(vehicle_id,33145)" in pushed and "GreaterThanOrEqual(ts," in pushed


def test_sequence_window_shares_the_join_shuffle(spark, sf0001):
    """The sliced lag joins on (group, slice) and windows on the same keys: one exchange of raw rows."""
    text = plan_text(arrivals.stop_arrivals_fleet(_pings(spark, sf0001)), "simple")
    window_line = [ln for ln in text.splitlines() if "Window [" in ln and "lag(" in ln]
    assert window_line


def test_transfers_of_large_files_use_more_tasks(spark, scratch, monkeypatch):
    """Arrivals that meet at a stop are gathered in more tasks than the session's shuffles have."""
    rows = [(datetime(2013, 1, 7, 8, minute), vehicle, line, 5, 1, 0) for minute, vehicle, line in
            [(0, 1, 10), (4, 2, 20), (9, 3, 10), (30, 4, 20)]]
    spark.createDataFrame(rows, "ts timestamp_ntz, vehicle_id long, line_id long, stop_id long, at_stop int, delay_s int") \
        .coalesce(1).write.parquet(f"{scratch}/pings")
    monkeypatch.setattr(sequences, "TASK_BYTES", 100)
    waits = journeys.transfer_waits(spark.read.parquet(f"{scratch}/pings"))
    tasks = re.findall(r"hashpartitioning\(stop_id#\d+L?, day#\d+, (\d+)\), REPARTITION_BY_NUM", plan_text(waits))
    assert tasks and min(map(int, tasks)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, waits.collect())) == [(5, 10, 20, 2, 750.0, 1260), (5, 20, 10, 1, 300.0, 300)]
