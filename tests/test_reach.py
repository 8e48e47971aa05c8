"""Stops within reach: earliest arrivals against a plain search, on made-up and given feeds."""

import datetime as dt

import pytest

from pingworks.plans.journeys import passages
from pingworks.plans.reach import stops_reachable_in_time
from pingworks.sources.readers import read_pings, table_path
from tests.fixtures import pings_frame

# Made-up feed: bus 1 runs 1-2-3, bus 2 meets it at stop 2 in the same second, bus 3 leaves stop 3 too early,
# bus 4 has stood at stop 1 since before the start, and bus 5 is faster from 1 to 3 but leaves later.
FEED = """\
2013-01-07 06:30:00,40,,0,-6.2,53.3,0,1,1,1
2013-01-07 06:35:00,40,,0,-6.2,53.3,0,1,2,1
2013-01-07 06:50:00,40,,0,-6.2,53.3,0,1,3,1
2013-01-07 06:35:00,41,,0,-6.2,53.3,0,2,2,1
2013-01-07 07:00:00,41,,0,-6.2,53.3,0,2,4,1
2013-01-07 06:40:00,42,,0,-6.2,53.3,0,3,3,1
2013-01-07 06:45:00,42,,0,-6.2,53.3,0,3,5,1
2013-01-07 06:20:00,43,,0,-6.2,53.3,0,4,1,1
2013-01-07 06:31:00,43,,0,-6.2,53.3,0,4,1,1
2013-01-07 06:32:00,43,,0,-6.2,53.3,0,4,6,1
2013-01-07 06:40:00,44,,0,-6.2,53.3,0,5,1,1
2013-01-07 06:44:00,44,,0,-6.2,53.3,0,5,3,1
2013-01-07 07:00:01,44,,0,-6.2,53.3,0,5,7,1
"""
START = "2013-01-07 06:30:00"


def plain_search(rides, start, end):
    """Earliest arrivals from every stop by trying all rides until nothing gets sooner."""
    found = {}
    for origin in {a for a, *_ in rides}:
        best, changed = {origin: start}, True
        while changed:
            changed = False
            for a, b, left, came in rides:
                if a in best and best[a] <= left and came <= end and came < best.get(b, dt.datetime.max):
                    best[b], changed = came, True
        found |= {(origin, stop): t for stop, t in best.items() if stop != origin}
    return found


def test_changes_between_buses(spark, scratch):
    got = {(r.from_stop_id, r.to_stop_id): r.travel_s for r in stops_reachable_in_time(
        pings_frame(spark, FEED), START, 1800, scratch).collect()}
    assert got == {(1, 2): 300, (1, 3): 840, (1, 4): 1800, (2, 3): 1200, (2, 4): 1800, (3, 5): 900}
    assert stops_reachable_in_time(pings_frame(spark, FEED).limit(0), START, 1800, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_plain_search(spark, data_dir, scratch, folder):
    pings = read_pings(spark, table_path(f"{data_dir}/{folder}", "bus_pings"))
    start = dt.datetime.fromisoformat("2013-01-08 07:30:00")
    end = start + dt.timedelta(seconds=3000)
    rides = [(r.from_stop_id, r.to_stop_id, r.start_ts, r.end_ts) for r in passages(pings).collect()
             if r.start_ts >= start and r.end_ts <= end and None not in (r.from_stop_id, r.to_stop_id)]
    got = {tuple(r)[:2]: r.arrival_ts for r in stops_reachable_in_time(pings, str(start), 3000, scratch).collect()}
    assert got == plain_search(rides, start, end)
