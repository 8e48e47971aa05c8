"""Lasting changes in travel times and distinct vehicles over periods, against plain Python."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from pingworks import jobs
from pingworks.plans.changes import find_changes, travel_time_changes
from pingworks.plans.journeys import passages
from pingworks.plans.stops import daily_vehicle_summaries, distinct_vehicles_by_period
from pingworks.sources.readers import read_pings, table_path
from tests.fixtures import pings_frame


def changes_of(by_day, least=10):
    """All changes of ``{day: [durations]}``, from the definition."""
    days, best = sorted(by_day), None
    for day in days[1:]:
        sides = [[x for d in days if (d < day) == first for x in by_day[d]] for first in (True, False)]
        n1, n2 = map(len, sides)
        if min(n1, n2) >= least:
            m1, m2 = (sum(side) / len(side) for side in sides)
            gain = n1 * n2 / (n1 + n2) * (m2 - m1) ** 2
            noise = (sum((x - m1) ** 2 for x in sides[0]) + sum((x - m2) ** 2 for x in sides[1])) / (n1 + n2)
            if best is None or gain > best[0] * (1 + 1e-12):
                best = (gain, noise, day, m1, m2)
    if best is None or best[0] <= 16 * best[1]:
        return []
    day = best[2]
    return [(day, best[3], best[4]), *changes_of({d: v for d, v in by_day.items() if d < day}, least),
            *changes_of({d: v for d, v in by_day.items() if d >= day}, least)]


def _sums(by_day):
    return [(len(v), sum(v), sum(x * x for x in v)) for _, v in sorted(by_day.items())]


def test_planted_changes_are_found_and_steady_times_stay_quiet():
    rng = random.Random(4)
    # Made-up travel times: slower from day 10 to day 19, and none of that on the steady section.
    works = {d: [rng.randrange(80, 100) + (60 if 10 <= d < 20 else 0) for _ in range(6)] for d in range(30)}
    steady = {d: [rng.randrange(80, 100) for _ in range(6)] for d in range(30)}
    assert [at for at, _, _ in find_changes(_sums(works))] == [10, 20]
    assert find_changes(_sums(steady)) == [] and find_changes([]) == []
    assert find_changes([(10, 500, 25000), (10, 500, 25000)]) == []  # no gain, no noise
    assert find_changes([(10, 500, 25000), (10, 600, 36000)]) == [(1, 50.0, 60.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_as_defined(spark, data_dir, folder):
    pings = read_pings(spark, table_path(os.path.join(data_dir, folder), "bus_pings"))
    sections = defaultdict(lambda: defaultdict(list))
    for r in passages(pings).collect():
        sections[r.from_stop_id, r.to_stop_id][r.start_ts.date()].append(r.travel_s)
    for least in (10, 2):  # few sections have ten passages on both sides in a small feed
        expected = {(*k, day): (a, b) for k, v in sections.items() for day, a, b in changes_of(v, least)}
        got = {tuple(r)[:3]: tuple(r)[3:] for r in travel_time_changes(pings, least).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_vehicles_within_the_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    seen = defaultdict(set)
    periods = [tuple(map(dt.date.fromisoformat, p)) for p in jobs.PERIODS]
    for r in read_pings(spark, table_path(root, "bus_pings")).where("at_stop = 1").collect():
        for first, last in periods:
            if r.ts and r.stop_id is not None and first <= r.ts.date() <= last:
                seen[r.stop_id, first, last].add(r.vehicle_id)
    got = {tuple(r)[:3]: r.approx_vehicles for r in jobs.distinct_vehicles_by_period(spark, root).collect()}
    assert got.keys() == seen.keys()
    off = [abs(got[k] - len(v)) for k, v in seen.items()]
    assert all(o <= max(2, 0.15 * len(v)) for o, v in zip(off, seen.values(), strict=True))
    assert sum(o <= max(1, 0.05 * len(v)) for o, v in zip(off, seen.values(), strict=True)) >= 0.95 * len(off)


def test_many_vehicles_over_overlapping_days(spark):
    # Made-up feed: 6,000 vehicles at one stop, each on three of four days.
    rows = [f"2013-01-{7 + d:02d} 08:00:00,1,,0,-6.2,53.3,0,{v},5,1" for v in range(6000) for d in range(4) if v % 4 != d]
    daily = daily_vehicle_summaries(pings_frame(spark, "\n".join(rows), 4))
    found = distinct_vehicles_by_period(daily, [("2013-01-07", "2013-01-10"), ("2013-01-07", "2013-01-07"),
                                                ("2013-01-07", "2013-01-07")]).collect()
    assert len(found) == 2
    assert {r.last_day.day: r.approx_vehicles for r in found} == {10: pytest.approx(6000, rel=0.05), 7: pytest.approx(4500, rel=0.05)}
