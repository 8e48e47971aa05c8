"""Laws between analyses and accuracy bounds of the approximate ones, on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from pingworks import jobs
from pingworks.plans import arrivals


def _set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_arrival_definitions_nest(spark, sf001):
    cols = ["line_id", "stop_id", "arrival_time"]
    first = _set(jobs.stop_first_visits(spark, sf001), cols)
    by_line = _set(jobs.stop_arrivals_by_line(spark, sf001), cols)
    overall = _set(jobs.stop_arrivals(spark, sf001), cols)
    assert first and first <= by_line and first <= overall and by_line <= overall


def test_fleet_versions_agree_with_one_vehicle_reports(spark, sf001):
    fleet = jobs.stop_arrivals_fleet(spark, sf001).where(
        (F.col("vehicle_id") == 33145) & (F.col("day") == "2013-01-02"))
    one = jobs.stop_arrivals(spark, sf001)
    assert fleet.count() == one.count()
    first = jobs.stop_first_visits_fleet(spark, sf001).where(
        (F.col("vehicle_id") == 33145) & (F.col("day") == "2013-01-02"))
    assert first.count() == jobs.stop_first_visits(spark, sf001).count()


def test_histogram_counts_sum_to_vehicles(spark, sf001):
    hist = jobs.distance_histogram_by_day(spark, sf001).groupBy("day").agg(F.sum("num_vehicles").alias("n"))
    km = jobs.vehicle_daily_distance(spark, sf001).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    assert _set(hist, ["day", "n"]) == _set(km, ["day", "n"])


def test_expand_undoes_sequences(spark, sf001):
    expanded = jobs.expand_stop_sequences(spark, sf001)
    arr = arrivals.arrivals(jobs._pings(spark, sf001))
    cols = ["vehicle_id", "day", "arrival_ts", "line_id", "stop_id"]
    assert sorted(expanded.select(*cols).collect()) == sorted(arr.select(*cols).collect())
    regrouped = expanded.groupBy("vehicle_id", "day").agg(F.max("position").alias("n"), F.count("*").alias("c"))
    assert regrouped.where("n != c").count() == 0


def test_dedupe_copies_sum_to_input(spark, sf001):
    d = jobs.dedupe_pings(spark, sf001)
    assert d.agg(F.sum("copies")).first()[0] == jobs._pings(spark, sf001).count()


def test_every_line_valid_or_quarantined(spark, sf001):
    ing = jobs.ingest_ping_lines(spark, sf001)
    bad = jobs.quarantine_rejected_lines(spark, sf001)
    report = jobs.ingest_file_report(spark, sf001)
    n_valid = ing.where("is_valid").count()
    assert n_valid + bad.count() == ing.count()
    assert report.agg(F.sum("rejected_lines")).first()[0] == bad.count()
    assert ing.where("is_valid").join(bad, ["file_name", "line_no"]).count() == 0


def test_delay_percentiles_rank_error(spark, sf001):
    got = {r.line_id: r for r in jobs.delay_percentiles_by_line(spark, sf001).collect()}
    pings = jobs._pings(spark, sf001).where(F.col("delay_s").isNotNull())
    per_line = {}
    for r in pings.select("line_id", "delay_s").collect():
        per_line.setdefault(r.line_id, []).append(r.delay_s)
    for line, values in per_line.items():
        n = len(values)
        assert got[line].n == n
        for q, v in ((0.5, got[line].p50_s), (0.9, got[line].p90_s), (0.99, got[line].p99_s)):
            le = sum(x <= v for x in values) / n
            lt = sum(x < v for x in values) / n
            assert lt - 0.01 <= q <= le + 0.01, (line, q, v)


def test_travel_time_percentiles_rank_error(spark, sf001):
    got = {(r.line_id, r.from_stop_id, r.to_stop_id): r for r in jobs.travel_time_percentiles(spark, sf001).collect()}
    trans = arrivals.transitions(jobs._pings(spark, sf001)).collect()
    per = {}
    for r in trans:
        per.setdefault((r.line_id, r.from_stop_id, r.to_stop_id), []).append(r.travel_s)
    for key, values in per.items():
        values.sort()
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, got[key].p50_s), (0.9, got[key].p90_s)):
            exact = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= tol + 1, (key, q, v)


def test_approx_distinct_error(spark, sf001):
    got = {(r.stop_id, r.day): r.approx_vehicles for r in jobs.approx_distinct_vehicles_per_stop_day(spark, sf001).collect()}
    exact = {(r.stop_id, r.day): r.num_vehicles for r in jobs.stop_vehicle_sets(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - c) for k, c in exact.items()]
    assert all(e <= max(2, 0.15 * exact[k]) for e, k in zip(errs, exact))
    assert sum(e <= max(1, 0.05 * exact[k]) for e, k in zip(errs, exact)) >= 0.95 * len(errs)


@pytest.mark.parametrize("name", ["stop_arrivals_fleet", "vehicle_daily_distance", "stop_dwell_times"])
def test_results_ignore_input_order(spark, sf001, name):
    from pingworks.plans import arrivals as A, distance as D
    fn = {"stop_arrivals_fleet": A.stop_arrivals_fleet, "vehicle_daily_distance": D.vehicle_daily_distance,
          "stop_dwell_times": A.stop_dwell_times}[name]
    pings = jobs._pings(spark, sf001)
    shuffled = pings.repartition(13, F.rand(11))
    a = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in fn(pings).collect())
    b = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in fn(shuffled).collect())
    assert a == b
