"""Sliced sequence operators, band join and graph operator against brute-force versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingworks.operators import sequences
from pingworks.operators.graph import connected_components
from pingworks.operators.joins import attach_group_count, later_pairs
from pingworks.operators.sequences import collapse_runs, fill_forward, number_rows, with_previous
from pingworks.operators.tracks import best_paths, group_tracks, with_context

T0 = dt.datetime(2013, 1, 7, 6, 0, 0)


def _rows(n=600, seed=7, hot_share=0.4):
    """Made-up pings: one hot vehicle holding a large share, NULL lines, repeated times and copies."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = 1 if rnd.random() < hot_share else rnd.randint(2, 6)
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 4 * 3600))
        line = rnd.choice([None, 10, 11])
        stop = rnd.choice([-1, 100, 101, 102])
        delay = rnd.choice([None, -30, 0, 45, 90])
        out.append((v, ts, line, stop, delay))
        if rnd.random() < 0.05:
            out.append((v, ts, line, stop, delay))
    return out


@pytest.fixture(scope="module")
def feed(spark):
    df = spark.createDataFrame(_rows(), "vehicle_id long, ts timestamp_ntz, line_id long, stop_id long, delay_s int")
    return df.repartition(5)


def _sort_key(r):
    return (r[1], r[2] is None, r[2] or 0, r[3] is None, r[3] or 0, r[4] is None, r[4] or 0)


def _brute_previous(rows, keyf):
    groups = {}
    for r in rows:
        groups.setdefault(keyf(r), []).append(r)
    prev = {}
    for g in groups.values():
        g.sort(key=_sort_key)
        for i, r in enumerate(g):
            prev.setdefault(r, []).append(None if i == 0 else g[i - 1][1:4])
    return prev


ORDER = ["ts", "line_id", "stop_id", "delay_s"]


@pytest.mark.parametrize("slice_seconds", [None, 60, 900, 3600])
def test_with_previous_matches_brute_force(feed, slice_seconds):
    got = with_previous(feed, ["vehicle_id", "line_id"], ORDER, ["ts", "line_id", "stop_id"],
                        slice_seconds=slice_seconds).collect()
    want = _brute_previous(_rows(), lambda r: (r[0], r[2]))
    got_map = {}
    for r in got:
        key = (r.vehicle_id, r.ts, r.line_id, r.stop_id, r.delay_s)
        got_map.setdefault(key, []).append(None if r.prev is None else tuple(r.prev))
    assert {k: sorted(v, key=repr) for k, v in got_map.items()} == {k: sorted(v, key=repr) for k, v in want.items()}


@pytest.mark.parametrize("slice_seconds", [None, 120, 3600])
def test_number_rows_gapless(feed, slice_seconds):
    out = number_rows(feed, ["vehicle_id"], ORDER, slice_seconds=slice_seconds)
    per = {}
    for r in out.collect():
        per.setdefault(r.vehicle_id, []).append((r.seq, _sort_key((r.vehicle_id, r.ts, r.line_id, r.stop_id, r.delay_s))))
    for rows in per.values():
        rows.sort()
        assert [s for s, _ in rows] == list(range(1, len(rows) + 1))
        keys = [k for _, k in rows]
        assert keys == sorted(keys)


def test_fill_forward_matches_brute_force(feed):
    marked = feed.withColumn("v", F.when(F.col("delay_s") == 90, F.col("stop_id")))
    got = fill_forward(marked, ["vehicle_id"], ORDER, "v", "filled", slice_seconds=300).collect()
    plain = fill_forward(marked, ["vehicle_id"], ORDER, "v", "filled", slice_seconds=None).collect()

    def norm(rows):
        return sorted(((r.vehicle_id, r.ts, r.line_id, r.stop_id, r.delay_s, r.filled) for r in rows), key=repr)

    assert norm(got) == norm(plain)


def test_collapse_runs_a_a_b_a(spark):
    rows = [(1, T0 + dt.timedelta(seconds=s), st) for s, st in [(0, "A"), (10, "A"), (20, "B"), (30, "A"), (4000, "A")]]
    df = spark.createDataFrame(rows, "vehicle_id long, ts timestamp_ntz, stop string")
    out = collapse_runs(df, ["vehicle_id"], ["ts", "stop"], ["stop"], slice_seconds=15).orderBy("ts").collect()
    assert [r.stop for r in out] == ["A", "B", "A"]


def test_later_pairs_matches_brute_force(feed):
    rows = _rows()
    got = later_pairs(feed, "vehicle_id", 120, cols=["stop_id"]).collect()
    want = [(a[0], a[1], b[1]) for a in rows for b in rows
            if a[0] == b[0] and a[1] < b[1] <= a[1] + dt.timedelta(seconds=120)]
    assert sorted((r.vehicle_id, r.ts_a, r.ts_b) for r in got) == sorted(want)


def _brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comp.values() for n in c}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(250)]
    chain = [(1000 + i, 1001 + i) for i in range(200)]
    nodes = sorted({n for e in edges + chain for n in e} | {5000, 5001})
    df = spark.createDataFrame(edges + chain, "src long, dst long")
    extra = spark.createDataFrame([(5000,), (5001,)], "node long")
    got = {r.node: r.component for r in connected_components(df, nodes=extra).collect()}
    assert got == _brute_components(edges + chain, nodes)


def test_keep_listed_treats_lookup_as_a_set(spark):
    from pingworks.operators.joins import keep_listed, values_table

    df = spark.createDataFrame([("07",), ("08",), ("09",), ("08",)], "hour string")
    lookup = values_table(spark, ["08", "08", "07", "7"], "hour")
    assert sorted(r.hour for r in keep_listed(df, lookup, "hour").collect()) == ["07", "08", "08"]
    assert keep_listed(df, values_table(spark, [], "hour"), "hour").count() == 0


def test_group_count_keeps_rows_with_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a")], "id int, k string")
    assert sorted(tuple(r) for r in attach_group_count(df, ["k"]).collect()) == [(1, None, 2), (2, None, 2), (3, "a", 1)]


def test_large_files_are_sorted_in_more_tasks(spark, feed, scratch, monkeypatch):
    """Rows per task stay bounded though the session's number of shuffle partitions is fixed."""
    feed.write.parquet(f"{scratch}/{{a}} b")
    stored = spark.read.parquet(f"{scratch}/\\{{a\\}} b")
    monkeypatch.setattr(sequences, "TASK_BYTES", 200)
    numbered = number_rows(stored, ["vehicle_id"], ORDER)
    used = numbered.select(F.spark_partition_id()).distinct().count()
    assert used > int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = number_rows(stored, ["vehicle_id"], ORDER, slice_seconds=None)
    assert sorted(numbered.collect(), key=str) == sorted(whole.select(numbered.columns).collect(), key=str)


def test_tracks_handled_together_each_get_their_best_path():
    """Against every possible path, on random tracks with differing numbers of rows and candidates."""
    rng = np.random.default_rng(5)
    lengths = [1, 4, 2, 5, 3]
    counts = rng.integers(1, 4, sum(lengths))
    starts = np.cumsum(counts) - counts
    first = np.isin(np.arange(len(counts)), np.cumsum(lengths) - lengths)
    scores, place = rng.random(counts.sum()), rng.random(counts.sum())
    chosen = best_paths(starts, first, scores, lambda rows, before, now: -np.abs(place[now] - place[before]))

    def worth(path):
        return scores[list(path)].sum() - np.abs(np.diff(place[list(path)])).sum()

    for a, n in zip(np.flatnonzero(first), lengths):
        paths = itertools.product(*(range(starts[i], starts[i] + counts[i]) for i in range(a, a + n)))
        assert tuple(chosen[a:a + n]) == max(paths, key=worth)


def test_many_vehicles_share_a_group_of_bounded_size(spark):
    """300 made-up vehicles with 4 reports each in one time slice: a few groups, not one for each vehicle."""
    rows = spark.range(1200).selectExpr("id % 300 AS vehicle_id", "timestamp_ntz'2013-01-07 09:30:00' AS ts")
    sizes = [r["count"] for r in group_tracks(with_context(rows), rows, group_rows=240).groupBy("_group", "_slice").count().collect()]
    assert sum(sizes) == 1200 and len(sizes) == 5 and max(sizes) < 480
