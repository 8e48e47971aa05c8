import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingworks.llm.top_products import search, top_products


def brute(rows, k):
    sound = [(i, n, q, v) for i, (n, q, v) in enumerate(rows)
             if v and all(x is not None and abs(x) < float("inf") for x in v)]
    out = []
    for i, name, asks, v in sound:
        if asks:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), float("inf") if other is None else other, j)
                            for j, other, _, w in sound if j != i and len(w) == len(v))
            out += [(name, rank, None if other == float("inf") else other, -int(score))
                    for rank, (score, other, _) in enumerate(scores[:k], 1)]
    return out


def by_place(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("k", [1, 7])
def test_same_as_brute_force(spark, k):
    rng = random.Random(k)
    kinds = [[rng.randrange(-60, 60) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(500):
        v = [float(x + rng.randrange(-2, 3)) * rng.choice([1, 1, 3]) for x in rng.choice(kinds)]
        rows.append((i, i % 9 == 0, v))
    rows += [(500 + i, i % 20 == 0, [5.0] * 6) for i in range(80)] + [(700, True, [0.0] * 6), (701, False, [0.0] * 6)]
    rows += [(800, True, None), (801, True, []), (802, True, [1.0, None]), (803, True, [float("nan")] * 6), (804, False, [float("inf")] * 6)]
    rows += [(900, True, [1.0, 2.0]), (901, True, [3.0, -1.0]), (902, True, [4.0]), (None, True, [5.0] * 6), (None, False, [500.0] * 6), (3, True, [9.0] * 6)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, asks boolean, embedding array<double>, key int").repartition(4)
    found = top_products(table, F.col("asks"), k)
    assert by_place(found.collect()) == by_place(brute(rows, k))


@pytest.mark.parametrize("coordinates_from", [-0.5, 0.5, 2.0])
def test_every_way_of_pruning_is_exact(coordinates_from):
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(5000, 8)) * 9 * rng.lognormal(size=(5000, 1)))
    ids, queries = rng.permutation(5000), np.floor(rng.normal(size=(40, 8)) * 9)
    best = search(queries, np.full(40, -1), vectors, ids, ids, 10, coordinates_from)
    scores = queries @ vectors.T
    for q in range(40):
        order = np.lexsort((ids, -scores[q]))[:10]
        assert best.id[q].tolist() == ids[order].tolist() and best.score[q].tolist() == scores[q][order].tolist()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_products(empty, F.lit(True)).count() == 0
