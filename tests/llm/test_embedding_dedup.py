import numpy as np
import pytest

from pingworks.llm import embedding_dedup
from tests.llm.rows import brute_components


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 16])
def test_same_links_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    points = (centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 12)) * rng.choice([0.05, 0.3, 0.6], (400, 1))).astype(np.float32)
    points[300:360] = points[7]
    points[360:380] *= 1e18
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    vectors = [*points.tolist(), *odd]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, copies int")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(400, dtype=bool)
    rows = {r.id: r for r in embedding_dedup.similar_vectors(table).collect()}
    assert len(rows) == len(vectors)
    expected = brute_components(range(400), lambda a, b: linked[a, b])
    for i in range(400):
        assert (rows[i].n_links, rows[i].component) == (linked[i].sum(), expected[i])
    assert all((rows[i].n_links, rows[i].component) == (0, i) for i in range(400, len(vectors)))


def test_finds_all_barely_similar_vectors(spark):
    """Pairs at a cosine just over 0.9, the hardest to find, among scattered vectors."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(2000, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    points = np.concatenate([base, 0.901 * base + np.sqrt(1 - 0.901**2) * aside])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    rows = embedding_dedup.similar_vectors(table).collect()
    expected = (points @ points.T >= 0.9).sum() - len(points)
    assert sum(r.n_links for r in rows) == expected


def test_dense_groups_that_vary_in_few_directions(spark):
    """Each group lies on its own circle, so neighbours stand straight behind cell borders."""
    rng = np.random.default_rng(3)
    planes = np.stack([np.linalg.qr(rng.normal(size=(64, 2)))[0] for _ in range(20)])
    angles = rng.uniform(0, 2 * np.pi, (20, 200))
    points = np.einsum("gda,gan->gnd", planes, np.stack([np.cos(angles), np.sin(angles)], 1)).reshape(-1, 64)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    expected = (points @ points.T >= 0.9).sum(1) - 1
    found = {r.id: r.n_links for r in embedding_dedup.similar_vectors(table).collect()}
    assert sum(found.values()) == expected.sum()
    assert [found[i] for i in range(len(points))] == expected.tolist()


def test_vectors_link_with_those_of_their_own_length(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[1.0, 0.0]] * 2 + [[0.99, 0.1], [0.0, 1.0], [2.0], [3.0], [-1.0], None]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = sorted(embedding_dedup.similar_vectors(table).collect())
    assert [r.n_links for r in rows] == [2, 2, 2, 2, 2, 2, 0, 1, 1, 0, 0]
    assert [r.component for r in rows] == [0, 0, 0, 3, 3, 3, 6, 7, 7, 9, 10]


def test_vectors_are_sent_to_few_tasks(spark, monkeypatch):
    """Scattered vectors probe every cell, yet each is sent to one task per group of cells instead of to all tasks."""
    rows, dealt = [], embedding_dedup.send
    monkeypatch.setattr(embedding_dedup, "send", lambda df, count: rows.append((df, count)) or dealt(df, count))
    points = np.random.default_rng(4).normal(size=(3000, 8))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "36")
        embedding_dedup.similar_vectors(table)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    (df, count), = rows
    assert count == 36
    assert df.selectExpr("sum(length(id)) / 8").first()[0] <= 8 * len(points)


def test_joining_up_keeps_earlier_links():
    label = np.arange(6)
    embedding_dedup._join_up(label, np.array([5]), np.array([2]))
    embedding_dedup._join_up(label, np.array([5]), np.array([1]))
    assert label.tolist() == [0, 1, 1, 3, 4, 1]


def test_empty_table(spark):
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
