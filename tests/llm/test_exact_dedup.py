import hashlib
import random

import pytest

from pingworks.llm.exact_dedup import drop_exact_copies, exact_groups, tree_shape
from tests.llm.rows import ODD_TEXTS, documents, sentence


def _check(rows, texts, pick):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[texts[r.id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (pick(own), len(own), r.id == pick(own))
        assert r.digest == hashlib.sha256((texts[r.id] or "").encode()).hexdigest()


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_of_odd_and_repeated_texts(spark, keep, pick):
    rng = random.Random(1)
    distinct = ODD_TEXTS + [sentence(rng, 5) for _ in range(40)]
    texts = distinct + [rng.choice(distinct) for _ in range(100)] + ["one third of all"] * 70
    _check(exact_groups(documents(spark, texts).repartition(7), keep=keep).collect(), texts, pick)


def test_groups_spanning_arrow_batches(spark):
    texts = [f"text {i % 11}" for i in range(200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        _check(exact_groups(documents(spark, texts)).collect(), texts, min)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_every_digest_reaches_one_partition():
    for partitions in (1, 2, 8, 9, 50, 64, 211, 5000):
        members, rounds = tree_shape(partitions)
        assert members**rounds >= partitions and members <= 8


def test_dropping_copies_keeps_columns_and_empty_tables(spark):
    docs = documents(spark, ["a", "b", "a", None, ""])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert exact_groups(documents(spark, [])).count() == 0
