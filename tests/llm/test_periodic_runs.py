import random
import re

import numpy as np
import pytest

from pingworks.llm.periodic_runs import lyndon_groups, periodic_runs
from tests.llm.rows import ODD_TEXTS, documents, sentence


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_runs(own, shortest, exponent):
    found = []
    for period in range(1, len(own) // exponent + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            length, inner = end + period - start, own[start:start + period]
            if length >= max(shortest, exponent * period) and not any(
                    inner == inner[:q] * (period // q) for q in range(1, period) if period % q == 0):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def brute_text(own, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(own) if i not in gone)


def made_up_texts(rng):
    texts = [*ODD_TEXTS, "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "a " * 700, "a b c d e f g " * 90 + "a b"]
    for letters in (1, 2, 3):
        texts += [" ".join(rng.choice("abc"[:letters]) for _ in range(rng.randrange(60))) for _ in range(120)]
    for _ in range(80):
        line = sentence(rng, rng.randrange(1, 9))
        inner = f"{sentence(rng, 2)} {' '.join([line] * rng.randrange(2, 9))} {sentence(rng, 1)} "
        texts.append(inner * rng.choice([1, 1, 4, 5]) + sentence(rng, 3))
    return texts


@pytest.mark.parametrize("shortest, exponent", [(6, 4), (3, 3), (20, 5)])
def test_same_runs_as_brute_force(spark, shortest, exponent):
    texts = made_up_texts(random.Random(shortest))
    rows = periodic_runs(documents(spark, texts).repartition(3), shortest, exponent).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = words(texts[r.id])
        expected = brute_runs(own, shortest, exponent)
        assert [tuple(run) for run in r.runs] == expected, texts[r.id]
        assert r.text == brute_text(own, expected)


def test_groups_are_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(200):
        ranks = [0] + [rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))] + [0]
        present = sorted({*ranks})
        ranks = [present.index(r) for r in ranks]
        group, length = lyndon_groups(np.array(ranks))
        longest = {}
        for i in range(1, len(ranks) - 1):
            end = next(j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:])
            assert length[i] == end - i
            longest.setdefault(group[i], set()).add(tuple(ranks[i:end]))
        assert all(len(own) == 1 for own in longest.values()) and len({min(own) for own in longest.values()}) == len(longest)


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "x " * 9), (1, "x " * 9), (1, "y")], "doc_id long, text string")
    found = sorted((r.id or 0, len(r.runs), r.text) for r in periodic_runs(rows).collect())
    assert found == [(0, 1, "x"), (1, 0, "y"), (1, 1, "x")]
    assert periodic_runs(documents(spark, [])).count() == 0
