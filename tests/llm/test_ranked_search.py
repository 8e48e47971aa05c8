import math
import random
import re
from collections import Counter

import pytest

from pingworks.llm import ranked_search
from tests.llm.rows import ODD_TEXTS, documents, sentence


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute(texts, queries, k, saturation=8, by_length=75):
    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    out = []
    for q, text in enumerate(queries):
        scores = []
        for doc, own in enumerate(counts):
            if own:
                m = 100 - by_length + by_length * own.total() * n // total
                scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                                    * (10**9 * own[t] // (1000 * own[t] + saturation * m)) for t in terms(text) if own[t]), doc))
        out += [(q, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return out


@pytest.mark.parametrize("k, at_once", [(10, 4096), (1, 3)])
def test_same_as_brute_force(spark, monkeypatch, k, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(k)
    common = sentence(rng, 30).split()
    texts = ODD_TEXTS + [" ".join(rng.choices(common, k=rng.randrange(1, 60))) + " " + sentence(rng, rng.randrange(9)) for _ in range(300)]
    texts += [texts[40]] * 50 + [texts[41].upper() + "!"] * 20
    queries = [None, "", "?!", "東京 b", texts[40], "unknownword", *(" ".join(rng.choices(common, k=9)) for _ in range(7))]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    found = ranked_search.ranked_search(documents(spark, texts).repartition(3), asked, k)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute(texts, queries, k))


def test_missing_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "red bus"), (7, "red bus"), (7, "red bus"), (8, "blue tram"), (9, "green van")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "bus"), (1, "tram"), (1, "tram")], "item_id long, text string")
    found = ranked_search.ranked_search(docs, asked).collect()
    assert sorted((r.query_id or 0, r.rank, r.id or 0) for r in found) == [(0, 1, 7), (0, 2, 7), (0, 3, 0), (1, 1, 8), (1, 1, 8)]
    assert ranked_search.ranked_search(documents(spark, []), asked).count() == 0
    assert ranked_search.ranked_search(docs, asked.limit(0)).count() == 0
