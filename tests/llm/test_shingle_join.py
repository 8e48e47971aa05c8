import random
import re

import pytest

from pingworks.llm.shingle_join import Similarity, drop_similar, similar_groups
from tests.llm.rows import ODD_TEXTS, brute_components, documents, sentence


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.choice([0, 1, 2])] = sentence(rng, rng.choice([0, 1, 1, 3])).split()
    return " ".join(words)


@pytest.mark.parametrize("words, like", [(5, Similarity()), (2, Similarity(1, 2)), (1, Similarity(9, 10))])
def test_same_groups_as_brute_force(spark, words, like):
    rng = random.Random(words)
    bases = [sentence(rng, rng.choice([3, 6, 8, 30, 90])) for _ in range(12)]
    texts = ODD_TEXTS + [edited(rng, rng.choice(bases), rng.randrange(6)) for _ in range(200)]
    texts += [edited(rng, bases[0] + sentence(rng, 100), rng.randrange(9)) for _ in range(10)] + texts[20:60]
    texts += [t.upper() for t in texts[60:64]] + ["one common line " * 3 + sentence(rng, rng.randrange(4)) for _ in range(40)]
    sets = [shingles(t, words) for t in texts]

    def linked(a, b):
        return bool(sets[a] and sets[b]) and like.parts * len(sets[a] & sets[b]) >= like.least * len(sets[a] | sets[b])

    expected = brute_components(range(len(texts)), linked)
    rows = similar_groups(documents(spark, texts).repartition(5), words, like).collect()
    assert {r.id: r.size for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.id: r.component for r in rows} == expected
    assert len(rows) == len(texts)


def test_one_text_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [text, text + " more", "other", None, "", text])
    kept = drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert similar_groups(documents(spark, [])).count() == 0
