import random
import re

import pytest

from pingworks.llm.substring_dedup import drop_repeated_passages, repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, sentence


def brute(texts, length):
    """Kept and all words of each text, window by window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = {}
    for w in words:
        for i in range(len(w) - length + 1):
            count[tuple(w[i:i + length])] = count.get(tuple(w[i:i + length]), 0) + 1
    kept = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if count[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        kept.append([x for j, x in enumerate(w) if j not in gone])
    return words, kept


def shared_texts(rng, count, length):
    """Texts with passages cut from a few sources, runs of one word, and copies."""
    sources = [sentence(rng, 6 * length).split() for _ in range(4)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(1, 6)):
            source, start = rng.choice(sources), rng.randrange(5 * length)
            words += sentence(rng, rng.randrange(length)).split() + source[start:start + rng.randrange(2 * length)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words + ["la"] * rng.choice([0, 0, length + 3])))
    return texts + texts[:5]


@pytest.mark.parametrize("length", [1, 2, 5, 12, 35])
def test_same_words_as_brute_force(spark, length):
    texts = shared_texts(random.Random(length), 60, length) + ODD_TEXTS
    words, kept = brute(texts, length)
    rows = repeated_passages(documents(spark, texts).repartition(6), length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.text == " ".join(kept[r.id]), r.id
        assert (r.n_words, r.n_removed) == (len(words[r.id]), len(words[r.id]) - len(kept[r.id]))


def test_every_column_stays(spark):
    docs = documents(spark, ["a b c d", "x a b c y", None, " as  it is\n"])
    out = drop_repeated_passages(docs, 3)
    assert out.columns == docs.columns and out.schema["copies"].dataType == docs.schema["copies"].dataType
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["d", "x y", None, " as  it is\n"]
    assert repeated_passages(documents(spark, []), 3).count() == 0
