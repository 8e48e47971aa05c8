import random

import numpy as np

from pingworks.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentence

RUDE = ["blorg", "snarf", "quib"]  # made-up insults


def test_label_model_finds_the_hidden_label():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    rates = np.where(truth[:, None], [0.5, 0.4, 0.6, 0.3], [0.01, 0.02, 0.01, 0.0])
    votes = rng.random((4000, 4)) < rates
    votes = np.column_stack([votes, votes[:, 0]])  # a copy of a voter adds nothing
    guess = np.where(rng.random(4000) < 0.2, ~truth, truth).astype(float)
    assert ((toxicity.posterior_labels(votes, guess) > 0.5) == truth).mean() > 0.95


def test_learns_from_labels_and_scores_whole_texts(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        words = sentence(rng, rng.randrange(5, 80)).split()
        toxic.append(i % 6 == 0)
        for _ in range(3 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "ing", "erly"]))
        texts.append(" ".join(words))
    long = sentence(rng, 30_000) + " blorg snarf"
    docs = documents(spark, [*texts, *ODD_TEXTS, long])
    labels = spark.createDataFrame([(i, int(t), "x") for i, t in enumerate(toxic) if i % 5], "doc_id long, toxic int, text string")
    scores = {r.id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    held = range(0, 600, 5)
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in held]) > 0.97
    assert scores[docs.count() - 1] > 0.5 and all(scores[600 + i] < 0.5 for i in range(len(ODD_TEXTS)))


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a b", None])
    labels = spark.createDataFrame([(0, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert all(r.score < 0.01 for r in toxicity.score(docs, toxicity.fit(docs, known)).collect())
