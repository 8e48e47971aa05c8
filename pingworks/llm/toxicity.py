"""A toxicity score learned from many weak voters.

Voters are words and word beginnings; each fires on texts that hold it.  They
come from a bounded sample of labelled texts.  A generative model then treats
the true label as hidden: expectation maximisation estimates how often each
voter fires on toxic and on clean texts, and voters that fire together more
than the label explains share their weight.  A linear classifier learns the
model's posterior labels and scores every text.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
SAMPLE, VOTERS = 20_000, 300


def _patterns(text: str) -> set[str]:
    """Whole words of a text, and beginnings of longer ones marked by a dash."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def _votes(text: str, voters: dict[str, int]) -> list[int]:
    return sorted(voters[p] for p in _patterns(text) & voters.keys())


@dataclass
class ToxicityModel:
    """Voters with the linear classifier's weights; the last weight but one is for their number."""

    voters: dict[str, int]
    weights: np.ndarray

    def score(self, text: str) -> float:
        fired = _votes(text, self.voters)
        value = self.weights[fired].sum() + self.weights[-2] * np.log1p(len(fired)) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def posterior_labels(votes: np.ndarray, guess: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of the hidden label for each row of ``votes``; ``guess`` gives the voters' first firing rates.

    A voter that doesn't fire abstains.  One more voter, for clean, fires where all others abstain.
    """
    fired = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    prior, share = 20.0, float(np.clip(guess.mean(), 1e-2, 1 - 1e-2))
    first = [(part @ fired + 0.1) / (part.sum() + 1) for part in (guess, 1 - guess)]
    rates, weight = [r.copy() for r in first], np.ones(fired.shape[1])
    for _ in range(rounds):
        one, zero = (np.clip(r, 1e-4, 1 - 1e-4) for r in rates)
        gain = fired @ (weight * np.log(one / zero))
        label = 1 / (1 + np.exp(-np.clip(gain + np.log(share / (1 - share)), -30, 30)))
        for i, part in enumerate((label, 1 - label)):
            rates[i] = (part @ fired + prior * first[i]) / (part.sum() + prior)
        share = float(np.clip(label.mean(), 1e-3, 1 - 1e-3))
        rest = fired - np.outer(label, rates[0]) - np.outer(1 - label, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        weight = 1 / np.where(together > 0.5, together, 0).sum(axis=1).clip(1)
    return label


def _linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(features.shape[1])
    keep = np.full(len(weights), ridge)
    keep[-1] = 1e-3
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - guess) - keep * weights
        bend = (features * (guess * (1 - guess) + 1e-6)[:, None]).T @ features + np.diag(keep)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample: int = SAMPLE, most_voters: int = VOTERS) -> ToxicityModel:
    """Learn from at most ``sample`` labelled rows, chosen by a hash of their ids.

    Rows without a label or text teach nothing.  Without toxic examples the
    model scores every text near 0.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"]).orderBy(
        F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    # The sample's size is fixed, so it fits every executor.
    known = texts.join(F.broadcast(chosen), "id").select("text", "label")

    def count(batches):
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                seen[label > 0].update(_patterns(text))
            clean, toxic = seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(clean.keys() | toxic.keys()), pa.string()),
                 *(pa.array([c[p] for p in clean.keys() | toxic.keys()], pa.int64()) for c in (toxic, clean))],
                ["pattern", "toxic", "clean"])

    sizes = {r.label > 0: r["count"] for r in known.groupBy((F.col("label") > 0).cast("int").alias("label")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = known.mapInArrow(count, "pattern string, toxic long, clean long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A voter fires on several toxic texts, and at least eight times as often on toxic as on clean ones.
    telling = counts.where((F.col("toxic") >= max(3, toxic // 400)) & (F.col("toxic") * clean >= 8 * (F.col("clean") + 0.5) * toxic))
    best = telling.orderBy(F.desc(F.col("toxic") - F.col("clean")), "pattern").limit(most_voters).collect()
    if not best:
        return ToxicityModel({}, np.array([0.0, -10.0]))
    voters = {r.pattern: i for i, r in enumerate(best)}

    def vote(batches):
        for batch in batches:
            fired = pa.array([_votes(t, voters) for t in batch.column(0).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([fired, batch.column(1)], ["fired", "label"])

    rows = known.mapInArrow(vote, "fired array<int>, label int").collect()
    votes = np.zeros((len(rows), len(voters)), bool)
    for i, row in enumerate(rows):
        votes[i, row.fired] = True
    truth = np.array([r.label > 0 for r in rows], float)
    label = posterior_labels(votes, truth)
    features = np.column_stack([votes, np.log1p(votes.sum(axis=1)), np.ones(len(rows))])
    weights = _linear(features, label)
    # Set the scale and the point of equal odds by the sample's labels.
    scale, shift = _linear(np.column_stack([features @ weights, np.ones(len(rows))]), truth)
    weights = weights * scale
    weights[-1] += shift
    return ToxicityModel(voters, weights)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` (0 to 1, higher is more toxic) for every row and whole text; NULL and empty texts are scored too."""
    def rate(batches):
        for batch in batches:
            scores = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(rate, "id long, score double")
