"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody has confirmed that an unlabelled text is clean, so it cannot serve as a
negative example.  The classifier minimises the non-negative
positive-unlabelled risk: the risk of calling unlabelled texts toxic, less the
share of it that the toxic ones among them (the class prior) explain, never
below zero, plus the prior's share of the risk of missing a confirmed one.
It is linear over the words that occur in a text, in numpy.

Null and empty texts have no words and get the classifier's base score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, sample_texts, ship_by_value, texts_and

ship_by_value(__name__)

WORD = re.compile(r"[^\W\d_]+")
# Texts that a model is fitted on, at most.
POSITIVE_ROWS, UNLABELLED_ROWS = 3000, 9000
# A feature gets a weight if it is in so many confirmed toxic texts, and is so
# many times and standard errors more frequent there than in unlabelled ones.
LEAST_POSITIVES, LEAST_LIFT, LEAST_ERRORS = 5, 2.0, 4.0
BEGINNING = 4
STEPS, RATE, RIDGE = 300, 0.05, 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word that matters, and the base."""

    weights: dict[str, float]
    base: float


def features(text: str | None) -> set[str]:
    """The lower-case words of a text, and how they begin: insults are inflected and compounded."""
    found = set(WORD.findall(text.lower())) if text else set()
    return found | {w[:BEGINNING] + "-" for w in found}


class Rows:
    """Sets of word numbers as one flat array: the classifier's sparse input."""

    def __init__(self, texts: list[str], number: dict[str, int]):
        found = [[number[w] for w in features(t) if w in number] for t in texts]
        self.flat = np.array([i for row in found for i in row], dtype=np.int64)
        self.row = np.repeat(np.arange(len(found)), [len(r) for r in found])
        self.n, self.width = len(found), len(number)

    def scores(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.flat], self.n) + w[-1]

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.flat, by_row[self.row], self.width), by_row.sum())


def telling(known: list[str], other: list[str]) -> list[str]:
    """The features that confirmed toxic texts have clearly more often than unlabelled ones, sorted.

    Features are counted text by text and never held for all texts at once.
    """
    counts = Counter(w for t in known for w in features(t))
    seen = {w: n for w, n in counts.items() if n >= LEAST_POSITIVES}
    around = Counter(w for t in other for w in features(t) if w in seen)
    out = []
    for w, n in seen.items():
        share, usual = n / len(known), (around[w] + 1) / (len(other) + 1)
        error = (usual * (1 - min(usual, 0.999)) / len(known)) ** 0.5
        if share >= LEAST_LIFT * usual and share - usual >= LEAST_ERRORS * error:
            out.append(w)
    return sorted(out)


def fit_local(positive: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
    """Minimise the non-negative risk by Adam steps over two bounded lists of texts.

    ``prior`` is the share of toxic texts among the unlabelled ones.
    """
    number = {w: i for i, w in enumerate(telling(positive, unlabelled))}
    p, u = Rows(positive, number), Rows(unlabelled, number)
    w = np.zeros(len(number) + 1)
    w[-1] = np.log(prior / (1 - prior))
    if not p.n or not u.n:
        return ToxicityModel({}, float(w[-1]))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        sp, su = p.scores(w), u.scores(w)
        clean_risk = np.logaddexp(0, su).mean() - prior * np.logaddexp(0, sp).mean()
        clean = u.gradient(sigmoid(su) / u.n) - prior * p.gradient(sigmoid(sp) / p.n)
        if clean_risk < 0:
            gradient = -clean  # overfitted: step back from the part that went below zero
        else:
            gradient = clean - prior * p.gradient(sigmoid(-sp) / p.n)
        gradient[:-1] += RIDGE * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w = w - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({k: float(w[i]) for k, i in number.items()}, float(w[-1]))


def fit(
    labelled: DataFrame,
    unlabelled: DataFrame,
    text: str = "text",
    label: str = "label",
    positive_rows: int = POSITIVE_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> ToxicityModel:
    """A model from confirmed toxic texts (label 1) and unlabelled ones, a bounded number of either.

    The class prior is the share of label 1 among all labelled rows.  Rows
    are picked by the hash of their text; null texts and labels are left out.
    """
    known = texts_and(labelled, text, F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("text").isNotNull()
    )
    n, toxic = known.agg(F.count("label"), F.sum("label")).head()
    positive = sample_texts(known.where("label = 1"), positive_rows)
    others = sample_texts(texts_and(unlabelled, text).where(F.col("text").isNotNull()), unlabelled_rows)
    return fit_local(positive, others, ((toxic or 0) + 1) / (n + 2))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (the kept columns, all by default) and ``score``, the probability that a text is toxic."""

    def work(texts: list) -> dict:
        weight, total = model.weights, []
        for t in texts:
            total.append(sum(weight[w] for w in features(t) if w in weight) + model.base)
        return {"score": 1 / (1 + np.exp(-np.clip(np.array(total), -30, 30)))}

    return over_texts(df, text, keep or df.columns, work, [("score", T.DoubleType())])
