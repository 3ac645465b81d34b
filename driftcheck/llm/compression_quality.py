"""Quality scores from compression with dictionaries of good and of bad text.

A zstandard dictionary is built from texts labelled good and another from
texts labelled bad.  A text is cut into short chunks, each compressed once
with either dictionary: the better a dictionary fits, the smaller the result.
The difference of the two sizes, divided by their sum, and how far the text
compresses at all are calibrated to a probability by logistic regression on
labelled texts that the dictionaries have not seen.

Null and empty texts have no size difference; they get the score that the
calibration gives to zero difference and are otherwise treated like any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, sample_texts, ship_by_value, texts_and

ship_by_value(__name__)

# Texts are compressed in chunks, so that the dictionary and not the text's
# own beginning explains most of each chunk.
CHUNK_BYTES = 768
DICTIONARY_BYTES = 65536
LEVEL = 3
# Bytes added to the sizes: a difference of a few bytes on a very short text is no evidence.
DAMPING = 16
# Labelled texts of each class that a model is fitted on: half for the
# dictionary, half for the calibration.
FIT_ROWS = 2000


@dataclass(frozen=True)
class QualityModel:
    """Two trained dictionaries and the calibration's weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)


def evidence(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the compressed share, the log length, and 1."""
    by_good, by_bad = compressor(good), compressor(bad)
    out = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        parts = chunks(text)
        if parts:
            a = sum(len(by_good.compress(p)) for p in parts)
            b = sum(len(by_bad.compress(p)) for p in parts)
            n = sum(map(len, parts))
            out[i, :3] = (b - a) / (a + b + DAMPING), min(a, b) / (n + DAMPING), np.log1p(n) / 10
    out[:, 3] = 1
    return out


def terms(x: np.ndarray) -> np.ndarray:
    """The evidence with its squares, so that very repetitive and very dense texts can both be unlikely."""
    return np.column_stack([10 * x, 10 * x[:, :2] ** 2, 10 * x[:, 0] * x[:, 2]])


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(terms(x) @ weights, -30, 30)))


def calibrate(x: np.ndarray, good: np.ndarray, prior: float, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's steps; rows weigh so that ``prior`` of the weight is on good ones."""
    z, w = terms(x), np.zeros(terms(x).shape[1])
    rows = np.where(good, prior / max(1, good.sum()), (1 - prior) / max(1, (~good).sum())) * len(good)
    for _ in range(50):
        p = probability(x, w)
        gradient = z.T @ (rows * (p - good)) + ridge * w
        step = np.linalg.solve((z * (rows * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), gradient)
        w = w - step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(labelled: DataFrame, text: str = "text", label: str = "label", rows: int = FIT_ROWS) -> QualityModel:
    """A model from at most ``rows`` labelled texts of each class, picked by the hash of the text.

    Rows without text or label are left out.  A class without any text gives
    a model that scores every text by the other class's share.
    """
    usable = texts_and(labelled, text, F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (F.length("text") > 0)
    )
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    samples = {value: sample_texts(usable.where(F.col("label") == value), rows) for value in (0, 1)}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return fit_local(samples[1], samples[0], prior)


def fit_local(good: list[str], bad: list[str], prior: float) -> QualityModel:
    """The model of two bounded lists of texts; ``prior`` is the share of good texts to expect."""
    dictionaries = [dictionary_of(texts[::2]) for texts in (good, bad)]
    rest = [*good[1::2], *bad[1::2]]
    if not good[1::2] or not bad[1::2]:
        return QualityModel(*dictionaries, tuple([0.0, 0.0, 0.0, float(np.log(prior / (1 - prior))) / 10, 0.0, 0.0, 0.0]))
    x = evidence(rest, *dictionaries)
    return QualityModel(*dictionaries, tuple(calibrate(x, np.arange(len(rest)) < len(good[1::2]), prior).tolist()))


def dictionary_of(texts: list[str]) -> bytes:
    """A trained dictionary, or raw content where there is too little text to train one."""
    samples = [c for t in texts for c in chunks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b" ")


def score(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (the kept columns, all by default) and ``score``, the probability that a text is good."""
    weights = np.array(model.weights)

    def work(texts: list) -> dict:
        return {"score": probability(evidence(texts, model.good, model.bad), weights)}

    return over_texts(df, text, keep or df.columns, work, [("score", T.DoubleType())])
