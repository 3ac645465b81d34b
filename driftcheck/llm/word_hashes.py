"""64-bit hashes of words and of runs of words, for whole lists of texts at once in numpy."""

from __future__ import annotations

import numpy as np

from driftcheck.llm.rows import ship_by_value

ship_by_value(__name__)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def hash_words(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more entry than texts).

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z.
    """
    encoded = [(t or "").encode() for t in texts]
    joined = b" ".join([b"", *encoded, b""])
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, dtype=np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    total = np.cumsum(BYTE_VALUES[data] * up[:-1])
    hashes = mix((total[ends - 1] - total[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, text_starts)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that begin at each word; the last ones, with fewer words, are left out."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    return mix((total[length:] - total[:-length]) * down[: len(words) - length + 1])
