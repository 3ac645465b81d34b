"""Personal data by patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written out in full.  Documents repeat such data in shorter forms that no
pattern can accept on its own, such as a phone number without its plus sign.
So every number or address in a text, a mention, is a node of a conditional
random field.  Its label depends on its own form, on the mention before it (the
chain) and on distant mentions with the same or nearly the same characters
(the skips).  Loopy message passing settles the labels of a document together.
What the patterns found stays as it is.

Null and empty texts have no spans.  Offsets count code points; ends are
exclusive.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, sample_texts, ship_by_value, texts_and

ship_by_value(__name__)

KINDS = ["email", "ip", "card", "phone"]
# Each is searched in time that grows with the text's length: numbers begin
# where a run of digits does, and e-mail addresses are found from their @ signs.
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A number in up to eight marks of punctuation between digits, or anything around an at sign.
MENTION = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++|\+?[0-9(](?:[(). -]{0,8}[0-9])+")
NOT_DIGIT = re.compile(r"[^0-9]")
# Texts to learn from, steps, and rounds of messages.
FIT_ROWS, STEPS, RATE, RIDGE, ROUNDS = 3000, 300, 0.5, 1e-3, 8
# Same trailing digits that make two numbers similar, and digits of the
# shortest number that is linked to one found by a pattern if it ends it.
SIMILAR_DIGITS, LOCAL_DIGITS = 9, 7

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses: from each @ sign outwards, not into the address before."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind."""
    found = [(start, 0, end) for start, end in addresses(text)]
    for kind, pattern in PATTERNS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return [(start, end, KINDS[order]) for start, order, end in sorted(found)]


@dataclass
class Mentions:
    """A text's mentions: place, form (an array of features), pattern label (0 for none), and skip links."""

    places: list[tuple[int, int]]
    forms: np.ndarray
    labels: np.ndarray
    skips: list[tuple[int, int]]


def form(found: str) -> list[float]:
    """How a mention looks: its number of digits by range, a plus sign, dots, blanks, an at sign."""
    n = len(NOT_DIGIT.sub("", found))
    ranges = [n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 16, 16 <= n]
    return [float(x) for x in (*ranges, found[0] == "+", found.count(".") == 3, " " in found or "-" in found, "@" in found, 1)]


def mentions(text: str, spans: list[Span]) -> Mentions:
    """Pattern spans and the mentions between them, linked where they are the same or similar."""
    nodes = [(start, end, KINDS.index(kind) + 1) for start, end, kind in spans]
    taken, i = sorted((s, e) for s, e, _ in spans), 0
    for m in MENTION.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            nodes.append((m.start(), m.end(), 0))
    nodes.sort()
    last: dict[str, int] = {}
    # By digits: the last pattern span with this end, and shorter numbers that have met none yet.
    known: dict[str, int] = {}
    waiting: dict[str, list[int]] = {}
    skips = []
    for at, (start, end, label) in enumerate(nodes):
        found = text[start:end]
        digits = NOT_DIGIT.sub("", found)
        key = found.lower().strip(".,;:!?") if "@" in found else digits[-SIMILAR_DIGITS:]
        if "@" in found or len(digits) >= SIMILAR_DIGITS:
            if key in last:
                skips.append((last[key], at))
            last[key] = at
        if label and "@" not in found:
            for tail in (digits[-n:] for n in range(LOCAL_DIGITS, min(len(digits), SIMILAR_DIGITS))):
                skips += [(shorter, at) for shorter in waiting.pop(tail, [])]
                known[tail] = at
        elif "@" not in found and LOCAL_DIGITS <= len(digits) < SIMILAR_DIGITS:
            if digits in known:
                skips.append((known[digits], at))
            else:
                waiting.setdefault(digits, []).append(at)
    forms = np.array([form(text[s:e]) for s, e, _ in nodes]).reshape(len(nodes), len(form("0")))
    return Mentions([n[:2] for n in nodes], forms, np.array([n[2] for n in nodes], dtype=int), skips)


@dataclass(frozen=True)
class Field:
    """Weights: forms by label, and label by label for neighbours in the chain and for skips."""

    forms: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_local(texts: list[str], seed: int = 3) -> Field:
    """Weights by pseudo-likelihood: each mention's label from its form and its neighbours' labels.

    The patterns' labels are the ones to learn.  A mention without a label that
    is linked to a labelled one may be a shorter form of it, which patterns
    cannot judge, so neither it nor that link is learned from.  Half of the
    mentions hide their form, so that the weights of the links carry what forms
    cannot.
    """
    documents = [m for t in texts if len((m := mentions(t, base_spans(t))).labels)]
    width, n = len(KINDS) + 1, sum(len(m.labels) for m in documents)
    if not n:
        return Field(np.zeros((len(form("0")), width)), np.zeros((width, width)), np.zeros((width, width)))
    labels = np.concatenate([m.labels for m in documents])
    chain, skip, judged, offset = np.zeros((n, width)), np.zeros((n, width)), np.ones(n, dtype=bool), 0
    for m in documents:
        size = len(m.labels)
        sure = [(i, j) for i, j in m.skips if (m.labels[i] > 0) == (m.labels[j] > 0)]
        judged[[offset + (j if m.labels[i] else i) for i, j in set(m.skips) - set(sure)]] = False
        links = [(chain, i, i + 1) for i in range(size - 1)] + [(skip, i, j) for i, j in sure]
        for table, i, j in links:
            table[offset + i, m.labels[j]] += 1
            table[offset + j, m.labels[i]] += 1
        offset += size
    forms = np.concatenate([m.forms for m in documents])
    forms = forms * (np.random.default_rng(seed).random(n) < 0.5)[:, None]
    x, target, n = np.column_stack([forms, chain, skip])[judged], np.eye(width)[labels[judged]], judged.sum()
    w = np.zeros((x.shape[1], width))
    for _ in range(STEPS):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        w += RATE * (x.T @ (target - p / p.sum(axis=1, keepdims=True)) / n - RIDGE * w)
    cut = forms.shape[1]
    symmetric = lambda m: (m + m.T) / 2
    return Field(w[:cut], symmetric(w[cut : cut + width]), symmetric(w[cut + width :]))


def settle(field: Field, found: Mentions) -> np.ndarray:
    """Each mention's most probable label after rounds of loopy sum-product messages; pattern labels are fixed."""
    own = found.forms @ field.forms
    known = np.flatnonzero(found.labels)
    own[known] = -50.0
    own[known, found.labels[known]] = 0.0
    links = [(i, i + 1, field.chain) for i in range(len(own) - 1)] + [(i, j, field.skip) for i, j in found.skips]
    source = np.array([a for i, j, _ in links for a in (i, j)], dtype=int)
    target = np.array([a for i, j, _ in links for a in (j, i)], dtype=int)
    weights = np.array([w for _, _, w in links for _ in range(2)]).reshape(-1, own.shape[1], own.shape[1])
    back = np.arange(len(source)) ^ 1
    sent = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, sent)
        scores = (belief[source] - sent[back])[:, :, None] + weights
        top = scores.max(axis=1)
        sent = np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top
        sent -= sent.max(axis=1, keepdims=True)
    return belief.argmax(axis=1)


def all_spans(text: str, field: Field, base: list[Span]) -> list[Span]:
    """The patterns' spans and those that the field adds, by start and then kind.

    A mention that is like no other has only its form to go by, which the
    patterns have judged; so the field runs where some mention without a label
    is linked to another one.  Without any pattern span there is nothing known
    that a mention could repeat: equal numbers there have all failed the
    patterns' checks, such as a card's check digit.
    """
    if not base:
        return base
    found = mentions(text, base)
    if all(found.labels[i] and found.labels[j] for i, j in found.skips):
        return base
    linked = {i for link in found.skips for i in link}
    labels = settle(field, found)
    added = [(*found.places[i], KINDS[labels[i] - 1]) for i in linked if labels[i] and not found.labels[i]]
    return sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def fit(df: DataFrame, text: str = "text", rows: int = FIT_ROWS) -> Field:
    """A field learned from at most ``rows`` texts with digits, picked by hash."""
    return fit_local(sample_texts(texts_and(df, text).where(F.col("text").rlike("[0-9]{3}")), rows))


def find(df: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (the kept columns, all by default), ``base`` and ``spans``: arrays of (start, end, kind)."""
    fields = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]
    spans = T.ArrayType(T.StructType(fields))

    def work(texts: list) -> dict:
        base = [base_spans(t) if t else [] for t in texts]
        full = [all_spans(t, field, b) if b else b for t, b in zip(texts, base)]
        pack = lambda rows: [[{"start": s, "end": e, "kind": k} for s, e, k in row] for row in rows]
        return {"base": pack(base), "spans": pack(full)}

    return over_texts(df, text, keep or df.columns, work, [("base", spans), ("spans", spans)])


def masked(df: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``df`` with every span replaced by its kind in angle brackets; null texts stay null."""

    def hide(t: str | None) -> str | None:
        out, at = [], 0
        for start, end, kind in all_spans(t, field, base_spans(t)) if t else []:
            if start >= at:
                out += [t[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*out, t[at:]]) if t else t

    made = over_texts(df, text, df.columns, lambda texts: {"masked": [hide(t) for t in texts]}, [("masked", T.StringType())])
    return made.select(*[F.col("masked").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in df.columns])
