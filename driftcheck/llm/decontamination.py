"""Finding benchmark items inside training texts with a BM25 index of the items.

The items are indexed once: per word, the items that hold it with the word's
share of the item's score against itself, in blocks that know their largest
share.  Every text is cut into overlapping passages, each at least as long as
the longest item, and each passage is a query.  Passages whose words cannot
reach the threshold with any item are skipped; for the others block-max WAND
walks the posting lists and returns every item above the threshold.  A hit
counts only when the passage repeats the word runs of both parts of the item,
the question and the answer.

Null and empty texts match nothing, null and wordless items are never found,
repeated items are found under each of their ids.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, ship_by_value, stored

ship_by_value(__name__)

WORD = re.compile(r"[^\W_]+")
K1, B = 1.2, 0.75
# Items in a block of a posting list.
BLOCK = 16
# Items in one index; a larger benchmark is split over several, each read by a pass of its own.
INDEX_ITEMS = 20_000
# Groups of items that have a bound of their own for every word.
GROUPS = 32
# Share of an item's own score that a passage must reach to be looked at.
LEAST_SCORE = 0.6
# Words in a run, and the share of either part's runs that a passage must repeat.
RUN, LEAST_OVERLAP = 5, 0.6


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def runs(found: list[str], length: int = RUN) -> set[tuple[str, ...]]:
    """Runs of ``length`` words; a shorter text is one run."""
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def repeats(passage: list[str], part: set[tuple[str, ...]], least: float) -> bool:
    """Whether a passage has at least the share ``least`` of a part's runs."""
    return len(part & runs(passage, len(next(iter(part))))) >= least * len(part)


def parts(text: str) -> list[set[tuple[str, ...]]]:
    """The word runs of an item's question and of its answer.

    The answer is what follows the last question mark; an item without one
    is halved.
    """
    question, mark, answer = text.rpartition("?")
    found = words(text)
    if not mark or not words(answer) or not words(question):
        return [runs(found[: (len(found) + 1) // 2]), runs(found[len(found) // 2 :])]
    return [runs(words(question)), runs(words(answer))]


@dataclass
class Postings:
    """One word's items in ascending order, its share of each item's own score, and the blocks' largest shares."""

    items: list[int] = field(default_factory=list)
    shares: list[float] = field(default_factory=list)

    def close(self) -> None:
        self.top = max(self.shares)
        self.block_top = [max(self.shares[i : i + BLOCK]) for i in range(0, len(self.shares), BLOCK)]
        self.block_last = [self.items[min(i + BLOCK, len(self.items)) - 1] for i in range(0, len(self.items), BLOCK)]


@dataclass
class Figures:
    """What scores and passages depend on in a whole benchmark: items, words, the longest item's words, items by word."""

    items: int
    words: int
    longest: int
    holders: dict[str, int]


def figures_of(texts: list[str]) -> Figures:
    found = [words(t) for t in texts]
    sizes = [len(f) for f in found if f]
    return Figures(len(sizes), sum(sizes), max(sizes, default=1), Counter(w for f in found for w in set(f)))


class Index:
    """BM25 over benchmark items, scores as shares of an item's score against itself.

    ``whole`` has the figures of the benchmark that the items are a part of.
    """

    def __init__(self, items: list[tuple[int, str]], whole: Figures | None = None):
        items = [(i, t) for i, t in items if words(t)]
        self.ids = [i for i, _ in items]
        self.parts = [parts(t) for _, t in items]
        counts = [Counter(words(t)) for _, t in items]
        whole = whole or figures_of([t for _, t in items])
        self.longest, holders = whole.longest, whole.holders
        mean = whole.words / max(1, whole.items)
        self.postings: dict[str, Postings] = defaultdict(Postings)
        for number, c in enumerate(counts):
            size = K1 * (1 - B + B * sum(c.values()) / mean)
            gain = {w: np.log1p((whole.items - holders[w] + 0.5) / (holders[w] + 0.5)) * n / (n + size) for w, n in c.items()}
            total = sum(gain.values())
            for w, g in gain.items():
                self.postings[w].items.append(number)
                self.postings[w].shares.append(float(g / total))
        for p in self.postings.values():
            p.close()
        self.number = {w: i for i, w in enumerate(self.postings)}
        self.lists = list(self.postings.values())
        # By word and group of items, the word's largest share; the last row is for words of no item.
        self.tops = np.zeros((len(self.lists) + 1, GROUPS), dtype=np.float32)
        for i, p in enumerate(self.lists):
            np.maximum.at(self.tops[i], np.array(p.items) * GROUPS // max(1, len(self.ids)), p.shares)

    def search(self, terms: list[int], least: float, first: int = 0, end: int | None = None) -> list[int]:
        """Every item from ``first`` to before ``end`` that scores at least ``least`` with these distinct words.

        This is block-max WAND.

        Cursors stand on the words' posting lists, sorted by item.  The pivot
        is the first item that the lists up to it could lift to the threshold;
        the blocks' largest shares then decide whether it is scored or a whole
        stretch of items is skipped.
        """
        end = len(self.ids) if end is None else end
        cursors = [[self.lists[t].items[0], 0, self.lists[t]] for t in terms]
        for c in cursors:
            self.forward(c, first)
        cursors = [c for c in cursors if c[0] < end]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            reach, pivot = 0.0, None
            for k, c in enumerate(cursors):
                reach += c[2].top
                if reach >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for c in cursors[: pivot + 1]:
                block = c[1] // BLOCK
                while block < len(c[2].block_last) and c[2].block_last[block] < item:
                    block += 1
                if block < len(c[2].block_last):
                    bound += c[2].block_top[block]
                    until = min(until, c[2].block_last[block] + 1)
            if bound >= least:
                until, score = item + 1, 0.0
                for c in cursors[: pivot + 1]:
                    self.forward(c, item)
                    if c[0] == item:
                        score += c[2].shares[c[1]]
                if score >= least:
                    found.append(item)
            for c in cursors[: pivot + 1]:
                self.forward(c, until)
            cursors = [c for c in cursors if c[0] < end]
        return found

    @staticmethod
    def forward(cursor: list, item: int) -> None:
        """Move a cursor to its list's first entry at or after ``item``, whole blocks at a time."""
        at, postings = cursor[1], cursor[2]
        while at < len(postings.items) and postings.block_last[at // BLOCK] < item:
            at = (at // BLOCK + 1) * BLOCK
        while at < len(postings.items) and postings.items[at] < item:
            at += 1
        cursor[1] = at
        cursor[0] = postings.items[at] if at < len(postings.items) else 1 << 62

    def hits(self, text: str | None, least: float = LEAST_SCORE, overlap: float = LEAST_OVERLAP) -> list[int]:
        """Ids of the items that a text repeats, ascending."""
        found = words(text)
        if not found or not self.lists:
            return []
        number, width = self.number.get, len(self.lists)
        numbers = np.array([number(w, width) for w in found])
        # A passage is three steps and so holds every item that begins in its first one.
        step = max(1, self.longest // 2)
        keys = np.unique(np.arange(len(found)) // step * (width + 1) + numbers)
        steps, terms = np.divmod(keys, width + 1)
        bounds = np.searchsorted(steps, np.arange(steps[-1] + 4))
        reach = np.zeros((steps[-1] + 3, GROUPS), dtype=np.float32)
        reach[:-2] = np.add.reduceat(self.tops[terms], bounds[: steps[-1] + 1])
        reach = reach[:-2] + reach[1:-1] + reach[2:]
        out = set()
        for at in np.flatnonzero(reach.max(axis=1) >= least).tolist():
            own = np.unique(terms[bounds[at] : bounds[at + 3]])
            tops = self.tops[own]
            passage = found[at * step : (at + 3) * step + 2]
            for group in np.flatnonzero(tops.sum(axis=0) >= least).tolist():
                first, end = (-(-g * len(self.ids) // GROUPS) for g in (group, group + 1))
                for item in self.search(own[tops[:, group] > 0].tolist(), least, first, end):
                    if all(repeats(passage, part, overlap) for part in self.parts[item]):
                        out.add(self.ids[item])
        return sorted(out)


def contaminated(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``row`` (the kept columns, all by default) and ``item_ids``, the benchmark items in each text.

    ``item_ids`` is an ascending array, empty for clean texts.  The benchmark
    is split into indexes of about INDEX_ITEMS items; texts are read once for
    each.  All of them score by the figures of the whole benchmark, so the
    split changes no result.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where(
        F.col("id").isNotNull() & F.col("text").isNotNull()
    )
    shards = max(1, -(-items.count() // INDEX_ITEMS))
    fields, context = [("item_ids", T.ArrayType(T.LongType()))], df.sparkSession.sparkContext
    found = df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("kept"), F.col(text).alias("text"))
    found = found.withColumn("item_ids", F.array().cast("array<long>"))
    shard_of = F.pmod(F.xxhash64("id", "text"), F.lit(shards))
    counted = items_by_word(items.withColumn("shard", shard_of)) if shards > 1 else None
    for shard in range(shards):
        own = sorted((r["id"], r["text"]) for r in items.where(shard_of == shard).collect())
        index = context.broadcast((own, figures_for(counted, shard) if counted else None))
        more = over_texts(found, "text", found.columns if shard + 1 < shards else ["kept", "item_ids"], finder(index), fields)
        together = F.array_sort(F.array_union("row.item_ids", "item_ids")).alias("item_ids")
        found = more.select("row.kept", *(["row.text"] if shard + 1 < shards else []), together)
    return found.withColumnRenamed("kept", "row")


def items_by_word(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of items (id, text, shard): each one's shard and number of words, and by word its items and the shards that have it."""
    work = lambda texts: {"n": [len(words(t)) for t in texts], "own": [sorted(set(words(t))) for t in texts]}
    fields = [("n", T.LongType()), ("own", T.ArrayType(T.StringType()))]
    read = stored(over_texts(items, "text", ["shard"], work, fields).select("row.shard", "n", "own").where("n > 0"), "benchmark-words")
    by_word = read.select("shard", F.explode("own").alias("word")).groupBy("word", "shard").agg(F.count("*").alias("n"))
    by_word = by_word.groupBy("word").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
    return read.select("shard", "n"), stored(by_word, "items-by-word")


def figures_for(counted: tuple[DataFrame, DataFrame], shard: int) -> Figures:
    """The whole benchmark's figures, with the words of one shard."""
    sizes, by_word = counted
    items, total, longest = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(1))).head()
    own = by_word.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "n")
    return Figures(items, total, longest, {r["word"]: r["n"] for r in own.collect()})


def finder(items):
    """Texts to the ids of the items in them; a worker builds the index once."""
    built: list[Index] = []

    def work(texts: list) -> dict:
        if not built:
            built.append(Index(*items.value))
        return {"item_ids": [built[0].hits(t) for t in texts]}

    return work
