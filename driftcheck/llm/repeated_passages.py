"""Removing passages that an earlier document already has.

A passage counts as repeated when ``window`` consecutive words also stand in a
document with a smaller id.  Comparing every window of the corpus would move
several times its size, so windows are narrowed down first: each one is named
by its anchor, the smallest hash among its short runs of words.  Equal windows
have equal anchors, and neighbouring windows mostly share theirs.  Only
windows whose anchor occurs in several documents are then compared.

Documents with the same words throughout are settled at once: all but the
first have nothing to keep if they are as long as a window.

Null, empty and short texts have no window and keep all their words.  Rows
without an id keep all their words and take nothing from others.  Rows that
repeat an id are one document's rows: they never remove each other's words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, ship_by_value, stored
from driftcheck.llm.word_hashes import hash_runs, hash_words, mix

ship_by_value(__name__)

# Words in the short runs that anchors are picked from.
ANCHOR_WORDS = 8
NO_ID = -(2**63)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[: len(out) - (width - reach)], out[width - reach :]) if width > reach else out


def windows_of(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their bounds by text, the anchor of the window at each word, and whether a window fits there."""
    words, bounds = hash_words(texts)
    if len(words) < window:
        return words, bounds, np.zeros(0, np.int64), np.zeros(0, bool)
    anchor_words = min(ANCHOR_WORDS, window)
    anchors = sliding_minimum(hash_runs(words, anchor_words), window - anchor_words + 1)
    last = np.repeat(bounds[1:], np.diff(bounds))[: len(anchors)]
    return words, bounds, anchors.view(np.int64), np.arange(len(anchors)) + window <= last


def anchors_by_text(window: int):
    """Texts to their number of words, a hash of all words, and their distinct anchors."""

    def work(texts: list) -> dict:
        words, bounds, anchors, fits = windows_of(texts, window)
        out: dict = {"n_words": np.diff(bounds), "whole": [], "anchors": []}
        for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
            own = anchors[start:stop][fits[start:stop]]
            changes = own[np.flatnonzero(np.diff(own, prepend=own[:1] ^ 1))] if len(own) else own
            out["anchors"].append(np.unique(changes))
            whole = hash_runs(words[start:stop], stop - start) if stop > start else np.zeros(1, np.uint64)
            out["whole"].append(whole.tobytes() + mix(words[start:stop]).sum(dtype=np.uint64).tobytes())
        return out

    return work


def candidate_windows(df: DataFrame, window: int) -> DataFrame:
    """By window of (doc_id, text, shared) whose anchor is in the array ``shared``: anchor, content, doc_id, place."""
    schema = "anchor long, content long, doc_id long, place int"

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                words, _, anchors, fits = windows_of([batch.column("text")[i].as_py()], window)
                shared = batch.column("shared")[i].values.to_numpy()
                places = np.flatnonzero(fits & np.isin(anchors, shared))
                if len(places):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchors[places]),
                            pa.array(hash_runs(words, window).view(np.int64)[places]),
                            pa.array(np.full(len(places), batch.column("doc_id")[i].as_py())),
                            pa.array(places.astype(np.int32)),
                        ],
                        names=["anchor", "content", "doc_id", "place"],
                    )

    return df.select("doc_id", "text", "shared").mapInArrow(run, schema)


def without_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """By row: doc_id, n_words, n_removed and ``kept``, the words that stay, joined by single blanks."""
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    documents = df.select(key.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    fields = [("n_words", T.LongType()), ("whole", T.BinaryType()), ("anchors", T.ArrayType(T.LongType()))]
    read = over_texts(documents, "text", ["doc_id"], anchors_by_text(window), fields)
    long_enough = (F.col("n_words") >= window) & (F.col("row.doc_id") != NO_ID)
    found = stored(read.where(long_enough).select("row.doc_id", "whole", "anchors"), "anchors")

    firsts = found.groupBy("whole").agg(F.min("doc_id").alias("first"))
    copies = found.select("doc_id", "whole").join(firsts, "whole").where("doc_id > first").select("doc_id").distinct()
    # An id with several texts is left to the comparison of windows.
    several = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.join(several, "doc_id", "left_anti"), "copies")

    unsettled = found.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    recurring = unsettled.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    marks = unsettled.join(recurring.where("low < high").select("anchor"), "anchor")
    marks = marks.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))

    windows = candidate_windows(documents.join(marks, "doc_id"), window)
    earliest = windows.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = windows.join(earliest.where("first < last").drop("last"), ["anchor", "content"]).where("doc_id > first")
    places = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("place", "content")).alias("places"))
    removals = places.unionByName(copies.withColumn("places", F.lit(None).cast(places.schema["places"].dataType)))
    return remove(documents.join(removals.withColumn("touched", F.lit(True)), "doc_id", "left"), window)


def remove(df: DataFrame, window: int) -> DataFrame:
    """Drop the words of the windows in ``places``; a touched row without places loses all words."""
    schema = "doc_id long, n_words long, n_removed long, kept string"

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows: dict = {"doc_id": [], "n_words": [], "n_removed": [], "kept": []}
            places = batch.column("places")
            for i, (doc_id, text, touched) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "touched")))
            ):
                words = text.encode().split()
                n = len(words)
                if touched and not places[i].is_valid:
                    words = []
                elif touched:
                    own = places[i].values
                    at, content = own.field("place").to_numpy(), own.field("content").to_numpy()
                    hashes = hash_runs(hash_words([text])[0], window).view(np.int64)
                    at = at[(at < len(hashes)) & (hashes[np.minimum(at, len(hashes) - 1)] == content)] if len(hashes) else at[:0]
                    change = np.zeros(n + 1, dtype=np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = [w for w, gone in zip(words, (np.cumsum(change[:-1]) > 0).tolist()) if not gone]
                rows["doc_id"].append(None if doc_id == NO_ID else doc_id)
                rows["n_words"].append(n)
                rows["n_removed"].append(n - len(words))
                rows["kept"].append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict(
                rows, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
            )

    return df.select("doc_id", "text", "touched", "places").mapInArrow(run, schema)
