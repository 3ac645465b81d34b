"""Token ids of a corpus in segments with a minimal perfect hash index, for constant-time access by document.

A store is a Parquet table with one row per segment, so that any file system
that Spark can write to holds it.  Segments follow each other in ascending
order of the document key.  A segment has

- ``payload``: the ids of its documents, one after the other, as
  little-endian unsigned 16-bit integers;
- ``keys``: its document keys in order, 64-bit;
- ``seeds``: the minimal perfect hash: a key's bucket has a seed, and the key
  hashed with that seed gives a slot of its own;
- ``slots``: for each slot the key's 32-bit fingerprint, and its first and
  last place among the segment's documents;
- ``ends``: where in the payload each document ends, in ids.

A null text has only the end id.  Rows that repeat a key keep their own ids,
one after the other under the one key.  Rows with a null key come first and
are not in the index.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.rows import ship_by_value, slices

ship_by_value(__name__)

SEGMENT = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("first_key", T.LongType()),
        T.StructField("last_key", T.LongType()),
        T.StructField("n_null", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        *[T.StructField(n, T.BinaryType()) for n in ("keys", "seeds", "slots", "ends", "payload")],
    ]
)
# Keys for each seed, on average.
BUCKET = 4
WORD = re.compile(r"[^ \t-\r]+")
# The tokenizer's split pattern as its JSON file spells it, and the same cut for lower-cased texts of plain Latin letters.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"""
PLAIN = re.compile(r"[\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f]*")
PIECE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\u017f]+|[0-9]|[^ \t-\ra-z0-9\xdf-\xf6\xf8-\u017f]+"
)
# Words and pieces in memory.
REMEMBERED = 800_000


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each key under its seed."""
    x = keys.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_seeds(keys: np.ndarray) -> np.ndarray:
    """A seed for each bucket so that all distinct keys get different slots below ``len(keys)``."""
    n = len(keys)
    buckets = (mixed(keys, 0) % np.uint64(n // BUCKET + 1)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    starts = np.searchsorted(buckets[order], np.arange(n // BUCKET + 2))
    seeds, taken = np.zeros(n // BUCKET + 1, dtype=np.uint32), np.zeros(n, dtype=bool)
    for bucket in np.argsort(-np.diff(starts), kind="stable").tolist():
        own = keys[order[starts[bucket] : starts[bucket + 1]]]
        if not len(own):
            break
        first, found = 1, False
        while not found:
            tries = np.arange(first, first + 64)
            slots = (mixed(own[None, :], tries[:, None]) % np.uint64(n)).astype(np.int64)
            free = ~taken[slots].any(axis=1)
            if len(own) > 1:
                free &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            if found := bool(free.any()):
                pick = int(free.argmax())
                seeds[bucket] = tries[pick]
                taken[slots[pick]] = True
            first += 64
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    own = seeds[(mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    return (mixed(keys, own) % np.uint64(n)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 0xFFFF) >> np.uint64(32)).astype(np.uint32)


def segment(part: int, number: int, keys: list[int | None], ids: list[bytes]) -> dict:
    """One segment row of documents in key order; ``ids`` are packed 16-bit ids."""
    n_null = sum(k is None for k in keys)
    known = np.array(keys[n_null:], dtype=np.int64)
    distinct, first, count = np.unique(known, return_index=True, return_counts=True)
    slots = np.zeros((len(distinct), 3), dtype="<u4")
    seeds = perfect_seeds(distinct) if len(distinct) else np.zeros(0, dtype=np.uint32)
    if len(distinct):
        places = np.column_stack([fingerprints(distinct), n_null + first, n_null + first + count])
        slots[slots_of(distinct, seeds, len(distinct))] = places
    ends = np.cumsum([len(x) // 2 for x in ids], dtype="<i8")
    return {
        "part": part, "number": number, "n_null": n_null, "n_tokens": int(ends[-1]),
        "first_key": int(known[0]) if len(known) else None, "last_key": int(known[-1]) if len(known) else None,
        "keys": known.astype("<i8").tobytes(), "seeds": seeds.astype("<u4").tobytes(), "slots": slots.tobytes(),
        "ends": ends.tobytes(), "payload": b"".join(ids),
    }


class Opened:
    """A segment read back: documents by key through the perfect hash, or by place."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], dtype="<i8")
        self.seeds = np.frombuffer(row["seeds"], dtype="<u4")
        self.slots = np.frombuffer(row["slots"], dtype="<u4").reshape(-1, 3)
        self.ends = np.frombuffer(row["ends"], dtype="<i8")
        self.ids, self.n_null = np.frombuffer(row["payload"], dtype="<u2"), row["n_null"]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """First and past-the-last place of each key's documents; an unknown key has none (0, 0)."""
        if not len(self.slots) or not len(keys):
            return np.zeros((len(keys), 2), dtype=np.int64)
        found = self.slots[slots_of(keys, self.seeds, len(self.slots))].astype(np.int64)
        return found[:, 1:] * (found[:, :1] == fingerprints(keys)[:, None])

    def start(self, place: int) -> int:
        return int(self.ends[place - 1]) if place else 0

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.start(place) : int(self.ends[place])]


class WordEncoder:
    """The tokenizers library behind a memory of words: this tokenizer never merges across white space.

    Texts of plain Latin letters are cut as the tokenizer's own pattern cuts
    them, which leaves fewer different pieces to encode; new pieces go through
    the library many at a time, and the end-of-word mark of each one's last id
    separates them again.  Other texts are cut at white space only.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the store keeps 16-bit ids")
        settings = json.loads(tokenizer_json)
        mark = settings["model"].get("end_of_word_suffix")
        self.cuts_pieces = bool(mark) and SPLIT in json.dumps(settings["pre_tokenizer"], ensure_ascii=False)
        self.last = np.zeros(1 << 16, dtype=bool)
        if self.cuts_pieces:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True

    def cut(self, text: str | None) -> tuple[bool, list[str]]:
        """Whether the text is cut into single pieces, and its pieces or words."""
        if self.cuts_pieces and text and "<|" not in text and PLAIN.fullmatch(text):  # "<|" can begin a special token
            return True, PIECE.findall(text.lower())
        return False, WORD.findall(text or "")

    def learn(self, pieces: list[str], words: list[str]) -> None:
        """Encode new pieces and words into the memory."""
        joined = [" ".join(pieces[i : i + 500]) for i in range(0, len(pieces), 500)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for got in found for i in got.ids], dtype="<u2")
        packed, start = ids.tobytes(), 0
        for piece, stop in zip(pieces, (2 * np.flatnonzero(self.last[ids]) + 2).tolist(), strict=True):
            self.known[piece] = packed[start:stop]
            start = stop
        for word, got in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(got.ids, dtype="<u2").tobytes()

    def __call__(self, texts: list[str | None], end: bytes) -> list[bytes]:
        split = [self.cut(t) for t in texts]
        pieces = set().union(*[found for single, found in split if single])
        words = set().union(*[found for single, found in split if not single]) - pieces
        self.learn([p for p in pieces if p not in self.known], [w for w in words if w not in self.known])
        known = self.known.__getitem__
        out = [b"".join(map(known, found)) + end for _, found in split]
        if len(self.known) > REMEMBERED:
            self.known = {w: known(w) for w in pieces | words}
        return out


def build(df: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` and write the store to the new folder ``path``.

    ``tokenizer_path`` is a tokenizers JSON file whose tokenizer drops white
    space.  Rows are range-partitioned by key; a task writes its range as
    segments of a few megabytes.
    """
    spark = df.sparkSession
    file = spark.read.format("binaryFile").load(tokenizer_path).head()["content"]
    # A Python worker keeps the broadcast between its tasks, and with it the encoder and its memory.
    shared = spark.sparkContext.broadcast({"json": bytes(file).decode()})
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["json"])
        encoder, part, number = shared.value["encoder"], TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0
        schema = pa.schema(
            [pa.field(f.name, {"int": pa.int32(), "bigint": pa.int64()}.get(f.dataType.simpleString(), pa.binary())) for f in SEGMENT]
        )
        for batch in batches:
            for piece in slices(batch, "text"):
                fresh = piece.column("key").to_pylist()
                if keys and held >= 1 << 21 and fresh[0] != keys[-1]:  # a key's documents stay in one segment
                    yield pa.RecordBatch.from_pylist([segment(part, number, keys, ids)], schema)
                    keys, ids, held, number = [], [], 0, number + 1
                made = encoder(piece.column("text").to_pylist(), end_id.to_bytes(2, "little"))
                keys += fresh
                ids += made
                held += sum(map(len, made))
        if keys:
            yield pa.RecordBatch.from_pylist([segment(part, number, keys, ids)], schema)

    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


def with_starts(store: DataFrame) -> DataFrame:
    """The segments with ``start``, the number of ids in all segments before each."""
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = store.select("part", "number", "n_tokens")
    in_part = before.partitionBy("part").orderBy("number")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    local = sizes.select("part", "number", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("local"))
    starts = local.join(offsets, "part").select("part", "number", (F.col("offset") + F.col("local")).alias("start"))
    return store.join(starts, ["part", "number"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``key``, ``start`` (ids before it), ``n_tokens`` and ``token_ids`` (packed 32-bit).

    Each document is looked up by its key through the segment's index.
    """
    schema = "key long, start long, n_tokens long, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                opened = Opened(row)
                distinct = np.unique(opened.keys)
                places = [(None, p) for p in range(opened.n_null)]
                for key, (first, last) in zip(distinct.tolist(), opened.places(distinct).tolist()):
                    places += [(key, p) for p in range(first, last)]
                ids = [opened.document(p).astype("<u4").tobytes() for _, p in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k for k, _ in places], pa.int64()),
                        pa.array([row["start"] + opened.start(p) for _, p in places], pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["key", "start", "n_tokens", "token_ids"],
                )

    store = spark.read.schema(SEGMENT).parquet(path)
    return with_starts(store).drop("part", "number", "first_key", "last_key", "n_tokens").mapInArrow(run, schema)


def fetch(spark: SparkSession, path: str, keys: list[int]) -> dict[int, list[list[int]]]:
    """The token ids of a few documents by key; only segments whose range holds a key are read."""
    store, out = spark.read.schema(SEGMENT).parquet(path), {}
    for key in keys:
        for row in store.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
            opened = Opened(row.asDict())
            first, last = opened.places(np.array([key]))[0].tolist()
            if last:
                out[key] = [opened.document(p).tolist() for p in range(first, last)]
    return out
