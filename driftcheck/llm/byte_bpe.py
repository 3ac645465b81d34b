"""Byte-level BPE over padded numpy matrices.

Texts are cut by a split pattern; every distinct piece is encoded once per
slice of rows.  Pieces of similar length share a padded matrix of token ids.
In each round every row merges its leftmost pair of minimum rank; rows without
a mergeable pair leave the matrix.  Merge ranks come from an open-addressing
hash table that whole arrays of pairs look up at once.

A null text is encoded like an empty one: no tokens.  Repeated rows and
repeated ids are encoded row by row.
"""

from __future__ import annotations

import base64
import heapq
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftcheck.llm.rows import over_texts, ship_by_value, slices

ship_by_value(__name__)

# The split pattern that the rank files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space as the split pattern's \s sees it.
SPACE = "".join(
    map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# A word with the blank before it, or white space: no match of SPLIT crosses these bounds.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

NO_RANK = np.int32(2**31 - 1)
PAD = 0xFFFF
# Bytes of chunks and their ids that a worker remembers between slices, and what one takes besides.
REMEMBERED, OVERHEAD = 48 << 20, 200
# Longer pieces merge in a heap, where a merge does not move the rest of the row.
WIDEST = 256


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes (under a megabyte), read through Spark so that any store works."""
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


class Vocabulary:
    """Token bytes by id, and a hash table from pairs of ids to the id they merge into."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.ids.values()) + 1
        if self.size > PAD:
            raise ValueError(f"at most {PAD} token ids fit the pair keys, not {self.size}")
        self.tokens = [b""] * self.size
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.first = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        found: dict[int, int] = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 16 | right] = rank
        self.pairs = found
        self.bits = max(4, (8 * len(found)).bit_length())
        self.keys = np.full(1 << self.bits, 0xFFFFFFFF, dtype=np.uint32)
        self.ranks = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        for key, rank in found.items():
            slot = key * 0x9E3779B1 % 2**32 >> (32 - self.bits)
            while self.keys[slot] != 0xFFFFFFFF:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ranks[slot] = key, rank

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK where it does not merge."""
        keys = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        slots = (keys * np.uint32(0x9E3779B1) >> np.uint32(32 - self.bits)).astype(np.int64)
        out = self.ranks[slots]
        there = self.keys[slots]
        open_ = np.flatnonzero((there != keys) & (there != 0xFFFFFFFF))
        out[there != keys] = NO_RANK
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != 0xFFFFFFFF)]
        return out


def merge_matrix(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Packed token ids of pieces of similar length, all merged together in one padded matrix."""
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max()) + 1
    inside = np.arange(width) < lengths[:, None]
    tokens = np.full((len(pieces), width), PAD, dtype=np.int32)
    tokens[inside] = vocabulary.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    ranks = vocabulary.pair_ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), width - 1)
    rows, out = np.arange(len(pieces)), [None] * len(pieces)
    columns = np.arange(width)
    while len(rows):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        done = best == NO_RANK
        if done.any():
            ended = tokens[done]
            packed = ended[ended != PAD].astype("<u4").tobytes()
            stops = (4 * (ended != PAD).sum(axis=1).cumsum()).tolist()
            for row, start, stop in zip(rows[done].tolist(), [0, *stops], stops):
                out[row] = packed[start:stop]
            rows, tokens, ranks, at, best = rows[~done], tokens[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
        here = np.arange(len(rows))
        # Close the gap that the merged pair leaves.
        source = np.minimum(columns + (columns > at[:, None]), width - 1)
        tokens = np.take_along_axis(tokens, source, axis=1)
        tokens[:, -1] = PAD
        tokens[here, at] = best
        ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 2), axis=1)
        ranks[:, -1] = NO_RANK
        ranks[here, at] = vocabulary.pair_ranks(best, tokens[here, at + 1])
        left = np.flatnonzero(at > 0)
        ranks[left, at[left] - 1] = vocabulary.pair_ranks(tokens[left, at[left] - 1], best[left])
    return out


def merge_long(vocabulary: Vocabulary, piece: bytes) -> np.ndarray:
    """The same merges for one very long piece: a heap of pairs over a linked list of tokens."""
    tokens = vocabulary.first[np.frombuffer(piece, dtype=np.uint8)].tolist()
    following, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    pairs = vocabulary.pairs
    heap = [(pairs[k], i) for i in range(len(tokens) - 1) if (k := tokens[i] << 16 | tokens[i + 1]) in pairs]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = following[i]
        if tokens[i] is None or j >= len(tokens) or pairs.get(tokens[i] << 16 | tokens[j]) != rank:
            continue  # one of the two has merged since
        tokens[i], tokens[j], following[i] = rank, None, following[j]
        if following[j] < len(tokens):
            before[following[j]] = i
        for a in (before[i], i):
            b = following[a] if a >= 0 else len(tokens)
            if b < len(tokens) and (r := pairs.get(tokens[a] << 16 | tokens[b])) is not None:
                heapq.heappush(heap, (r, a))
    return np.array([t for t in tokens if t is not None], dtype=np.int32)


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Packed token ids (little-endian unsigned 32-bit) of each piece."""
    out: list[bytes] = [b""] * len(pieces)
    buckets: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        whole = vocabulary.ids.get(piece)
        if whole is not None:
            out[i] = whole.to_bytes(4, "little")
        elif len(piece) > WIDEST:
            out[i] = merge_long(vocabulary, piece).astype("<u4").tobytes()
        elif piece:
            buckets.setdefault((len(piece) + 3) // 4, []).append(i)
    for members in buckets.values():
        step = max(1, (1 << 19) // len(pieces[members[0]]))
        for start in range(0, len(members), step):
            group = members[start : start + step]
            for i, ids in zip(group, merge_matrix(vocabulary, [pieces[i] for i in group])):
                out[i] = ids
    return out


class Encoder:
    """Texts to packed token ids, remembering the chunks it has met."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        self.vocabulary, self.split, self.known = Vocabulary(rank_file), regex.compile(split), {}
        self.held = 0

    def pieces(self, chunk: str) -> list[bytes]:
        """The split pattern's matches in a chunk; a blank and letters, the usual case, are one."""
        return [chunk.encode()] if chunk[1:].isalpha() and chunk[0] == " " else [p.encode() for p in self.split.findall(chunk)]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        chunked = [CHUNK.findall(t) if t else [] for t in texts]
        seen = set().union(*chunked)
        fresh = list(seen.difference(self.known))
        cut = [self.pieces(c) for c in fresh]
        pieces = list(set().union(*cut))
        ids = dict(zip(pieces, encode_pieces(self.vocabulary, pieces)))
        self.known.update((c, ids[p[0]] if len(p) == 1 else b"".join([ids[x] for x in p])) for c, p in zip(fresh, cut))
        known = self.known.__getitem__
        out = [b"".join(map(known, chunks)) for chunks in chunked]
        self.held += sum(len(c) + len(known(c)) + OVERHEAD for c in fresh)
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        return out


_encoders: dict[int, Encoder] = {}


def encoder_for(rank_file: bytes) -> Encoder:
    """This worker's encoder for a rank file; its tables are built once."""
    key = hash(rank_file)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(rank_file)
    return _encoders[key]


def encode(df: DataFrame, rank_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Token ids of every text.

    Columns: ``row`` (the kept columns as a struct; all of them by default),
    ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit ids,
    never null).
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(df.sparkSession, rank_path))

    def work(texts: list) -> dict:
        ids = encoder_for(ranks.value)(texts)
        return {"n_tokens": [len(x) // 4 for x in ids], "token_ids": ids}

    return over_texts(df, text, keep or df.columns, work, [("n_tokens", T.LongType()), ("token_ids", T.BinaryType())])


def decode(df: DataFrame, rank_path: str, token_ids: str = "token_ids") -> DataFrame:
    """``df`` with a column ``decoded``: the bytes that its packed token ids stand for (null ids: null)."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(df.sparkSession, rank_path))
    schema = T.StructType([*df.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        import pyarrow as pa

        from_id = encoder_for(ranks.value).vocabulary.tokens.__getitem__
        for batch in batches:
            for part in slices(batch, token_ids):
                texts = [
                    None if ids is None else b"".join(map(from_id, np.frombuffer(ids, dtype="<u4").tolist()))
                    for ids in part.column(token_ids).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, type=pa.binary())], names=[*part.schema.names, "decoded"]
                )

    return df.mapInArrow(run, schema)
