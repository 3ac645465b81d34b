"""The jobs over a folder of tables, digests and flags included, against libraries and direct restatements."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from driftcheck.llm import byte_bpe, queries, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_passages_of_earlier_documents_go(spark, folder, documents):
    words = {i: WORD.findall(t) for i, t in documents.items()}
    first: dict = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    got = by_id(queries.documents_without_repeats(spark, folder))
    for i, own in words.items():
        gone = {k for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < i for k in range(at, at + 50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert tuple(got[i])[:4] == (i, len(own), len(gone), sha(kept))


@pytest.mark.parametrize("job,parts,held_out", [("quality_scores", 3, 1), ("toxicity_scores", 5, 0)])
def test_scores_are_probabilities_and_flags_follow_ids(spark, folder, documents, job, parts, held_out):
    got = by_id(getattr(queries, job)(spark, folder))
    assert set(got) == set(documents)
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == held_out) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_token_digests(spark, folder, documents):
    home = os.environ["TOKENIZER_DIR"]
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(f"{home}/byte_bpe_50k.tiktoken", "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = by_id(queries.byte_bpe_round_trip(spark, folder))
    for i, text in documents.items():
        ids = known.encode_ordinary(text)
        assert tuple(got[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text))
    words, start = Tokenizer.from_file(f"{home}/word_bpe_49k.json"), 0
    stored = by_id(queries.token_store_contents(spark, folder))
    for i in sorted(documents):
        ids = [*words.encode(documents[i], add_special_tokens=False).ids, 1]
        assert tuple(stored[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_digests(spark, folder, documents):
    passes = {
        "email": lambda t, d: True,
        "ip": lambda t, d: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t, d: 14 <= len(d) <= 19 and luhn(d),
        "phone": lambda t, d: 10 <= len(d) <= 15,
    }
    got = by_id(queries.personal_data(spark, folder))
    for i, text in documents.items():
        found = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if passes[kind](m[0], re.sub("[^0-9]", "", m[0]))
        ]
        spans = [s for *_, s in sorted(found)]
        counts = [sum(n == k for _, n, _ in found) for k in range(4)]
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == counts and got[i].base_sha256 == sha(",".join(spans))
        assert set(spans) <= set(got[i].spans.split(",")) | {""}


def test_near_duplicate_classes(spark, folder, documents):
    sets = {}
    for i, text in documents.items():
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = queries.near_duplicate_documents(spark, folder).collect()
    assert {tuple(r)[:4] for r in got} == {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_nearest_vectors_pages_and_leaks(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = queries.nearest_vectors(spark, folder).collect()
    assert found and all(r["rank"] <= 10 and r.query_id % 100 == 0 and r.vec_id != r.query_id for r in found)
    for r in found:
        assert abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-9
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    verdicts = by_id(queries.page_verdicts(spark, folder), "page_id")
    assert len(verdicts) == pages.count() and {r.verdict for r in verdicts.values()} <= {"allow", "block"}
    texts = by_id(queries.page_texts(spark, folder), "page_id")
    assert all(r.n_chars == len(r.text) for r in texts.values())
    items = {r.item_id for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    assert all(set(r.item_ids) <= items for r in queries.benchmark_leaks(spark, folder).collect())


def test_samples_hold_different_texts_within_their_bounds(spark):
    table = spark.range(20_000).select(F.concat(F.lit("text "), F.col("id") % 200).alias("text"), "id")
    found = rows.sample_texts(rows.texts_and(table, "text"), 100)
    assert len(set(found)) == len(found) == 100
    assert len(rows.sample_texts(rows.texts_and(table, "text"), 1000)) == 200
    assert sum(map(len, rows.sample_texts(rows.texts_and(table, "text"), 200, 500))) <= 500
    assert rows.sample_texts(rows.placed(table, key="id"), 1) == rows.sample_texts(rows.texts_and(table, "text"), 1)


def test_pipeline_takes_clashing_names_and_masks_what_stays(spark, folder, tmp_path):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    clash = ["row", "key", "_key", "score", "item_ids", "token_ids", "text_hash", "component_id", "label"]
    documents.select("*", *[F.lit("kept").alias(c) for c in clash]).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert set(out.columns) == {*documents.columns, *clash, "n_tokens"}
    kept = out.collect()
    assert 0 < len(kept) < documents.count() and {r.key for r in kept} == {"kept"}
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in kept)
    assert not any(re.search(PATTERNS["email"], r.text or "") for r in kept)
