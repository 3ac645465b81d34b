"""Each operator against a direct restatement or library on small rows, odd ones included.  All texts are made up."""

from __future__ import annotations

import base64
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from driftcheck.llm import (
    byte_bpe,
    compression_quality,
    decontamination,
    hamming_search,
    host_trust,
    minmax_dedup,
    pu_toxicity,
    repeated_passages,
    skip_chain_pii,
    token_store,
)
from driftcheck.llm.components import components

DOCS = "doc_id long, text string, row string, score string, item_ids string"
VOCABULARY = "ab cd ef gh ij kl mn op qr st uv wx yz".split()


def said(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + str(pick.randrange(40)) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns whose names clash with those that operators make."""
    return spark.createDataFrame([(i, t, "r", None, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_documents():
    long = said(1, 30_000)
    passage = said(2, 70)
    return [
        (1, said(3, 120)), (2, said(3, 120)), (3, None), (4, ""), (5, " \t\n "), (6, "one"), (6, "one"), (None, said(3, 120)),
        (7, said(4, 20) + "\n" + passage + " " + said(5, 30)), (8, said(6, 9) + " " + passage + "\x0b" + said(7, 60)),
        (9, long), (10, long + " tail"), (11, "x" * 3000), (12, "Ünïcode 's  text \x1c!! " * 40), (13, said(3, 120).upper()),
    ]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_tiktoken_and_decodes(spark, odd_documents):
    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(table(spark, odd_documents), f"file://{path}")
    rows = byte_bpe.decode(encoded, f"file://{path}").collect()
    expected = {t: known.encode_ordinary(t or "") for _, t in odd_documents}
    assert len(rows) == len(odd_documents)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == expected[r.row.text]
        assert r.decoded.decode() == (r.row.text or "") and r.n_tokens == len(expected[r.row.text])


def test_long_pieces_merge_like_short_ones():
    encoder = byte_bpe.Encoder(open(tokenizer("byte_bpe_50k.tiktoken"), "rb").read())
    pieces = [bytes(random.Random(i).choices(b"aehinorst", k=40)) for i in range(50)]
    for piece, ids in zip(pieces, byte_bpe.merge_matrix(encoder.vocabulary, pieces)):
        assert byte_bpe.merge_long(encoder.vocabulary, piece).astype("<u4").tobytes() == ids


def test_token_store_keeps_every_document(spark, odd_documents, tmp_path):
    path, file = str(tmp_path / "store"), tokenizer("word_bpe_49k.json")
    token_store.build(table(spark, odd_documents), f"file://{file}", path)
    known = Tokenizer.from_file(file)
    ids = lambda t: [*known.encode(t or "", add_special_tokens=False).ids, 1]
    rows = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(odd_documents, key=lambda d: (d[0] is not None, d[0] or 0))
    assert [(r.key, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows] == [(i, ids(t)) for i, t in expected]
    assert [r.start for r in rows] == np.cumsum([0] + [len(ids(t)) for _, t in expected[:-1]]).tolist()
    assert token_store.fetch(spark, path, [6, 7, 999]) == {6: [ids("one")] * 2, 7: [ids(odd_documents[8][1])]}


def test_remembered_words_encode_like_whole_texts():
    """Random strings of letters, marks, control characters and odd spaces, made up for the test."""
    pick = random.Random(5)
    letters = "abCD '''srtevmld.,;!?<|>09\n\t\r\x0b\x1c\x00éÀßÿŸİſŁŉ×²\x85\xa0Σσς̧́漢字…«»"
    texts = ["".join(pick.choices(letters[: pick.choice([30, 44, 99])], k=pick.randrange(60))) for _ in range(5000)]
    texts.append("it's <|endoftext|> WE'LL<|startoftext|>we'll've")
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_store.WordEncoder(f.read())
    expected = [got.ids for got in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.cuts_pieces
    assert [np.frombuffer(x, "<u2").tolist() for x in encoder(texts, b"")] == expected


def test_repeated_passages_equal_a_direct_search(spark, odd_documents):
    first: dict = {}
    words = {i: [(t or "").encode().split() for j, t in odd_documents if j == i] for i, _ in odd_documents if i}
    expected = []
    for i, texts in sorted(words.items()):
        for own in texts:
            gone = set()
            for at in range(len(own) - 49):
                if first.setdefault(tuple(own[at : at + 50]), i) < i:
                    gone.update(range(at, at + 50))
            expected.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    got = repeated_passages.without_repeats(table(spark, odd_documents)).collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == sorted(expected)
    assert [(r.n_removed, r.n_words) for r in got if r.doc_id is None] == [(0, 120)]


@pytest.mark.parametrize("limits", [{}, {"PIVOT_ROUNDS": 0, "CROWD": 1}])
def test_near_duplicates_equal_all_pairs(spark, odd_documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minmax_dedup, name, value)
    rows = [r for r in odd_documents if r[0]]
    for group in range(4):  # chains of edits: neighbours are alike, ends are not
        text = said(100 + group, 150).split()
        for step in range(6):
            text[step * 20] = f"edit{step}"
            rows.append((100 + 10 * group + step, " ".join(text)))
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split() if t != odd_documents[13][1] else t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    names = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    got = minmax_dedup.near_duplicates(table(spark, [*rows, (None, "one")]), width=4).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), names[i], names[i] == i) for i, s in sets.items()}


def test_documents_around_one_boilerplate_rarely_meet(spark, monkeypatch):
    same, compared, confirmed = said(1, 164), [], minmax_dedup.confirmed
    rows = [(i, f"{same} {said(1000 + i, 36)}") for i in range(300)] + [(300, f"{same} {said(1299, 36)} more")]

    def count(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minmax_dedup, "confirmed", count)
    got = {r.doc_id: r.component_id for r in minmax_dedup.near_duplicates(table(spark, rows)).collect()}
    assert got == {i: min(i, 299) for i in range(301)} and compared[-1] < 15_000


def test_crowds_around_boilerplate_keep_short_lists(spark, monkeypatch):
    """Unlike documents with one common passage add rows in proportion to their number, and alike ones still meet."""
    passage, n = " ".join(f"common{i}" for i in range(60)), 200
    near = [(i, " ".join(f"n{i}x{j}" for j in range(6)) + " " + passage) for i in range(n)]
    far = [(n + i, " ".join(f"f{i}x{j}" for j in range(11)) + " " + passage) for i in range(n)]
    sets = minmax_dedup.sets_of(table(spark, near + far), 4)
    # All near ones but the last are known to be one component; the last one is still alone.
    docs = spark.createDataFrame([(i, 0 if i < n - 1 else i) for i in range(2 * n)], "doc_id long, component long")
    write, sizes = minmax_dedup.stored, []

    def counted(df, name):
        out = write(df, name)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(minmax_dedup, "stored", counted)
    met = {frozenset(r) for r in minmax_dedup.meetings(docs, sets, 80).collect()}
    assert {frozenset((i, n - 1)) for i in range(n - 1)} <= met
    assert max(sizes) <= 2 * n * 20


def test_unrelated_texts_with_one_id_stay(spark):
    docs = [(1, said(1, 50)), (1, said(2, 50)), (1, said(2, 50)), (2, said(1, 50)), (3, None), (3, ""), (None, said(1, 50))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table(spark, docs), "")
    want = [(1, said(1, 50)), (1, said(2, 50)), (3, None), (3, ""), (None, said(1, 50))]
    assert sorted(map(str, kept.collect())) == sorted(map(str, table(spark, want).collect()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(1, 61)} | {(90, 90), (100, 90)}


def test_leaked_items_are_found(spark, monkeypatch):
    items = [(i, said(500 + i, 30)) for i in range(60)] + [(60, "What is the word of the day? It is marzipan today"), (61, None), (62, "")]
    docs = [(1, said(1, 900)), (2, said(2, 200) + " " + items[7][1].upper().replace(" ", ", ") + "! " + said(3, 50)), (3, None), (4, "")]
    docs += [(5, f"{said(4, 80)} {items[60][1]}"), (6, "What is the word of the day? Nobody knows"), (7, items[9][1][:40])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated(table(spark, docs), benchmark).collect()
    assert {r.row.doc_id: r.item_ids for r in got} == {1: [], 2: [7], 3: [], 4: [], 5: [60], 6: [], 7: []}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 25)  # several indexes, one pass each
    again = decontamination.contaminated(table(spark, docs), benchmark).collect()
    assert sorted(again, key=str) == sorted(got, key=str)
    empty = decontamination.contaminated(table(spark, docs), benchmark.where("false")).collect()
    assert [r.item_ids for r in empty] == [[]] * len(docs)


def test_a_split_benchmark_scores_as_a_whole_one(spark, monkeypatch):
    """Texts are items with words left out, so that many scores lie near the threshold."""
    items = [(i, said(i, 20 + i % 30)) for i in range(120)]
    docs = [(i, " ".join(w for at, w in enumerate(items[i % 120][1].split()) if (at + i) % 9 > i // 120)) for i in range(600)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {r.row.doc_id: r.item_ids for r in decontamination.contaminated(table(spark, docs), benchmark).collect()}
    whole = found()
    assert 0 < sum(map(bool, whole.values())) < len(docs)
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 45)
    assert found() == whole


def test_search_returns_every_item_above_the_threshold():
    index = decontamination.Index([(i, said(i, 25)) for i in range(300)])
    for seed in range(40):
        terms = sorted({index.number[w] for w in decontamination.words(said(seed, 18)) if w in index.number})
        scores = np.zeros(300)
        for t in terms:
            scores[index.lists[t].items] += index.lists[t].shares
        assert index.search(terms, 0.3) == [i for i in range(300) if scores[i] >= 0.3]


def test_classifiers_learn_and_take_odd_texts(spark):
    good, bad = [said(i, 60) for i in range(200)], [said(i, 60).replace(" ", "%% ").upper() for i in range(200, 400)]
    model = compression_quality.fit_local(good[:150], bad[:150], 0.5)
    rows = [*enumerate(good[150:] + bad[150:]), (None, None), (-1, ""), (-2, "?")]
    got = compression_quality.score(table(spark, rows), model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(rows)
    assert np.mean([(r.score >= 0.5) == (r.row.doc_id < 50) for r in got[:100]]) > 0.95

    toxic = [f"{said(i, 40)} grobian {said(-i, 9)} grobianly" for i in range(150)]
    clean = [said(1000 + i, 50) for i in range(800)]
    model = pu_toxicity.fit_local(toxic[:100], clean[:700] + toxic[100:125], 0.05)
    got = pu_toxicity.score(table(spark, [*enumerate(toxic[125:] + clean[700:]), (None, None), (-1, "")]), model).collect()
    assert [r.score >= 0.5 for r in got] == [True] * 25 + [False] * 102


def test_personal_data(spark):
    text = "Call +1 (499) 555-6503 or mail a.b@c.example.org, 10.0.0.1 not 10.0.0.256. Card 4111 1111 1111 1111 not 4111 1111 1111 1112."
    assert [(text[s:e], k) for s, e, k in skip_chain_pii.base_spans(text)] == [
        ("+1 (499) 555-6503", "phone"), ("a.b@c.example.org", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card"),
    ]
    repeated = [f"Ring +1 499 555 {n} now. Again: +1 499 555 {n}. Order {n}1234567 is late" for n in range(1000, 1400)]
    field = skip_chain_pii.fit_local(repeated)
    again = "Ring +1 499 555 6503 today, that is 1 499 555 6503, for order 82651234567"
    docs = [(1, again), (2, None), (3, ""), (4, "order 82651234567"), (5, text)]
    got = {r.row.doc_id: r for r in skip_chain_pii.find(table(spark, docs), field).collect()}
    assert [(again[s.start : s.end], s.kind) for s in got[1].spans] == [("+1 499 555 6503", "phone"), ("1 499 555 6503", "phone")]
    assert len(got[1].base) == 1 and got[2].spans == got[3].spans == got[4].spans == [] and len(got[5].spans) == 4
    hidden = {r.doc_id: r.text for r in skip_chain_pii.masked(table(spark, docs), field).collect()}
    assert hidden[1] == "Ring <phone> today, that is <phone>, for order 82651234567" and hidden[2] is None


def test_local_forms_of_known_numbers_are_found():
    # Made-up phone and order numbers.
    texts = [f"Ring +1 499 555 {n}, again +1 499 555 {n}. Here 555-{n}. Order {n}123 is late" for n in range(1000, 1400)]
    field = skip_chain_pii.fit_local(texts)
    text = "Dial 555-6503, 555 6503 or 9555-6503. From abroad +1 499 955 56503, then 5556503; not 555-6504."
    spans = skip_chain_pii.all_spans(text, field, skip_chain_pii.base_spans(text))
    assert [text[s:e] for s, e, _ in spans] == ["555-6503", "555 6503", "9555-6503", "+1 499 955 56503", "5556503"]
    assert {kind for _, _, kind in spans} == {"phone"}


def test_nearest_vectors(spark):
    x = np.random.default_rng(1).normal(size=(800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [1.0]), (5, x[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hamming_search.nearest(df, F.col("vec_id") % 100 == 0).collect()
    found = {q: {r.vec_id for r in got if r.query_id == q} for q in range(0, 800, 100)}
    recall = []
    for q in found:
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        recall.append(len(found[q] & set(np.argsort(distance)[:10].tolist())) / 10)
    assert len(got) == 80 and np.mean(recall) >= 0.9
    few = hamming_search.nearest(df.where("vec_id in (0, 1, 2, 901)"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and hamming_search.nearest(df.where("false"), F.col("vec_id") == 0).count() == 0


def test_repeated_vectors_take_one_place(spark):
    x = np.random.default_rng(8).normal(size=(60, 8))
    x[1] = x[0] + 1e-3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1, x[1].tolist())] * 30
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    far = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
    for is_query in (F.col("vec_id") == 0, F.col("vec_id") < 5):
        got = hamming_search.nearest(df, is_query, k=10).where("query_id = 0").orderBy("rank").collect()
        assert [r.vec_id for r in got] == np.argsort(far)[1:11].tolist()


def test_host_verdicts(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = [
        (1, "http://Good.org/a", link("friend.net")), (2, "http://friend.net/", None), (3, "http://bad.com/de/1", None),
        (4, "http://fan.net/1?q", link("bad.com")), (5, None, None), (6, "no scheme", link("bad.com")), (7, "http://bad.com/fr", ""), (8, "http://good.org", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in host_trust.judge(df, {"org/": "allow", "com/de/": "block"}).collect()}
    assert got == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
        4: ("fan.net", "/1", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("bad.com", "/fr", None, "block"),
        8: ("good.org", "", None, "allow"),
    }


def test_distrust_reaches_far_hosts(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">x</a>') for i in range(1, 26)] + [(0, "http://h0.net/", None)]
    df = spark.createDataFrame([*pages, (99, "http://apart.net/", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge(df, {"h0.net/": "block"}).collect()}
    assert got.pop(99) == "allow" and set(got.values()) == {"block"}


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).where("false")
    assert repeated_passages.without_repeats(none).count() == minmax_dedup.near_duplicates(none).count() == 0
    assert skip_chain_pii.find(none, skip_chain_pii.fit(none)).count() == 0
    labelled = none.withColumn("label", F.lit(1))
    assert compression_quality.score(none, compression_quality.fit(labelled)).count() == 0
    assert pu_toxicity.score(none, pu_toxicity.fit(labelled, none)).count() == 0
