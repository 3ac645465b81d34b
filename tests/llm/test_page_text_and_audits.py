"""Main texts, filter audits and dataset proofs against direct restatements.  All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import re
import time

import pytest
from pyspark.sql import functions as F

from driftcheck.llm import filter_audit, main_text, merkle_manifest
from driftcheck.llm.html_dom import read

PAGE = (
    "<html><body><div class=brand>Acme Times</div><div class=topics><a href=/a>Topic {0}</a> <a href=/b>More</a></div>"
    "<div class=story><h2><a href=/t>Title {0} &amp; more</a></h2><p>Words {0} of  a\n story<br>that differs.<p>Read our rules.</p>"
    "<p>End {0}</div><div class=side-comments><p>First {0}!</p></div><div class=legal>All rights reserved</div>"
)


def test_constant_texts_and_link_lists_are_template(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(i), "t") for i in range(9)]
    rows += [(20, None, "<p>alone", "t"), (21, "http://h.example/q", None, "t"), (22, "no address", "", "t"), (1, *rows[1][1:])]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = sorted((r.row.page_id, r.text) for r in got)
    story = [(i, f"Title {i} & more\nWords {i} of a story that differs.\nEnd {i}") for i in range(9)]
    assert texts == sorted([*story, story[1], (20, "alone"), (21, ""), (22, "")])


def test_copies_of_an_article_are_no_template(spark):
    page = "<title>x</title><nav>Menu</nav><article><h1>One</h1><p>The same words everywhere.</article><footer>{}</footer>"
    rows = [(i, "http://h.example/", page.format(i)) for i in range(8)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in got.collect()} == {"One\nThe same words everywhere."}
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<", '<p class="', "<script>", "<div>", "</p><div>", "<li>", "<a b=", "<td><table>"])
def test_broken_pages_are_read_in_linear_time(piece):
    start = time.monotonic()
    read("<p>x" + piece * 50_000)
    assert time.monotonic() - start < 10


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


FAILS = {
    "A": lambda t: len(words(t)) < 200,
    "B": lambda t: 100 * len(set(words(t))) < 50 * len(words(t)),
    "C": lambda t: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
    "D": lambda t: bool(re.search(r"[#$%&*|]", t)),
}


def test_filter_audit_equals_applying_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(210))
    texts = [None, "", "a b", "a b", long, long, long + " #", long.upper(), "a " * 300, "\x0b" + long + "\x1c", long, "é" * 99 + "XX"]
    rows = [(i, t, "xyz"[i % 3] if i % 4 else None, "c") for i, t in enumerate(texts)]
    rows += [rows[5], (None, long, "x", "c"), (None, "a b", "x", "c")]
    labels = [(4, 1, 0), (5, 1, 1), (5, 1, 1), (8, None, 1), (99, 1, 1)]
    first: dict = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, source, _ in rows:
        failed = {k for k, test in FAILS.items() if test(text or "")} | ({"E"} if i is not None and i > first[text or ""] else set())
        docs.append((source or "", failed, i in (4, 5), i in (5, 8)))
    expected, total = {}, {}
    for part, order in itertools.product({d[0] for d in docs}, itertools.permutations("ABCDE")):
        left, gone = [d for d in docs if d[0] == part], []
        only = lambda f: sum(d[0] == part and d[1] == {f} for d in docs)
        for step, f in enumerate(order, 1):
            out, again = [d for d in left if f in d[1]], sum(f in d[1] for d in gone)
            left, gone = [d for d in left if f not in d[1]], gone + out
            total[part, f] = total.get((part, f), 0) + len(out)
            expected[part, "".join(order), step] = (len(left), len(out), again, only(f), sum(d[2] for d in out), sum(d[3] for d in out))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(documents, marks).collect()}
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit(documents.limit(0), marks).count() == 0


def direct_proofs(leaves):
    """Root and proofs of a list of digests, level by level."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = leaves[place // 8 * 8 : place // 8 * 8 + 8]
            proofs[i].append("".join(run[: place % 8]) + ":" + "".join(run[place % 8 + 1 :]))
            at[i] = place // 8
        leaves = [hashlib.sha256("".join(leaves[i : i + 8]).encode()).hexdigest() for i in range(0, len(leaves), 8)]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", [1, 5])
def test_manifest_equals_direct_trees(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    sizes = {None: 1, "": 9, "a": 75, "b": 8, "é": 2}
    rows = [(i, group, f"{group}{i}", "p") for group, n in sizes.items() for i in range(n)] + [(None, "a", None, "p"), (3, "a", "a3", "p")]
    table = spark.createDataFrame(rows, "id long, part string, text string, proof string")
    leaves = table.select("*", merkle_manifest.digest_of(F.col("id"), F.col("text")).alias("leaf"))
    got = merkle_manifest.manifest(leaves, "part", ["id"])
    held = got.select("row.part", "row.id", "row.leaf", "subroot", "root", "proof", merkle_manifest.fold(F.col("row.leaf"), F.col("proof")).alias("f")).collect()

    def leaf(i, text):
        parts = [f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in (i, text)]
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    groups = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0])) for g in sizes}
    trees = {g: direct_proofs([leaf(r[0], r[2]) for r in members]) for g, members in groups.items()}
    root, above = direct_proofs([trees[g][0] for g in sizes])
    expected = [
        (g, r[0], leaf(r[0], r[2]), trees[g][0], root, ",".join(proof + above[k]), root)
        for k, g in enumerate(sizes)
        for r, proof in zip(groups[g], trees[g][1])
    ]
    assert sorted(map(tuple, held), key=repr) == sorted(expected, key=repr)
    assert merkle_manifest.manifest(leaves.limit(0), "part", ["id"]).count() == 0
