"""Hand-written cases for the audit rules, on small rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcheck.functions.versions import catalogue_major, is_comparable, is_major_outdated
from driftcheck.operators import attribution, extract, rewrite, scan
from driftcheck.operators.proposals import BUMP, PIN, competing_title
from driftcheck.sources import corpus
from tests.conftest import rows_of

T0 = dt.datetime(2025, 9, 1)

WORKFLOW = "\n".join(
    [
        "on: push",
        "jobs:",
        "  build:",
        "    steps:",
        "      - uses: acme/checkout@v4",
        "      - uses: acme/checkout@v2",
        "      # - uses: acme/cache@v1",
        "      - uses: acme/cache@v3",
        '      - uses: "acme/quoted@v1"',
        "      - uses: acme/scan/init@v2",
        "      - uses: ./local",
        "      # - uses: acme/ghost@v1",
        "  call:",
        "    uses: acme/ci/.github/workflows/x.yml@v1",
        "",
    ]
)


def files_df(spark, rows):
    """Landed file rows: (repo, path, content bytes or None, fetched_at)."""
    return spark.createDataFrame(
        [(r, p, c, t, "sha") for r, p, c, t in rows],
        "repo_full_name string, path string, content binary, fetched_at timestamp_ntz, blob_sha string",
    )


def usage_of(spark, rows, fast=True):
    current = corpus.read_workflow_files(files_df(spark, rows))
    refs = extract.extract_references(current, fast)
    lines = scan.scan_reference_lines(current)
    return refs, lines, attribution.usage_first_match(refs, lines)


@pytest.mark.parametrize("fast", [True, False])
def test_first_match_attribution(spark, fast):
    _, _, usage = usage_of(spark, [("o/r", ".github/workflows/ci.yml", WORKFLOW.encode(), T0)], fast)
    got = rows_of(usage, ["action_raw", "action_name", "action_version", "line_number"])
    unknown = ("Unknown", "Unknown", -1)
    assert got == sorted(
        [
            ("acme/checkout@v4", "acme/checkout", "v4", 5),
            ("acme/checkout@v2", "acme/checkout", "v4", 5),
            ("acme/cache@v3", "acme/cache", "v1", 7),
            ("acme/quoted@v1", *unknown),
            ("acme/scan/init@v2", *unknown),
            ("./local", *unknown),
            ("acme/ci/.github/workflows/x.yml@v1", *unknown),
        ],
        key=repr,
    )


def test_all_matches(spark):
    refs, lines, _ = usage_of(spark, [("o/r", "a.yml", WORKFLOW.encode(), T0)])
    got = rows_of(attribution.usage_all_matches(refs, lines), ["action_raw", "line_number"])
    assert got == sorted(
        [("acme/checkout@v4", 5), ("acme/checkout@v4", 6), ("acme/checkout@v2", 5), ("acme/checkout@v2", 6),
         ("acme/cache@v3", 7), ("acme/cache@v3", 8)],
        key=repr,
    )


def test_odd_files(spark):
    rows = [
        ("o/r", "bad.yml", b"jobs: [unclosed\n", T0),
        ("o/r", "list.yml", b"- a\n- b\n", T0),
        ("o/r", "nojobs.yml", b"on: push\n", T0),
        ("o/r", "steps.yml", b"jobs:\n  a:\n    steps: 'uses: x/y@v1'\n", T0),
        ("o/r", "nullable.yml", b"jobs:\n  a:\n    steps:\n      - uses: x/y@v1\n      - uses:\n      - uses: x/z@v1\n", T0),
        ("o/r", "alias.yml", b"jobs:\n  a:\n    steps:\n      - &s {uses: x/y@v2}\n      - *s\n", T0),
        ("o/r", "crlf.yml", b"jobs:\r\n  a:\r\n    steps:\r\n      - uses: x/y@v3\r\n", T0),
        ("o/r", "bom.yml", "\ufeffjobs:\n  a:\n    uses: x/y@v4\n".encode(), T0),
        ("o/r", "latin1.yml", b"jobs:\n  a:\n    uses: x/y@v5 # caf\xe9\n", T0),
        ("o/r", "gone.yml", None, T0),
        ("o/r", ".github/workflows/_reuse.yml", b"jobs:\n  a:\n    uses: x/y@v6\n", T0),
        ("o/r", "upper.YML", b"jobs:\n  a:\n    uses: x/y@v7\n", T0),
        # The later fetch of a file wins even when it is unreadable.
        ("o/r", "late.yml", b"jobs:\n  a:\n    uses: x/y@v8\n", T0),
        ("o/r", "late.yml", b"\xff\xfe", T0 + dt.timedelta(days=1)),
    ]
    refs, lines, usage = usage_of(spark, rows)
    got = rows_of(refs, ["path", "job_id", "step_index", "action_raw", "error"])
    assert got == sorted(
        [
            ("nullable.yml", "a", 0, "x/y@v1", None),
            ("nullable.yml", None, None, None, "non_string_uses"),
            ("alias.yml", "a", 0, "x/y@v2", None),
            ("alias.yml", "a", 1, "x/y@v2", None),
            ("crlf.yml", "a", 0, "x/y@v3", None),
            ("bom.yml", "a", None, "x/y@v4", None),
            (".github/workflows/_reuse.yml", "a", None, "x/y@v6", None),
        ],
        key=repr,
    )
    crlf = [r for r in usage.collect() if r.path == "crlf.yml"]
    assert [(r.action_version, r.line_number) for r in crlf] == [("v3", 4)]
    skipped = rows_of(corpus.skipped_workflow_files(files_df(spark, rows)), ["path", "reason"])
    assert skipped == sorted([("latin1.yml", "not_utf8"), ("gone.yml", "null_content"), ("late.yml", "not_utf8")], key=repr)


def test_line_breaks_follow_splitlines(spark):
    text = "a\r\nb\x1cc\u2028d\x85e\x0bf\x0cuses: o/r@v1\n"
    rows = [("o/r", "x.yml", text.encode(), T0)]
    lines = scan.scan_reference_lines(corpus.read_workflow_files(files_df(spark, rows)))
    assert [r.line_number for r in lines.collect()] == [7]
    assert text.splitlines()[6] == "uses: o/r@v1"


@pytest.mark.parametrize(
    "value, cat_major, outdated_vs_v4, comparable",
    [
        ("v3", "v3", True, True),
        ("v3.9.1", "v3", True, True),
        ("v4.0.1", "v4", False, True),
        ("v10", "v10", False, True),
        ("3.1", "v3", True, False),
        ("v2-beta", None, False, True),
        ("v2.1-beta", None, True, True),
        ("vv2", None, True, True),
        ("V3", None, False, False),
        ("main", None, False, False),
        ("", None, False, False),
        ("v1234567890123456789", "v1234567890123456789", False, True),
    ],
)
def test_versions(spark, value, cat_major, outdated_vs_v4, comparable):
    df = spark.createDataFrame([(value,)], "v string")
    row = df.select(
        catalogue_major(F.col("v")).alias("m"),
        is_major_outdated(F.col("v"), F.lit("v4")).alias("o"),
        is_comparable(F.col("v"), F.lit(3)).alias("c"),
        is_major_outdated(F.col("v"), F.lit(None).cast("string")).alias("o_null"),
    ).first()
    assert (row.m, row.o, row.c, row.o_null) == (cat_major, outdated_vs_v4, comparable, False)


def rewrite_one(spark, text, mode, literal, version="v3", line=1):
    corpus_df = spark.createDataFrame([("o/r", "w.yml", text)], "repo_full_name string, path string, content string")
    queue = spark.createDataFrame(
        [("o/r", "w.yml", line, "a/b", version, "v4.2.0", "f" * 40)],
        "repo_full_name string, path string, line_number int, action_name string, action_version string,"
        " latest_version string, commit_sha string",
    )
    return rewrite.rewrite_files(corpus_df, queue, mode, literal).first().new_content


@pytest.mark.parametrize(
    "line, literal_bump, safe_bump, literal_pin",
    [
        ("uses: a/b@v3", "uses: a/b@v4.2.0", "uses: a/b@v4.2.0", "uses: a/b@" + "f" * 40 + " #v3"),
        ("uses: a/b@v3.1", "uses: a/b@v4.2.0.1", "uses: a/b@v3.1", "uses: a/b@" + "f" * 40 + " #v3.1"),
        ("uses:  a/b@v3", "uses:  a/b@v3", "uses:  a/b@v4.2.0", "uses:  a/b@v3"),
    ],
)
def test_rewrite_modes(spark, line, literal_bump, safe_bump, literal_pin):
    text = f"steps:\n  - {line}\n"
    assert rewrite_one(spark, text, BUMP, True) == f"steps:\n  - {literal_bump}\n"
    assert rewrite_one(spark, text, BUMP, False) == f"steps:\n  - {safe_bump}\n"
    assert rewrite_one(spark, text, PIN, True) == f"steps:\n  - {literal_pin}\n"


def test_safe_pin_keeps_line_endings_and_comments(spark):
    text = "a: 1\r\n  - uses: a/b@v3 # keep\r\n  - {uses: a/b@v3, id: x}\r\nend"
    sha = "f" * 40
    assert rewrite_one(spark, text, PIN, False) == (
        f"a: 1\r\n  - uses: a/b@{sha} # keep #v3\r\n  - {{uses: a/b@{sha}, id: x}} #v3\r\nend"
    )


def test_safe_bump_is_idempotent(spark):
    text = "- uses: a/b@v3\n- uses: a/b@v3.1\n# uses: a/b@v3\n"
    once = rewrite_one(spark, text, BUMP, False)
    assert once == "- uses: a/b@v4.2.0\n- uses: a/b@v3.1\n# uses: a/b@v4.2.0\n"
    corpus_df = spark.createDataFrame([("o/r", "w.yml", once)], "repo_full_name string, path string, content string")
    lines = scan.scan_reference_lines(corpus_df)
    assert [r.action_version for r in lines.orderBy("line_number").collect()] == ["v4.2.0", "v3.1", "v4.2.0"]


@pytest.mark.parametrize(
    "title, bump, pin",
    [
        ("Bump acme/cache from 3 to 4", True, False),
        ("chore(deps): update runners", True, False),
        ("Pin actions by hash", False, True),
        ("Fix mapping shards", False, True),
        ("Version bump", False, False),
        ("  BUMP Node to 22  ", True, False),
        ("\tPin to exact versions\u3000", False, True),
    ],
)
def test_competing_titles(spark, title, bump, pin):
    row = spark.createDataFrame([(title,)], "t string").select(
        competing_title(F.col("t"), BUMP).alias("b"), competing_title(F.col("t"), PIN).alias("p")
    ).first()
    assert (row.b, row.p) == (bump, pin)


def test_all_four_outcomes(spark):
    from driftcheck.operators.proposals import plan_proposals

    queued = spark.createDataFrame([(r,) for r in "abcdef"], "repo_full_name string")
    patches = spark.createDataFrame(
        [("a", "x.yml", "t", False), ("b", "x.yml", "t", True), ("c", "x.yml", "t", True), ("d", "x.yml", "t", True),
         ("e", "x.yml", "t", True), ("f", "x.yml", "t", True)],
        "repo_full_name string, path string, new_content string, changed boolean",
    )
    competition = spark.createDataFrame(
        [(r, r == "b", False) for r in "abcdef"], "repo_full_name string, blocked_bump boolean, blocked_pin boolean"
    )
    summaries = spark.createDataFrame(
        [(r, "bump", "T", "B", "C") for r in "abcdef"],
        "repo_full_name string, mode string, title string, body string, commit_message string",
    )
    repos = spark.createDataFrame([("d", "develop"), ("e", None)], "repo_full_name string, default_branch string")
    # Made-up confirmation sessions: "Y" counts after lower-casing, " y" does not (no trimming).
    log = spark.createDataFrame(
        [("c", T0, "n", None, None, None), ("d", T0, "Y", None, None, None), ("f", T0, " y", None, None, None),
         ("c", T0 - dt.timedelta(days=1), "y", None, None, None)],
        "repo_full_name string, asked_at timestamp_ntz, answer string, pr_url string, pr_state string, branch_name string",
    )
    out = {r.repo_full_name: r for r in plan_proposals(queued, patches, competition, summaries, repos, log).collect()}
    assert {k: v.outcome for k, v in out.items()} == {
        "a": "no_change", "b": "competing_pr", "c": "declined", "d": "proposed", "e": "declined", "f": "declined"
    }
    assert out["a"].title is None and out["d"].title == "T"
    assert out["d"].base_branch == "develop" and out["e"].base_branch == "main"
    assert out["d"].branch_name == "audit/update-actions-1769904000"


def test_lines_keep_their_breaks(spark):
    import random

    from driftcheck.functions.refs import split_lines

    rng = random.Random(5)
    pieces = ["a", "uses: ", "\r", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", "\u2028", "\u2029", "\u00e9", "\U0001f600"]
    texts = ["", "\n", "\r\n\r", "a\r\r\nb"] + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", split_lines(F.col("text")).alias("lines")).collect()
    for row in rows:
        assert row.lines == (None if row.text is None else row.text.splitlines(keepends=True))


def test_plain_workflows_need_no_general_constructor(monkeypatch):
    import yaml

    def refuse(*args, **kwargs):
        raise AssertionError("general constructor")

    text = "on: push\njobs:\n  a:\n    steps: &s\n      - uses: x/y@v1\n        with: {n: 1, b: yes}\n  b:\n    steps: *s\n"
    monkeypatch.setattr(yaml.constructor.SafeConstructor, "construct_mapping", refuse)
    for fast in (False, True):
        assert extract.references_of(text, fast) == [("a", 0, "x/y@v1", None), ("b", 0, "x/y@v1", None)]
        assert extract.references_of("a: &m {b: 1}\n<<: *m\n", fast) == [(None, None, None, extract.INVALID_YAML)]


@pytest.mark.parametrize("text", ["!!map x", "!!seq {a: 1}", "? [a]\n: 1", "a: !!int x", "a: 2020-13-45", "a: !other 1"])
def test_values_that_cannot_be_made_are_invalid(text):
    assert extract.references_of(text, True) == extract.references_of(text) == [(None, None, None, extract.INVALID_YAML)]
