"""Jobs over time, across files and around submissions against direct restatements over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest
import yaml

from driftcheck.operators import file_history, tables
from driftcheck.plans import findings, history, submissions
from driftcheck.sources.releases import release_places
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def same(df, expected):
    assert rows_of(df) == sorted(set(expected), key=repr)


def plain_time(value):
    return None if pd.isna(value) else value.to_pydatetime()


def test_circles_missing_files_and_two_ways(spark, tmp_path):
    # Workflows and actions made up for the test.
    job = "jobs: {{j: {{steps: [{}]}}}}"
    composite = "runs: {{steps: [{}]}}"
    use = lambda *names: ", ".join(f"{{uses: {n}}}" for n in names)
    files = {
        ".github/workflows/a.yml": job.format(use("./far", "./one/", "./gone", "x/direct@v1")),
        "far/action.yaml": composite.format(use("./.github/workflows/b.yml")),
        "one/action.yml": composite.format(use("x/deep@v1", "./far")),
        ".github/workflows/b.yml": job.format(use("x/deep@v1", "x/last@v1", "./.github/workflows/a.yml")),
    }
    when = dt.datetime(2026, 1, 1)
    rows = [("o/r", path, bytearray(text.encode()), when, "s") for path, text in files.items()]
    schema = "repo_full_name string, path string, content binary, fetched_at timestamp_ntz, blob_sha string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "workflow_files.parquet"))
    got = {(r.path[-5:], r.action_raw): r.depth for r in history.workflow_dependencies_job(spark, str(tmp_path)).collect()}
    a = {("a.yml", "x/direct@v1"): 0, ("a.yml", "x/deep@v1"): 1, ("a.yml", "x/last@v1"): 2}
    assert got == {**a, ("b.yml", "x/deep@v1"): 0, ("b.yml", "x/last@v1"): 0, ("b.yml", "x/direct@v1"): 1}


def test_short_tags_stand_for_releases_below_them(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [("x/y", tag, day(i + 1), final) for i, (tag, final) in enumerate([("v3.1.0", True), ("v3.9.1", True), ("v30.1", True), ("v3.9.2", False), ("v4", True)])]
    places = release_places(spark.createDataFrame(rows, "action_name string, tag_name string, published_at timestamp_ntz, is_final boolean"))
    found = {r.tag: (r.published_at.day, r.place, r.exact) for r in places.collect()}
    assert found["v3"] == (2, 2, False) and found["v3.9"] == (2, 2, False) and found["v30"] == (3, 3, False) and found["v4"] == (5, 4, True)


def test_a_moved_tag_keeps_the_old_commits_major(spark):
    from driftcheck.operators.tag_history import majors_of_commits

    elements = spark.createDataFrame([("x/y", "v2", "old"), ("x/y", "v2", "new"), ("x/y", "v3.1", "new"), ("x/y", "main", "head")], "action_name string, tag string, commit_sha string")
    assert rows_of(majors_of_commits(elements)) == [("x/y", "head", None), ("x/y", "new", 3), ("x/y", "old", 2)]


def test_repeated_and_unreadable_fetches(spark):
    when = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    text = [b"uses: a/b@v1\nuses: c/d@v1", b"\xff", b"uses: a/b@v2"]
    rows = [("o/r", "w.yml", bytearray(t), at) for t, at in zip(text, when) for _ in range(2)]
    files = spark.createDataFrame(rows, "repo_full_name string, path string, content binary, fetched_at timestamp_ntz")
    known = file_history.file_versions(files)
    assert known.count() == 3 and file_history.lines_at(known, when[1]).count() == 0
    got = rows_of(file_history.reference_history(known).select("action_name", "change", "old_versions", "new_versions"))
    assert got == [("a/b", "changed", ["v1"], ["v2"]), ("c/d", "removed", ["v1"], [])]
