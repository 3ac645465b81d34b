"""Findings over every line that uses an action, not only the first one of its file."""

from __future__ import annotations

from driftcheck.operators import attribution, findings
from driftcheck.plans import findings as plans
from tests.conftest import rows_of


def test_old_version_below_a_newer_one_is_reported(spark):
    references = spark.createDataFrame(
        [("o/r", "ci.yml", "a/b@v4", None), ("o/r", "ci.yml", "a/b@v2", None), ("o/r", "ci.yml", "a/b@v2", None)],
        "repo_full_name string, path string, action_raw string, error string",
    )
    lines = spark.createDataFrame(
        [("o/r", "ci.yml", 3, "a/b", "v4"), ("o/r", "ci.yml", 5, "a/b", "v2"), ("o/r", "ci.yml", 7, "c/d", "v1"), ("o/r", "x.yml", 5, "a/b", "v2")],
        "repo_full_name string, path string, line_number int, action_name string, action_version string",
    )
    catalogue = spark.createDataFrame(
        [("B", "a", "b", 1, "v4.1.0", "v4")],
        "name string, owner string, repo string, stars int, latest_version string, latest_major_version string",
    )
    found = findings.find_outdated(attribution.referenced_lines(references, lines), catalogue)
    assert rows_of(found, ["line_number", "action_version", "is_outdated"]) == [(3, "v4", False), (5, "v2", True)]


def test_findings_of_first_lines_are_among_them(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    every, first = plans.find_outdated_all_lines_job(spark, root), plans.find_outdated_actions_job(spark, root)
    assert set(rows_of(first)) < set(rows_of(every, first.columns))
