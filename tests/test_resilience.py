"""Late and reordered arrivals, changed eligibility, restarted streams and hostile files lose no data."""

from __future__ import annotations

import datetime as dt
import time

import pytest
import yaml

from driftcheck.operators.extract import INVALID_YAML, references_of
from driftcheck.operators.tables import read_table
from driftcheck.plans import corpus
from driftcheck.plans.audit import Audit
from driftcheck.streaming import latest, scan
from tests.conftest import rows_of


@pytest.mark.parametrize("fast", [False, True])
def test_deep_nesting_and_lone_surrogates_are_reported(fast):
    # Both texts are made up to break a loader.
    assert references_of("[" * 100_000 + "]" * 100_000, fast) == [(None, None, None, INVALID_YAML)]
    surrogate = 'jobs: {a: {steps: [{uses: "x/\\ud800@v1"}]}}'
    assert references_of(surrogate, fast) == [(None, None, None, INVALID_YAML)]
    assert references_of("jobs: {a: {steps: [{uses: x/y@v1}]}}", fast) == [("a", 0, "x/y@v1", None)]


@pytest.mark.parametrize("fast", [False, True])
def test_hostile_files_end_quickly_and_leave_the_others(fast):
    # Made up to break a loader or to keep it busy.
    uses = "jobs: {a: {steps: [{uses: x/y@v1}]}}"
    merges = "a0: &a0 {k: 1}\n" + "".join(f"a{i}: &a{i}\n  <<: [{', '.join([f'*a{i - 1}'] * 9)}]\n" for i in range(1, 40)) + uses
    copies = f"a: &a {{{', '.join(f'k{i}: 1' for i in range(3000))}}}\nb: [{', '.join(['{<<: *a}'] * 3000)}]\n{uses}"
    broken = [(None, None, None, INVALID_YAML)]
    cases = [("? a\n: " + "- " * 100_000, broken), ("x: 1\r" + "- " * 100_000, broken), (copies, broken), (merges, [("a", 0, "x/y@v1", None)])]
    for text, expected in cases:
        start = time.monotonic()
        assert references_of(text, fast) == expected
        assert time.monotonic() - start < 3


def test_merge_keys_follow_the_safe_loader():
    text = """
a: &a {uses: x/y@v1, n: 1}
jobs: {j: {steps: [{<<: *a, n: 2}, {<<: [*a, {uses: q/r@v2, m: 3}]}, {uses: s/t@v1, <<: *a}]}}
"""
    steps = yaml.safe_load(text)["jobs"]["j"]["steps"]
    assert [r[2] for r in references_of(text, True)] == [s["uses"] for s in steps] == ["x/y@v1", "x/y@v1", "s/t@v1"]


def test_rescan_takes_late_files_and_follows_eligibility(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    full = Audit(spark, root)
    files, pages = full.table("workflow_files"), full.table("repo_pages")
    half = files.where("crc32(cast(path as binary)) % 2 = 0")  # the rest lands later with equal and older times
    some = pages.where("page = 1")
    corpus.rescan(Audit(spark, root, overrides={"workflow_files": half, "repo_pages": some}), str(tmp_path))
    expected = rows_of(corpus.scan_repositories_job(spark, root))
    assert rows_of(corpus.rescan(full, str(tmp_path))) == expected
    fewer = Audit(spark, root, overrides={"repo_pages": some})
    names = {r[0] for r in fewer.eligible.select("repo_full_name").collect()}
    assert rows_of(corpus.rescan(fewer, str(tmp_path))) == [r for r in expected if r[0] in names]


def test_a_new_checkpoint_does_not_repeat_batch_numbers(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    audit = Audit(spark, root)
    files, details = audit.table("workflow_files"), audit.table("pr_details")
    for wave in (0, 1):
        for name, table in (("files", files), ("details", details)):
            part = table.where(f"pmod(xxhash64(fetched_at), 2) = {wave}")
            part.write.parquet(str(tmp_path / f"{name}-{wave}"))
        scan.start(spark, str(tmp_path / f"files-{wave}"), str(tmp_path / "out"), str(tmp_path / f"c{wave}")).awaitTermination()
        latest.start(
            spark, str(tmp_path / f"details-{wave}"), details.schema, ["owner", "repo", "number"],
            str(tmp_path / "state"), str(tmp_path / f"d{wave}"),
        ).awaitTermination()
    assert rows_of(scan.current_usage(spark, str(tmp_path / "out"), audit.eligible)) == rows_of(audit.usage)
    keys = latest.state(spark, str(tmp_path / "state"), details.schema).select("owner", "repo", "number")
    assert rows_of(keys) == rows_of(details.select("owner", "repo", "number").distinct())
