"""Jobs that run again on the same store go on from what they recorded."""

from __future__ import annotations

import datetime as dt
import json

from driftcheck import schemas
from driftcheck.operators import tables
from driftcheck.plans import changes, tags
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables
from driftcheck.sources import marketplace


def test_second_run_proposes_only_open_repositories(spark, data_dir, tmp_path):
    audit, store = Audit(spark, f"{data_dir}/sf0.001"), str(tmp_path / "changes")
    ledger = lambda: {r.pr_url for r in tables.read_table(spark, f"{store}/ledger", schemas.LEDGER).collect()}
    excluded = lambda: {r.repo_full_name for r in tables.read_table(spark, f"{store}/exclusions").collect()}
    first = {r.repo_full_name for r in changes.create_prs(audit, store, "bump").collect()}
    finished, recorded = excluded(), ledger()
    second = {r.repo_full_name for r in changes.create_prs(audit, store, "bump").collect()}
    assert first & finished and second == first - finished
    assert ledger() >= recorded and excluded() >= finished


def test_stored_tags_are_kept_and_their_actions_skipped(spark, data_dir, tmp_path):
    store, t = str(tmp_path / "shas"), Tables(spark, f"{data_dir}/sf0.001")
    first = tags.resolve_action_shas(t, store).collect()
    marked = [(first[0].action_name, "v0-kept", "0" * 40)]
    tables.replace_snapshot(spark.createDataFrame([*map(tuple, first), *marked], schemas.TAGS), f"{store}/tags")
    again = tags.resolve_action_shas(t, store).collect()
    assert sorted(map(tuple, again)) == sorted([*map(tuple, first), *marked])


def test_empty_latest_page_lists_nothing(spark):
    page = lambda *slugs: json.dumps({"results": [{"name": s, "slug": s} for s in slugs]})
    rows = [(1, dt.datetime(2026, 1, 1), page("a", "b")), (1, dt.datetime(2026, 1, 2), page()), (2, dt.datetime(2026, 1, 1), page("c"))]
    pages = spark.createDataFrame(rows, "page int, fetched_at timestamp_ntz, body string")
    known = spark.createDataFrame([(s, s, "o", s, 1) for s in "abc"], "slug string, name string, owner string, repo string, stars int")
    assert [r.slug for r in marketplace.top_actions(pages, known).collect()] == ["c"]


def test_no_confirmation_needed_when_not_interactive(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    asked = {r.repo_full_name: r.outcome for r in changes.plan_proposals(spark, root).collect()}
    unasked = {r.repo_full_name: r.outcome for r in changes.plan_proposals(spark, root, interactive=False).collect()}
    assert unasked == {repo: "proposed" if outcome == "declined" else outcome for repo, outcome in asked.items()}
