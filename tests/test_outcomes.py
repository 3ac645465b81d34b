"""Recorded outcomes stop a second run from proposing finished repositories again."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import proposals, tables
from driftcheck.plans import changes
from driftcheck.plans.audit import Audit


def test_rerun_after_recorded_outcomes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    store = tempfile.mkdtemp(prefix="outcomes-")
    audit = Audit(spark, root)
    first = changes.create_prs(audit, store, "bump")
    outcomes = {r.repo_full_name: r.outcome for r in first.collect()}
    assert set(outcomes.values()) <= set(proposals.OUTCOMES) and "proposed" in outcomes.values()

    with_receipt = {r.repo_full_name for r in proposals.receipts(audit.table("review_log")).collect()}
    open_again = {repo for repo, outcome in outcomes.items() if outcome == "proposed" and repo not in with_receipt}

    excluded = tables.read_table(spark, f"{store}/exclusions", schemas.EXCLUSIONS)
    second = changes.proposals_of(audit, "bump", queue=audit.queue_with(excluded))
    assert sorted(tuple(r) for r in audit.queue_after(excluded).collect()) == sorted(
        tuple(r) for r in audit.queue_with(excluded).collect()
    )
    again = {r.repo_full_name: r for r in second.collect()}
    assert set(again) == open_again
    assert all(r.outcome == "proposed" for r in again.values())

    rerun = {r.repo_full_name: r for r in changes.rerun_after_outcomes(spark, root).collect()}
    assert set(rerun) == open_again
    firsts = {r.repo_full_name: r for r in first.collect()}
    for repo, row in rerun.items():
        assert (row.branch_name, row.base_branch, row.title, row.commit_message) == (
            firsts[repo].branch_name, firsts[repo].base_branch, firsts[repo].title, firsts[repo].commit_message
        )

    ledger = tables.read_table(spark, f"{store}/ledger", schemas.LEDGER)
    assert ledger.groupBy("pr_url").count().where(F.col("count") > 1).count() == 0
    receipts_of_proposed = {
        repo for repo, outcome in outcomes.items() if outcome == "proposed" and repo in with_receipt
    }
    in_ledger = {r.repo_full_name for r in ledger.collect()}
    assert receipts_of_proposed <= in_ledger
