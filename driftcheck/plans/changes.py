"""Change queries: rewritten files, competing PRs, proposals and recorded outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import proposals, rewrite, tables
from driftcheck.operators.sizing import join_small
from driftcheck.plans.audit import Audit
from driftcheck.session import run_dir
from driftcheck.sources import corpus, ledger, pulls

log = logging.getLogger("driftcheck")


def patches_of(audit: Audit, mode: str, literal: bool = False, queue: DataFrame | None = None) -> DataFrame:
    """Patches of one mode for the queue (the audit's own by default).

    Only landed rows of files with a queued mention are read and shuffled:
    the file keys are applied to the raw rows, before the latest fetch is
    picked, so every fetch of those files is still considered.
    """
    q = audit.queue if queue is None else queue
    keys = q.select(*corpus.FILE_KEY).distinct()
    files = join_small(audit.files, keys, corpus.FILE_KEY, "left_semi")
    return rewrite.rewrite_files(corpus.read_workflow_files(files), q, mode, literal)


def bump_versions(spark: SparkSession, root: str, literal: bool = False) -> DataFrame:
    """Rewrite affected workflow files so queued outdated references use the full latest tag."""
    return _stored_patches(Audit(spark, root), rewrite.BUMP, literal)


def pin_to_sha(spark: SparkSession, root: str, literal: bool = False) -> DataFrame:
    """Rewrite affected workflow files so queued outdated references are pinned to commit SHAs."""
    return _stored_patches(Audit(spark, root), rewrite.PIN, literal)


def _stored_patches(audit: Audit, mode: str, literal: bool) -> DataFrame:
    store = run_dir(audit.spark, f"patches-{mode}")
    tables.replace_snapshot(patches_of(audit, mode, literal), f"{store}/patches")
    return tables.read_table(audit.spark, f"{store}/patches")


def modified_files(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, the sorted set of files a bump rewrite really changed."""
    return rewrite.modified_files(patches_of(Audit(spark, root), rewrite.BUMP))


def group_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Each queued repository's mentions as one ordered batch."""
    return proposals.group_mentions(Audit(spark, root).queue)


def change_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and mode, the change title, description and commit message."""
    return proposals.change_summaries(proposals.group_mentions(Audit(spark, root).queue))


def workflow_prs_of(audit: Audit) -> DataFrame:
    return pulls.workflow_pull_requests(audit.table("open_prs"), audit.table("pr_files"))


def workflow_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open pull requests and the workflow files each one changes."""
    return workflow_prs_of(Audit(spark, root))


def open_pr_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per repository with landed open-PR lists: open PRs and workflow PRs."""
    a = Audit(spark, root)
    return pulls.open_pr_counts(a.table("open_prs"), a.table("pr_files"))


def drop_competing(spark: SparkSession, root: str) -> DataFrame:
    """Per queued repository, whether an open workflow PR competes with a bump or a pin."""
    a = Audit(spark, root)
    return proposals.drop_competing(a.queued_repositories, workflow_prs_of(a))


def proposals_of(
    audit: Audit,
    mode: str,
    queue: DataFrame | None = None,
    patches: DataFrame | None = None,
    interactive: bool = True,
) -> DataFrame:
    """plan_proposals for one mode over a queue (the audit's own by default)."""
    q = audit.queue if queue is None else queue
    p = patches if patches is not None else patches_of(audit, mode, queue=q)
    queued = q.select("repo_full_name").distinct()
    competition = proposals.drop_competing(queued, workflow_prs_of(audit))
    summaries = proposals.change_summaries(proposals.group_mentions(q), (mode,))
    return proposals.plan_proposals(
        queued, p, competition, summaries, audit.repositories, audit.table("review_log"), mode, audit.as_of, interactive
    )


def plan_proposals(spark: SparkSession, root: str, mode: str = rewrite.BUMP, interactive: bool = True) -> DataFrame:
    """One outcome per queued repository: no change, competing PR, declined (only if ``interactive``) or proposed."""
    a = Audit(spark, root)
    store = run_dir(spark, f"proposals-{mode}")
    tables.replace_snapshot(proposals_of(a, mode, interactive=interactive), f"{store}/proposals")
    return tables.read_table(spark, f"{store}/proposals")


def stored_exclusions(audit: Audit, store: str) -> DataFrame | None:
    """The landed exclusions with those that earlier runs recorded in ``store``; None before the first run."""
    stored = tables.read_table(audit.spark, f"{store}/exclusions", schemas.EXCLUSIONS)
    if stored is None:
        return None
    return tables.insert_set(audit.exclusions.select(*stored.columns), stored, ["repo_full_name"])


def record(audit: Audit, store: str, planned: DataFrame) -> DataFrame:
    """Add what follows from planned changes to the store's exclusions and ledger; returns the exclusions.

    Finished repositories join the exclusions; receipts of proposed changes
    replace ledger rows with the same pr_url.  Both tables start from the
    landed ones and only grow: rows of earlier runs stay.
    """
    spark, review_log = audit.spark, audit.table("review_log")
    prior = stored_exclusions(audit, store)
    exclusions = proposals.record_outcomes(planned, audit.exclusions if prior is None else prior, review_log, audit.as_of)
    tables.replace_snapshot(exclusions, f"{store}/exclusions")
    submitted = proposals.receipts(review_log).join(
        planned.where(F.col("outcome") == "proposed").select("repo_full_name"), "repo_full_name", "left_semi"
    )
    current = ledger.ledger_table(ledger.parse_ledger(audit.table("tracker_lines")))
    stored = tables.read_table(spark, f"{store}/ledger", schemas.LEDGER)
    if stored is not None:
        current = tables.insert_set(stored.select(*current.columns), current, ["pr_url"])
    tables.replace_snapshot(tables.upsert(current, submitted.select(*current.columns), ["pr_url"]), f"{store}/ledger")
    return tables.read_table(spark, f"{store}/exclusions")


def create_prs(audit: Audit, store: str, mode: str, interactive: bool = True) -> DataFrame:
    """Plan the changes of one mode and record what follows; returns the proposals.

    Writes patches, proposals, exclusions and the ledger as new snapshots
    under ``store``.  A rerun on the same store reads its exclusions, so it
    proposes nothing for finished repositories.  Without ``interactive`` no
    confirmation is needed.
    """
    spark = audit.spark
    recorded = stored_exclusions(audit, store)
    queue = audit.queue if recorded is None else audit.queue_after(recorded)
    tables.replace_snapshot(patches_of(audit, mode, queue=queue), f"{store}/patches")
    patches = tables.read_table(spark, f"{store}/patches")
    planned = proposals_of(audit, mode, queue=queue, patches=patches, interactive=interactive)
    tables.replace_snapshot(planned, f"{store}/proposals")
    planned = tables.read_table(spark, f"{store}/proposals")
    record(audit, store, planned)
    log.info("%s proposals: %s", mode, {r["outcome"]: r["n"] for r in planned.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()})
    return planned


def create_prs_bump_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan version-bump changes per repository, with checks, outcomes and state updates."""
    return create_prs(Audit(spark, root), run_dir(spark, "create-prs-bump"), rewrite.BUMP)


def create_prs_pin_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan SHA-pinning changes per repository, with checks, outcomes and state updates."""
    return create_prs(Audit(spark, root), run_dir(spark, "create-prs-pin"), rewrite.PIN)


def record_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Exclusions after a bump run: prior entries plus every finished repository.

    The ledger, with the submitted changes' receipts, is written beside them.
    """
    store = run_dir(spark, "outcomes")
    return record(Audit(spark, root), store, plan_proposals(spark, root))


def rerun_after_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The bump plan run again after outcomes were recorded: only repositories left open come back."""
    a = Audit(spark, root)
    store = run_dir(spark, "rerun")
    first = proposals_of(a, rewrite.BUMP)
    tables.replace_snapshot(first, f"{store}/first_proposals")
    first = tables.read_table(spark, f"{store}/first_proposals")
    recorded = proposals.record_outcomes(first, a.exclusions, a.table("review_log"), a.as_of)
    tables.replace_snapshot(recorded.select(*[f.name for f in schemas.EXCLUSIONS.fields]), f"{store}/exclusions")
    exclusions = tables.read_table(spark, f"{store}/exclusions", schemas.EXCLUSIONS)
    return proposals_of(a, rewrite.BUMP, queue=a.queue_after(exclusions))


def template_fill_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each proposed repository's PR template paired with its change description."""
    a = Audit(spark, root)
    templates = corpus.find_pr_templates(a.files)
    return proposals.template_fill_inputs(proposals_of(a, rewrite.BUMP), templates)
