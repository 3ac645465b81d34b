"""Jobs around sending changes: pull requests against today's branches, a check of all rewrites, and reopened repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcheck.operators import findings, ledger_ops, proposals, rewrite, submissions, tables
from driftcheck.operators.sizing import join_small
from driftcheck.plans.audit import Audit
from driftcheck.plans.changes import patches_of, proposals_of
from driftcheck.session import run_dir
from driftcheck.sources import corpus, ledger


def prepare_submissions(audit: Audit, store: str, mode: str = rewrite.BUMP, login: str = proposals.DEFAULT_OWN_LOGINS[0]) -> DataFrame:
    """Write the pull requests of an unattended run to ``submissions`` and those of unusable repositories to ``held_back``."""
    planned = proposals_of(audit, mode, interactive=False)
    tables.replace_snapshot(submissions.submissions(planned, audit.table("repo_details"), login), f"{store}/prepared")
    ready = tables.read_table(audit.spark, f"{store}/prepared")
    tables.replace_snapshot(ready.where("held_back is null").drop("held_back"), f"{store}/submissions")
    tables.replace_snapshot(ready.where("held_back is not null").select("repo_full_name", F.col("held_back").alias("reason")), f"{store}/held_back")
    return tables.read_table(audit.spark, f"{store}/submissions")


def prepare_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    """The pull request of each repository with outdated actions, ready to send."""
    return prepare_submissions(Audit(spark, root), run_dir(spark, "submissions"))


def verify_rewrites(audit: Audit, store: str, literal: bool = True) -> DataFrame:
    """Every line that a version bump alters, with its problem; files with a problem go to ``held_back``."""
    tables.replace_snapshot(audit.queue, f"{store}/queue")
    queue = tables.read_table(audit.spark, f"{store}/queue")
    tables.replace_snapshot(patches_of(audit, rewrite.BUMP, literal, queue), f"{store}/patches")
    patches = tables.read_table(audit.spark, f"{store}/patches")
    changed = patches.where("changed").select(*corpus.FILE_KEY)
    files = corpus.read_workflow_files(join_small(audit.files, changed, corpus.FILE_KEY, "left_semi"))
    checked = submissions.verify_rewrites(submissions.altered_lines(patches, files), queue, audit.tags)
    tables.replace_snapshot(checked, f"{store}/altered_lines")
    checked = tables.read_table(audit.spark, f"{store}/altered_lines")
    bad = checked.where("problem is not null").select(*corpus.FILE_KEY).distinct()
    tables.replace_snapshot(patches.join(bad, corpus.FILE_KEY, "left_semi"), f"{store}/held_back")
    return checked


def verify_rewrites_job(spark: SparkSession, root: str, literal: bool = True) -> DataFrame:
    """Last check before changes are sent: whether every altered line was planned and its new version exists."""
    return verify_rewrites(Audit(spark, root), run_dir(spark, "verify-rewrites"), literal)


def reopen_repositories(audit: Audit, store: str) -> DataFrame:
    """Handled repositories whose last update was merged but which are outdated again; ``exclusions`` is written without them."""
    lines = ledger.parse_ledger(audit.table("tracker_lines"))
    status = ledger_ops.refresh_ledger(lines, audit.table("pr_details")).select("line_no", "new_status")
    name = F.concat("owner", F.lit("/"), "repo")
    last_first = Window.partitionBy("repo_full_name").orderBy(F.desc_nulls_last("date"), F.desc("line_no"))
    recorded = lines.select(name.alias("repo_full_name"), "date", "line_no", "pr_url").withColumn("turn", F.row_number().over(last_first))
    merged = recorded.where("turn = 1").join(status, "line_no").where("new_status = 'merged'").select("repo_full_name", "pr_url")
    outdated = findings.apply_policy(audit.findings).groupBy("repo_full_name").agg(
        F.count("*").alias("n_outdated"), F.count_distinct("path").alias("n_files")
    )
    handled = ledger_ops.insert_ledger_exclusions(audit.exclusions, lines, audit.as_of)
    found = handled.join(merged, "repo_full_name").join(outdated, "repo_full_name")
    tables.replace_snapshot(found.select("repo_full_name", "excluded_at", "pr_url", "n_outdated", "n_files"), f"{store}/reopened")
    reopened = tables.read_table(audit.spark, f"{store}/reopened")
    tables.replace_snapshot(handled.join(reopened, "repo_full_name", "left_anti"), f"{store}/exclusions")
    return reopened


def reopen_repositories_job(spark: SparkSession, root: str) -> DataFrame:
    """Repositories to take off the exclusions: their update was merged, but they use outdated actions again."""
    return reopen_repositories(Audit(spark, root), run_dir(spark, "reopen"))
