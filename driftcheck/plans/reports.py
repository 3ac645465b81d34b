"""Report queries over usage, findings, the queue and the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators import ledger_ops, reports
from driftcheck.plans.audit import Audit
from driftcheck.plans.tags import split_by_tags
from driftcheck.sources import ledger


def action_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per action: how widely eligible repositories use it and whether the catalogue lists it."""
    a = Audit(spark, root)
    return reports.action_adoption(a.usage, a.catalogue)


def outdated_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Per action: comparable lines lagging its latest major, and in how many repositories."""
    return reports.outdated_by_action(Audit(spark, root).findings)


def outdated_by_repository(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible repository: comparable and outdated lines, files with outdated lines, stars."""
    a = Audit(spark, root)
    return reports.outdated_by_repository(a.findings, a.repositories)


def version_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per action and detected major version: comparable lines and repositories."""
    return reports.version_spread(Audit(spark, root).usage)


def unresolved_pins(spark: SparkSession, root: str) -> DataFrame:
    """Queued outdated references whose exact tag has no known commit SHA."""
    a = Audit(spark, root)
    return reports.unresolved_pins(a.queue, a.tags)


def sha_pinned_share(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible repository, the share of located references pinned to a full commit SHA."""
    return reports.sha_pinned_share(Audit(spark, root).usage)


def approx_action_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct eligible repositories per action."""
    return reports.approx_action_reach(Audit(spark, root).usage)


def approx_heavy_actions(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-referenced actions with their reference counts."""
    return reports.approx_heavy_actions(Audit(spark, root).usage)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """The run's summary counts, one row per metric; the corpus is parsed once."""
    a = Audit(spark, root)
    split = split_by_tags(a.versioned, a.tags)
    refreshed = ledger_ops.refresh_ledger(ledger.parse_ledger(a.table("tracker_lines")), a.table("pr_details"))
    return reports.usage_counts(a.usage, a.catalogue).unionByName(reports.run_counts(
        {
            "eligible_repositories": a.eligible,
            "versioned_actions": a.versioned,
            "pending_actions": split.where(F.col("status") == "pending"),
            "skipped_actions": split.where(F.col("status") == "skipped"),
            "changed_statuses": refreshed.where(F.col("changed")),
        }
    ))


def case_mismatched_actions(spark: SparkSession, root: str) -> DataFrame:
    """Used actions the catalogue knows only under another letter case."""
    a = Audit(spark, root)
    return reports.case_mismatched_actions(a.usage, a.catalogue)


def unlocated_references(spark: SparkSession, root: str) -> DataFrame:
    """References of eligible repositories that no line could be found for, by kind."""
    return reports.unlocated_references(Audit(spark, root).usage)
