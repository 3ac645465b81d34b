"""Findings queries: outdated lines, mentions and the work queue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import findings, mentions, tables
from driftcheck.plans.audit import Audit
from driftcheck.session import run_dir

log = logging.getLogger("driftcheck")


def find_outdated(spark: SparkSession, root: str) -> DataFrame:
    """Comparable attributed lines of the whole corpus flagged against the catalogue."""
    a = Audit(spark, root)
    return findings.find_outdated(a.all_usage, a.catalogue)


def store_findings(spark: SparkSession, found: DataFrame, store: str) -> DataFrame:
    """Write findings, replacing the previous table, and return them.

    The findings key must be unique; the count of outdated findings is logged.
    """
    tables.replace_snapshot(found, f"{store}/findings")
    out = tables.read_table(spark, f"{store}/findings", schemas.FINDINGS)
    tables.assert_unique(out, findings.FINDING_KEY, "findings")
    log.info("findings: %d outdated", out.where(F.col("is_outdated")).count())
    return out


def find_outdated_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Flag every attributed workflow line whose action's major is behind the catalogue, storing findings."""
    return store_findings(spark, Audit(spark, root).findings, run_dir(spark, "findings"))


def find_outdated_all_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Flag every line that uses an outdated action, also further lines of a file with the same action."""
    return store_findings(spark, Audit(spark, root).line_findings, run_dir(spark, "line-findings"))


def comparable_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows whose version can be compared."""
    return findings.comparable_usage(Audit(spark, root).usage)


def apply_policy(spark: SparkSession, root: str) -> DataFrame:
    """Outdated findings outside the repository and action deny-lists."""
    return findings.apply_policy(Audit(spark, root).findings)


def drop_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Outdated findings of repositories not yet handled."""
    a = Audit(spark, root)
    return findings.drop_excluded(a.findings, a.exclusions)


def outdated_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Outdated findings with stars, the full latest tag and the detected tag's SHA."""
    return Audit(spark, root).mentions


def resolve_commit_shas(spark: SparkSession, root: str) -> DataFrame:
    """The commit SHA of each outdated finding's exact detected tag."""
    a = Audit(spark, root)
    shas = mentions.resolve_commit_shas(a.findings, a.tags)
    return shas.select("repo_full_name", "path", "line_number", "action_name", "action_version", "commit_sha")


def work_queue(spark: SparkSession, root: str) -> DataFrame:
    """The ordered list of outdated mentions to act on, least-starred repository first."""
    return Audit(spark, root).queue
