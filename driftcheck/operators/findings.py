"""Outdated findings: comparable usage against the catalogue's latest major."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.functions.versions import is_comparable, is_major_outdated
from driftcheck.operators.sizing import broadcast_if_small, join_small
from driftcheck.sources.marketplace import one_per_action_key

FINDING_KEY = ["repo_full_name", "path", "line_number"]
DEFAULT_DENY_ACTIONS = ("basekit/upload-artifact",)


def comparable_usage(usage: DataFrame) -> DataFrame:
    """Usage rows with a lower-case "v" version on a located line (SHAs, "main", "4.1.0", "V3" drop out)."""
    return usage.where(is_comparable(F.col("action_version"), F.col("line_number")))


def find_outdated(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every comparable attributed line flagged against the catalogue's latest major.

    ``usage`` is a usage table; ``catalogue`` has owner, repo, stars,
    latest_version, latest_major_version and name.  The catalogue is reduced to
    one row per "owner/repo" and broadcast behind a size check, so the hot
    actions of the corpus never meet in one shuffle partition.  Rows are
    distinct per (repo_full_name, path, line_number); unknown actions stay,
    with a null major and false.
    """
    keyed = one_per_action_key(catalogue).select("action_name", "latest_major_version")
    rows = comparable_usage(usage).select("repo_full_name", "path", "line_number", "action_name", "action_version")
    joined = rows.join(broadcast_if_small(keyed), "action_name", "left")
    flagged = joined.select(
        *FINDING_KEY,
        "action_name",
        "action_version",
        "latest_major_version",
        is_major_outdated(F.col("action_version"), F.col("latest_major_version")).alias("is_outdated"),
    )
    return flagged.select(*schemas.FINDINGS_COLUMNS).distinct()


def outdated_only(findings: DataFrame) -> DataFrame:
    """Findings whose major is behind."""
    return findings.where(F.col("is_outdated"))


def apply_policy(
    findings: DataFrame,
    deny_repos: list[str] | tuple = (),
    deny_actions: list[str] | tuple = DEFAULT_DENY_ACTIONS,
) -> DataFrame:
    """Outdated findings outside a repository deny-list and an action deny-list (exact strings)."""
    out = outdated_only(findings)
    if deny_repos:
        out = out.where(~F.col("repo_full_name").isin(list(deny_repos)))
    if deny_actions:
        out = out.where(~F.col("action_name").isin(list(deny_actions)))
    return out


def drop_excluded(findings: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Outdated findings of repositories not in the exclusions table."""
    return join_small(outdated_only(findings), exclusions.select("repo_full_name"), "repo_full_name", "left_anti")
