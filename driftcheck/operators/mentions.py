"""Outdated mentions and the work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.operators.findings import (
    DEFAULT_DENY_ACTIONS,
    apply_policy,
    outdated_only,
)
from driftcheck.operators.ordering import global_rank
from driftcheck.operators.sizing import broadcast_if_small, join_small
from driftcheck.sources.marketplace import one_per_action_key

MENTION_COLUMNS = [
    "repo_full_name",
    "path",
    "line_number",
    "action_name",
    "action_version",
    "latest_version",
    "is_outdated",
    "stars",
    "commit_sha",
]


def resolve_commit_shas(findings: DataFrame, tags: DataFrame) -> DataFrame:
    """The commit SHA of each outdated finding's exact detected tag, else null.

    Exact, case-sensitive match on (action_name, tag = action_version): "v3.1"
    never falls back to "v3".
    """
    keyed = tags.select("action_name", F.col("tag").alias("action_version"), "commit_sha")
    return join_small(outdated_only(findings), keyed, ["action_name", "action_version"], "left")


def outdated_mentions(
    findings: DataFrame, repositories: DataFrame, catalogue: DataFrame, tags: DataFrame
) -> DataFrame:
    """Outdated findings with repository stars, the full latest tag and the detected tag's SHA.

    The catalogue side is one row per "owner/repo" and broadcast behind a size
    check; the repository and tag sides are joined by key and left to adaptive
    execution.
    """
    latest = broadcast_if_small(one_per_action_key(catalogue).select("action_name", "latest_version"))
    stars = repositories.select("repo_full_name", "stars")
    with_sha = resolve_commit_shas(findings, tags)
    joined = join_small(with_sha.join(latest, "action_name", "left"), stars, "repo_full_name", "left")
    return joined.select(*MENTION_COLUMNS)


def work_queue(
    mentions: DataFrame,
    exclusions: DataFrame,
    deny_repos: list[str] | tuple = (),
    deny_actions: list[str] | tuple = DEFAULT_DENY_ACTIONS,
) -> DataFrame:
    """Mentions that pass the policy and are not excluded, least-starred repository first.

    rank orders by stars ascending (nulls last), then repo_full_name, path and
    line_number.  The ranking is a single global order; the queue holds only
    outdated references of eligible repositories.
    """
    kept = apply_policy(mentions, deny_repos, deny_actions)
    kept = join_small(kept, exclusions.select("repo_full_name"), "repo_full_name", "left_anti")
    order = [F.asc_nulls_last("stars"), F.asc("repo_full_name"), F.asc("path"), F.asc("line_number")]
    ranked = global_rank(kept.select(*MENTION_COLUMNS), order)
    return ranked.select("rank", *MENTION_COLUMNS)
