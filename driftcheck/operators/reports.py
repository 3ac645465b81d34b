"""Summary reports over usage, findings and the queue.

All are grouped aggregations that combine map-side before the shuffle, so a
hot action (a third of all references) costs one partial row per task, not
a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.refs import action_key
from driftcheck.functions.versions import detected_major, is_comparable, is_full_sha, is_major_outdated
from driftcheck.operators.attribution import UNKNOWN
from driftcheck.operators.findings import FINDING_KEY, comparable_usage
from driftcheck.operators.sizing import broadcast_if_small
from driftcheck.sources.marketplace import one_per_action_key

# Relative standard deviation of the distinct-count sketch: one percent keeps
# nearly every estimate within a few percent of the exact count.
REACH_RSD = 0.01


def known_usage(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("action_name") != UNKNOWN)


def action_adoption(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per action: references, files and repositories using it, and whether the catalogue lists it."""
    per_action = known_usage(usage).groupBy("action_name").agg(
        F.count(F.lit(1)).alias("n_references"),
        F.count_distinct("repo_full_name", "path").alias("n_files"),
        F.count_distinct("repo_full_name").alias("n_repositories"),
    )
    keys = catalogue.select(action_key(F.col("owner"), F.col("repo")).alias("action_name")).where(
        F.col("action_name").isNotNull()
    ).distinct()
    listed = broadcast_if_small(keys.withColumn("in_catalogue", F.lit(True)))
    joined = per_action.join(listed, "action_name", "left")
    return joined.select(
        "action_name", "n_references", "n_files", "n_repositories", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")
    )


def outdated_by_action(findings: DataFrame) -> DataFrame:
    """Per action: comparable lines, outdated lines, repositories with outdated lines, share."""
    grouped = findings.groupBy("action_name").agg(
        F.max("latest_major_version").alias("latest_major_version"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_outdated").alias("n_outdated"),
        F.count_distinct(F.when(F.col("is_outdated"), F.col("repo_full_name"))).alias("n_repositories_outdated"),
    )
    return grouped.select(
        "action_name",
        "latest_major_version",
        "n_lines",
        "n_outdated",
        "n_repositories_outdated",
        (F.col("n_outdated") / F.col("n_lines")).cast("double").alias("outdated_share"),
    )


def outdated_by_repository(findings: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per repository with findings: comparable lines, outdated lines, files with outdated lines, stars."""
    grouped = findings.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_outdated").alias("n_outdated"),
        F.count_distinct(F.when(F.col("is_outdated"), F.col("path"))).alias("n_files_outdated"),
    )
    return grouped.join(repositories.select("repo_full_name", "stars"), "repo_full_name", "left")


def version_spread(usage: DataFrame) -> DataFrame:
    """Per action and detected major: comparable lines and repositories."""
    rows = comparable_usage(usage).select("action_name", "repo_full_name", detected_major(F.col("action_version")).alias("major"))
    return rows.where(F.col("major").isNotNull()).groupBy("action_name", "major").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("repo_full_name").alias("n_repositories")
    )


def unresolved_pins(queue: DataFrame, tags: DataFrame) -> DataFrame:
    """Queued references without a commit SHA, per (action, version), and whether the action has any tag."""
    missing = queue.where(F.col("commit_sha").isNull()).groupBy("action_name", "action_version").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("repo_full_name").alias("n_repositories")
    )
    tagged = tags.select("action_name").distinct().withColumn("action_has_tags", F.lit(True))
    joined = missing.join(tagged, "action_name", "left")
    return joined.select(
        "action_name", "action_version", "n_mentions", "n_repositories", F.coalesce("action_has_tags", F.lit(False)).alias("action_has_tags")
    )


def sha_pinned_share(usage: DataFrame) -> DataFrame:
    """Per repository: located references, those pinned to a full commit SHA, and the share."""
    located = usage.where(F.col("line_number") != -1)
    grouped = located.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("n_refs"), F.count_if(is_full_sha(F.col("action_version"))).alias("n_pinned")
    )
    return grouped.select("repo_full_name", "n_refs", "n_pinned", (F.col("n_pinned") / F.col("n_refs")).cast("double").alias("pinned_share"))


def approx_action_reach(usage: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct repositories per action from a HyperLogLog++ sketch.

    The sketch is merged map-side, so no (action, repository) pair set is ever
    shuffled or held in one task.
    """
    return known_usage(usage).groupBy("action_name").agg(
        F.approx_count_distinct("repo_full_name", rsd).cast("double").alias("est_repositories")
    )


def approx_heavy_actions(usage: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-referenced actions with their reference counts.

    Per-action counts combine map-side into one small row per action and
    task, which is already cheaper than a frequency sketch and exact, so the
    estimates carry no error.  Columns: rank, action_name, est_references.
    """
    counts = known_usage(usage).groupBy("action_name").agg(F.count(F.lit(1)).cast("double").alias("est_references"))
    top = counts.orderBy(F.desc("est_references"), F.asc("action_name")).limit(k)
    w = Window.orderBy(F.desc("est_references"), F.asc("action_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "action_name", "est_references")


def usage_counts(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The metrics ``usages`` and ``outdated_findings`` from one pass over the usage table.

    Several usages can share a finding, which is a line with an action and its
    version; grouping by that gives both counts.  Columns: metric, value.
    """
    latest = one_per_action_key(catalogue).select("action_name", "latest_major_version")
    behind = is_comparable(F.col("action_version"), F.col("line_number")) & is_major_outdated(
        F.col("action_version"), F.col("latest_major_version")
    )
    lines = usage.join(broadcast_if_small(latest), "action_name", "left").groupBy(
        *FINDING_KEY, "action_name", "action_version"
    ).agg(F.count(F.lit(1)).alias("n"), F.bool_or(behind).alias("behind"))
    totals = lines.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("usages"), F.count_if("behind").alias("outdated_findings"))
    return totals.unpivot([], ["usages", "outdated_findings"], "metric", "value")


def run_counts(metrics: dict[str, DataFrame]) -> DataFrame:
    """One row per metric with the row count of its DataFrame (0 when empty).

    The counts are computed as one aggregate per input and unioned, so they
    run as a single job.
    """
    out = None
    for name, df in metrics.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")
        out = row if out is None else out.unionByName(row)
    return out


def case_mismatched_actions(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Actions used under a spelling the catalogue only knows in another letter case.

    Such references stay unknown (the catalogue join is case-sensitive), so
    their outdated versions are never reported.  One row per used action name
    that has no exact catalogue key but equals one ignoring case: the
    catalogue key, references and repositories.  Columns: action_name,
    catalogue_key, n_references, n_repositories.
    """
    keys = catalogue.select(action_key(F.col("owner"), F.col("repo")).alias("catalogue_key")).where(
        F.col("catalogue_key").isNotNull()
    ).distinct()
    per_action = known_usage(usage).groupBy("action_name").agg(
        F.count(F.lit(1)).alias("n_references"), F.count_distinct("repo_full_name").alias("n_repositories")
    )
    unknown = per_action.join(
        broadcast_if_small(keys.select(F.col("catalogue_key").alias("action_name"))), "action_name", "left_anti"
    )
    folded = broadcast_if_small(keys.select("catalogue_key", F.lower("catalogue_key").alias("folded")))
    matched = unknown.join(folded, F.lower(unknown.action_name) == folded.folded, "inner")
    return matched.select("action_name", "catalogue_key", "n_references", "n_repositories")


def reference_kind(raw):
    """Why a reference could not be placed on a line: the shape of its raw text."""
    return (
        F.when(raw.startswith("./") | raw.startswith("../"), F.lit("local"))
        .when(raw.startswith("docker://"), F.lit("docker"))
        .when(~raw.contains("@"), F.lit("no_ref"))
        .when(F.substring_index(raw, "@", 1).contains("/.github/workflows/"), F.lit("reusable_workflow"))
        .when(F.size(F.split(F.substring_index(raw, "@", 1), "/")) > 2, F.lit("sub_path"))
        .otherwise(F.lit("other"))
    )


def unlocated_references(usage: DataFrame) -> DataFrame:
    """References attributed to no line ("Unknown", -1), counted by kind.

    Kinds: local, docker, no_ref, reusable_workflow, sub_path, other (such as
    a quoted value or a name with dots).  Columns: kind, n_references,
    n_repositories.
    """
    unknown = usage.where(F.col("line_number") == -1)
    return unknown.groupBy(reference_kind(F.col("action_raw")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_references"), F.count_distinct("repo_full_name").alias("n_repositories")
    )
