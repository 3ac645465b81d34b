"""Open pull requests and the files they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas

WORKFLOW_DIR = ".github/workflows/"


def open_pr_elements(open_prs: DataFrame) -> DataFrame:
    """Every element of every open-PR page: repo_full_name, page, fetched_at, position, pr."""
    parsed = open_prs.select("repo_full_name", "page", "fetched_at", F.from_json("body", schemas.OPEN_PR_PAGE).alias("b"))
    return parsed.select("repo_full_name", "page", "fetched_at", F.posexplode("b").alias("position", "pr"))


def latest_open_prs(open_prs: DataFrame) -> DataFrame:
    """One row per (repo_full_name, number): the element of the latest fetch, ties by later page.

    Columns: repo_full_name, number, title, html_url, author.
    """
    elements = open_pr_elements(open_prs).where(F.col("pr.number").isNotNull())
    best = elements.groupBy("repo_full_name", F.col("pr.number").alias("number")).agg(
        F.max_by(F.col("pr"), F.struct("fetched_at", "page", "position")).alias("pr")
    )
    return best.select(
        "repo_full_name",
        "number",
        F.col("pr.title").alias("title"),
        F.col("pr.html_url").alias("html_url"),
        F.col("pr.user.login").alias("author"),
    )


def is_workflow_file(name) -> object:
    """A changed file under ``.github/workflows/`` ending ``.yml`` or ``.yaml`` (case-sensitive)."""
    return name.startswith(WORKFLOW_DIR) & (name.endswith(".yml") | name.endswith(".yaml"))


def workflow_pull_requests(open_prs: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Open PRs and the workflow files each changes, one row per (repo, number, file).

    Columns: repo_full_name, number, file_modified, title, html_url, author.
    """
    parsed = pr_files.select("repo_full_name", "number", F.from_json("body", schemas.PR_FILE_PAGE).alias("b"))
    files = parsed.select("repo_full_name", "number", F.explode("b.filename").alias("file_modified"))
    files = files.where(is_workflow_file(F.col("file_modified"))).distinct()
    prs = latest_open_prs(open_prs)
    return files.join(prs, ["repo_full_name", "number"], "inner").select(
        "repo_full_name", "number", "file_modified", "title", "html_url", "author"
    )


def open_pr_counts(open_prs: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Per repository with landed open-PR lists: distinct open PRs and distinct workflow PRs."""
    elements = open_prs.select("repo_full_name", F.from_json("body", schemas.OPEN_PR_PAGE).alias("b")).select(
        "repo_full_name", F.explode_outer("b.number").alias("number")
    )
    opened = elements.groupBy("repo_full_name").agg(F.count_distinct("number").alias("open_prs"))
    touching = (
        workflow_pull_requests(open_prs, pr_files)
        .groupBy("repo_full_name")
        .agg(F.count_distinct("number").alias("workflow_prs"))
    )
    joined = opened.join(touching, "repo_full_name", "left")
    return joined.select("repo_full_name", "open_prs", F.coalesce("workflow_prs", F.lit(0)).cast("bigint").alias("workflow_prs"))
