"""Jobs over time and across files: dependencies, changes, ages of versions, moved tags and update automation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import attribution, dependencies, extract, file_history, findings, proposals, scan, tables, tag_history
from driftcheck.operators.rewrite import BUMP
from driftcheck.operators.sizing import join_small
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables, run_dir
from driftcheck.sources import corpus, pulls, releases, tags

DEFAULT_MOMENT = dt.datetime(2025, 12, 1)
DEFAULT_MONTHS = [dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(6, 14)]

UPDATE_CONFIGS = (".github/dependabot.yml", ".github/dependabot.yaml")
ACTIONS_ECOSYSTEM = "github-actions"


def parsed_documents(audit: Audit, files: DataFrame, store: str) -> DataFrame:
    """All current YAML files read in one pass of the parser and written as a table, for every further use."""
    tables.replace_snapshot(extract.parse_documents(files, audit.fast_yaml), f"{store}/documents")
    return tables.read_table(audit.spark, f"{store}/documents", schemas.DOCUMENTS)


def workflow_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every outside action that a workflow runs, directly or through files of its own repository."""
    audit, store = Audit(spark, root), run_dir(spark, "dependencies")
    found = dependencies.workflow_dependencies(parsed_documents(audit, audit.corpus, store), store)
    tables.replace_snapshot(found, f"{store}/dependencies")
    return tables.read_table(spark, f"{store}/dependencies")


def reference_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Which actions each workflow file added, removed or moved to another version, and when."""
    return file_history.reference_history(file_history.file_versions(Tables(spark, root).workflow_files))


def commits_in_force_job(spark: SparkSession, root: str, moment: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """The commit that every workflow line ran at a moment, for tracing a compromised release."""
    t = Tables(spark, root)
    return file_history.commits_in_force(file_history.file_versions(t.workflow_files), tags.tag_elements(t.tag_pages), moment)


def outdated_trend_job(spark: SparkSession, root: str, months: list[dt.date] = DEFAULT_MONTHS) -> DataFrame:
    """Month by month, how many lines used each action and how many were behind its latest major."""
    t = Tables(spark, root)
    return file_history.outdated_trend(file_history.file_versions(t.workflow_files), releases.published_releases(t.release_pages), months)


def outdated_age(spark: SparkSession, root: str) -> DataFrame:
    """How many releases and days each outdated reference is behind the latest version."""
    a = Audit(spark, root)
    return tag_history.outdated_age(a.mentions, releases.release_places(releases.published_releases(a.table("release_pages"))))


def eligible_lines(audit: Audit) -> DataFrame:
    """Every workflow line of eligible repositories that uses a referenced action."""
    files = audit.eligible_corpus
    return attribution.referenced_lines(audit.references_of(files), scan.scan_reference_lines(files))


def moved_tag_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Workflow lines whose tag was moved to another commit, so that they run other code than before."""
    a = Audit(spark, root)
    pages = a.table("tag_pages")
    return tag_history.moved_tag_exposure(eligible_lines(a), tags.tag_elements(pages), tags.moving_tags(pages), a.repositories)


def outdated_pins(audit: Audit, lines: DataFrame | None = None) -> DataFrame:
    """References pinned to a commit of an outdated major version, over the lines of eligible repositories by default."""
    elements = tags.tag_elements(audit.table("tag_pages"))
    return tag_history.outdated_pins(eligible_lines(audit) if lines is None else lines, elements, audit.catalogue)


def automation_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """By eligible repository: whether action updates are automated, how many wait, and what is outdated all the same.

    The YAML files are parsed once: references, update configurations and the
    list of repositories with files all come from that pass.
    """
    audit, store = Audit(spark, root), run_dir(spark, "automation-gap")
    files = audit.eligible_corpus
    documents = parsed_documents(audit, files, store)
    refs = documents.where(F.col("kind") == extract.REFERENCE).select(*corpus.FILE_KEY, F.col("value").alias("action_raw"), "error")
    usage = attribution.distinct_usage(attribution.usage_first_match(refs, scan.scan_reference_lines(files)))
    lines = findings.find_outdated(usage, audit.catalogue).groupBy("repo_full_name").agg(
        F.count("*").alias("n_lines"), F.count_if("is_outdated").alias("n_outdated")
    )
    is_config = (F.col("kind") == extract.ECOSYSTEM) & F.col("path").isin(*UPDATE_CONFIGS) & (F.col("value") == ACTIONS_ECOSYSTEM)
    repos = documents.groupBy("repo_full_name").agg(F.coalesce(F.bool_or(is_config), F.lit(False)).alias("automated"))
    waiting = pulls.workflow_pull_requests(audit.table("open_prs"), audit.table("pr_files"))
    waiting = waiting.where(proposals.competing_title(F.col("title"), BUMP))
    waiting = waiting.groupBy("repo_full_name").agg(F.count_distinct("number").alias("waiting_prs"))
    joined = join_small(join_small(repos, waiting, "repo_full_name", "left"), lines, "repo_full_name", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return joined.select("repo_full_name", "automated", count("waiting_prs"), count("n_lines"), count("n_outdated"))
