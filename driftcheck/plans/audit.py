"""The shared audit chain over one folder of landed tables.

Every step is a lazy DataFrame, so each query only plans the part it needs
and Catalyst prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators import attribution, eligibility, extract, findings, scan
from driftcheck.operators.mentions import MENTION_COLUMNS, outdated_mentions, work_queue
from driftcheck.operators.ordering import global_rank
from driftcheck.operators.sizing import KEYED_BROADCAST_ROWS, broadcast_if_small, join_small
from driftcheck.session import Tables
from driftcheck.sources import corpus, marketplace, repositories, tags

# Repository names are broadcast to filter the corpus below this many rows;
# above it the filter becomes a shuffle join that adaptive execution splits
# when one repository dominates.
REPOSITORY_BROADCAST_ROWS = KEYED_BROADCAST_ROWS


class Audit:
    """Lazily built tables of one audit run.

    ``as_of`` is the audit date, ``exclude_repos`` the configured repository
    exclusions, ``fast_yaml`` selects libyaml's loader for the YAML stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        tables: Tables | None = None,
        as_of: dt.date = eligibility.DEFAULT_AS_OF,
        exclude_repos: tuple[str, ...] = (),
        fast_yaml: bool = True,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.t = tables if tables is not None else Tables(spark, root)
        self.as_of = as_of
        self.exclude_repos = tuple(exclude_repos)
        self.fast_yaml = fast_yaml
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        """A landed table, or the DataFrame given in its place."""
        if name in self.overrides:
            return self.overrides[name]
        return self.t[name]

    # Repositories ---------------------------------------------------------
    @cached_property
    def repositories(self) -> DataFrame:
        return repositories.normalize_repositories(self.table("repo_pages"))

    @cached_property
    def eligible(self) -> DataFrame:
        return eligibility.eligible_repositories(self.repositories, self.as_of, self.exclude_repos)

    # Corpus -----------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return self.table("workflow_files")

    @cached_property
    def corpus(self) -> DataFrame:
        """The current corpus of every repository."""
        return corpus.read_workflow_files(self.files)

    @cached_property
    def eligible_files(self) -> DataFrame:
        """Landed file rows of eligible repositories, filtered before deduplication."""
        names = broadcast_if_small(self.eligible.select("repo_full_name"), REPOSITORY_BROADCAST_ROWS)
        return self.files.join(names, "repo_full_name", "left_semi")

    @cached_property
    def eligible_corpus(self) -> DataFrame:
        return corpus.read_workflow_files(self.eligible_files)

    def references_of(self, files: DataFrame) -> DataFrame:
        return extract.extract_references(files, fast=self.fast_yaml)

    def usage_of(self, files: DataFrame) -> DataFrame:
        """Distinct first-match usage of a corpus."""
        refs = self.references_of(files)
        lines = scan.scan_reference_lines(files)
        return attribution.distinct_usage(attribution.usage_first_match(refs, lines))

    @cached_property
    def references(self) -> DataFrame:
        return self.references_of(self.corpus)

    @cached_property
    def lines(self) -> DataFrame:
        return scan.scan_reference_lines(self.corpus)

    @cached_property
    def all_usage(self) -> DataFrame:
        """Distinct usage over every repository of the corpus."""
        return self.usage_of(self.corpus)

    @cached_property
    def usage(self) -> DataFrame:
        """The usage table: distinct usage of eligible repositories."""
        return self.usage_of(self.eligible_corpus)

    # Catalogue and tags -------------------------------------------------------
    @cached_property
    def catalogue(self) -> DataFrame:
        return marketplace.normalize_actions(self.table("marketplace_pages"), self.table("marketplace_details"))

    @cached_property
    def versioned(self) -> DataFrame:
        return marketplace.versioned_actions(self.catalogue)

    @cached_property
    def tags(self) -> DataFrame:
        return tags.normalize_tags(self.table("tag_pages"))

    # Findings and queue -----------------------------------------------------------
    @cached_property
    def findings(self) -> DataFrame:
        return findings.find_outdated(self.usage, self.catalogue)

    @cached_property
    def line_findings(self) -> DataFrame:
        """Findings over every line of eligible repositories that uses a referenced action, not only the first."""
        files = self.eligible_corpus
        lines = attribution.referenced_lines(self.references_of(files), scan.scan_reference_lines(files))
        return findings.find_outdated(lines, self.catalogue)

    @cached_property
    def mentions(self) -> DataFrame:
        return outdated_mentions(self.findings, self.repositories, self.catalogue, self.tags)

    @cached_property
    def exclusions(self) -> DataFrame:
        return self.table("exclusions")

    @cached_property
    def queue(self) -> DataFrame:
        return work_queue(self.mentions, self.exclusions)

    def queue_with(self, exclusions: DataFrame) -> DataFrame:
        """The work queue against other exclusions."""
        return work_queue(self.mentions, exclusions)

    def queue_after(self, grown_exclusions: DataFrame) -> DataFrame:
        """The work queue once the exclusions have grown (they never shrink).

        Equal to ``queue_with(grown_exclusions)`` when the new exclusions hold
        every old entry, but it starts from the already materialized queue:
        the newly excluded repositories are removed and the rest re-ranked.
        """
        rest = join_small(self.queue.drop("rank"), grown_exclusions.select("repo_full_name"), "repo_full_name", "left_anti")
        order = [F.asc_nulls_last("stars"), F.asc("repo_full_name"), F.asc("path"), F.asc("line_number")]
        return global_rank(rest, order).select("rank", *MENTION_COLUMNS)

    @cached_property
    def queued_repositories(self) -> DataFrame:
        return self.queue.select("repo_full_name").distinct()
