"""Corpus queries: reading, parsing and scanning workflow files into usage."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck import schemas
from driftcheck.operators import attribution, extract, scan, tables
from driftcheck.operators.sizing import join_small
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables, run_dir
from driftcheck.sources import corpus
from driftcheck.sources.checkouts import read_checkouts
from driftcheck.sources.usage_files import read_usage_json, write_usage_json

log = logging.getLogger("driftcheck")


def read_workflow_files(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus: latest fetch of each YAML file, decoded; unreadable files go to the table ``skipped`` with a reason."""
    return current_corpus(Audit(spark, root), run_dir(spark, "corpus"))


def current_corpus(audit: Audit, store: str) -> DataFrame:
    tables.replace_snapshot(corpus.skipped_workflow_files(audit.files), f"{store}/skipped")
    return audit.corpus


def extract_references(spark: SparkSession, root: str) -> DataFrame:
    """Every job-level and step-level reference of the current corpus, with error rows."""
    return stored_references(Audit(spark, root), run_dir(spark, "references"))


def stored_references(audit: Audit, store: str) -> DataFrame:
    """Parse the corpus once; files that yield nothing or stop early go to the table ``parse_errors`` with a reason."""
    tables.replace_snapshot(extract.parse_workflows(audit.corpus, audit.fast_yaml), f"{store}/parsed")
    parsed = tables.read_table(audit.spark, f"{store}/parsed", schemas.REFERENCES)
    tables.replace_snapshot(extract.file_parse_errors(parsed), f"{store}/parse_errors")
    return parsed.where(F.col("error").isNull() | (F.col("error") == extract.NON_STRING_USES))


def scan_reference_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every text line of the current corpus that looks like a uses line."""
    return Audit(spark, root).lines


def usage_first_match(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted reference attributed to the first line using the same action."""
    a = Audit(spark, root)
    return attribution.usage_first_match(a.references, a.lines)


def usage_all_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reference paired with every line of its file using the same action."""
    a = Audit(spark, root)
    return attribution.usage_all_matches(a.references, a.lines)


def distinct_usage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attributed usage over every repository of the current corpus."""
    return Audit(spark, root).all_usage


def find_pr_templates(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, the PR template file directly inside .github/."""
    return corpus.find_pr_templates(Tables(spark, root).workflow_files)


def scan_problems(files: DataFrame, fast_yaml: bool = True) -> DataFrame:
    """Current YAML files that cannot be scanned, with the first reason that applies.

    Reasons in order: null_content, not_utf8, invalid_yaml, not_mapping,
    no_jobs, non_string_uses.  Columns: repo_full_name, path, reason.
    """
    skipped = corpus.skipped_workflow_files(files).select("repo_full_name", "path", "reason")
    readable = corpus.read_workflow_files(files)
    parsed = extract.parse_workflows(readable, fast_yaml)
    return skipped.unionByName(extract.file_parse_errors(parsed))


def scan_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of current YAML files that cannot be scanned."""
    return scan_problems(Tables(spark, root).workflow_files)


def scan_usage(audit: Audit, store: str) -> DataFrame:
    """Scan the corpus of eligible repositories into the usage table and return it.

    Fails when the catalogue, the repositories or the corpus is empty.  Usage
    replaces the previous snapshot; per-file parse problems go to a side table.
    The YAML stage runs once: its output (references and per-file statuses,
    no file content) is persisted for the two writes and released after.
    """
    for what, df in (("catalogue", audit.catalogue), ("repositories", audit.repositories), ("corpus", audit.files)):
        if df.limit(1).count() == 0:
            raise ValueError(f"cannot scan: the {what} is empty")
    spark = audit.spark
    files = audit.eligible_corpus
    parsed = extract.parse_workflows(files, audit.fast_yaml).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refs = parsed.where(F.col("error").isNull() | (F.col("error") == extract.NON_STRING_USES))
        lines = scan.scan_reference_lines(files)
        usage = attribution.distinct_usage(attribution.usage_first_match(refs, lines))
        tables.replace_snapshot(usage.select(*schemas.USAGE_COLUMNS), f"{store}/usage")
        skipped = corpus.skipped_workflow_files(audit.eligible_files).select("repo_full_name", "path", "reason")
        tables.replace_snapshot(skipped.unionByName(extract.file_parse_errors(parsed)), f"{store}/scan_errors")
    finally:
        parsed.unpersist()
    return tables.read_table(spark, f"{store}/usage", schemas.USAGE)


def scan_repositories_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan the workflow corpus of eligible repositories into the usage table."""
    return scan_usage(Audit(spark, root), run_dir(spark, "scan"))


def pack_checkouts(folders: DataFrame, root: str, store: str) -> DataFrame:
    """Read checked-out folders (``checkout``, names below ``root``) into one corpus table: checkout, path and content.

    ``root`` is on a file system that all workers share.
    """
    manifest = folders.select(F.col("checkout").alias("repo_full_name"), F.col("checkout").alias("dir_name"))
    files = read_checkouts(manifest, root).select(F.col("repo_full_name").alias("checkout"), "path", "content")
    tables.replace_snapshot(files, f"{store}/packed_corpus")
    return tables.read_table(folders.sparkSession, f"{store}/packed_corpus")


def usage_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the usage table as JSON per repository and read all of it back as one table."""
    folder = run_dir(spark, "usage-json")
    write_usage_json(Audit(spark, root).usage, folder)
    return read_usage_json(spark, folder)


FILE_INDEX = T.StructType(
    [T.StructField("repo_full_name", T.StringType()), T.StructField("path", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())]
)


def rescan(audit: Audit, store: str) -> DataFrame:
    """Bring the stored usage table up to date with files fetched since the last run.

    State under ``store``: ``usage`` of all repositories, ``file_index`` (the
    fetched_at of every YAML file whose usage is stored) and ``high_water``
    (the newest of them).  A file is parsed again when its newest fetch is
    later than the indexed one, and parsed first when the index does not have
    it, however late its row lands.  Files that are parsed lose their old rows;
    the others keep theirs.  Which repositories are eligible is applied when
    the table is read, so a change of eligibility needs no scan.  The index is
    written after the usage: a rerun after a stop redoes the same work and
    gives the same table.
    """
    spark, keys = audit.spark, ["repo_full_name", "path"]
    usage = tables.read_table(spark, f"{store}/usage", schemas.USAGE)
    index = tables.read_table(spark, f"{store}/file_index", FILE_INDEX)
    yaml_rows = audit.files.where(corpus.yaml_suffix(F.col("path")))
    touched = yaml_rows.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    if index is not None:
        seen = index.withColumnRenamed("fetched_at", "seen_at")
        touched = touched.join(seen, keys, "left").where("seen_at is null or fetched_at > seen_at").drop("seen_at")
    changed = yaml_rows if index is None else yaml_rows.join(touched.select(*keys), keys, "left_semi")
    new_usage = audit.usage_of(corpus.read_workflow_files(changed))
    if usage is not None:
        new_usage = usage.join(touched.select(*keys), keys, "left_anti").unionByName(new_usage)
    new_index = touched if index is None else index.join(touched, keys, "left_anti").unionByName(touched)
    tables.replace_snapshot(new_usage.select(*schemas.USAGE_COLUMNS), f"{store}/usage")
    tables.replace_snapshot(new_index.select(*FILE_INDEX.names), f"{store}/file_index")
    newest = tables.read_table(spark, f"{store}/file_index", FILE_INDEX).agg(F.max("fetched_at").alias("fetched_at"))
    tables.replace_snapshot(newest, f"{store}/high_water")
    stored = tables.read_table(spark, f"{store}/usage", schemas.USAGE)
    return join_small(stored, audit.eligible.select("repo_full_name"), "repo_full_name", "left_semi").select(*schemas.USAGE_COLUMNS)
