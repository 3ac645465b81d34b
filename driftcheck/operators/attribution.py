"""Attributing extracted references to text lines, and the usage table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.functions.refs import lookup_name

UNKNOWN = "Unknown"
FILE_ACTION_KEY = ["repo_full_name", "path", "action_name"]


def _references(references: DataFrame) -> DataFrame:
    refs = references.where(F.col("error").isNull())
    return refs.select("repo_full_name", "path", "action_raw", lookup_name(F.col("action_raw")).alias("lookup"))


def usage_first_match(references: DataFrame, lines: DataFrame) -> DataFrame:
    """Every extracted reference with the first line of its file that uses the same action.

    The lookup name is the raw reference before its first "@".  The earliest
    scanned line of the same file with exactly that action name gives
    action_name, action_version and line_number, so "@v2" under an earlier
    "@v4" line reports v4.  Without such a line, or without "@", the row gets
    "Unknown", "Unknown", -1.  Repeated references stay repeated.

    Lines are reduced to one row per (file, action) before the join, so the
    join moves a few small rows per reference and never the file content.
    """
    first = lines.groupBy(*FILE_ACTION_KEY).agg(
        F.min(F.struct("line_number", "action_version")).alias("first")
    )
    refs = _references(references)
    joined = refs.join(
        first.withColumnRenamed("action_name", "lookup"),
        on=["repo_full_name", "path", "lookup"],
        how="left",
    )
    located = F.col("first").isNotNull()
    return joined.select(
        "repo_full_name",
        "path",
        "action_raw",
        F.when(located, F.col("lookup")).otherwise(F.lit(UNKNOWN)).alias("action_name"),
        F.when(located, F.col("first.action_version")).otherwise(F.lit(UNKNOWN)).alias("action_version"),
        F.when(located, F.col("first.line_number")).otherwise(F.lit(-1)).cast("int").alias("line_number"),
    )


def usage_all_matches(references: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct reference paired with every line of its file using the same action.

    References with no such line, or no "@", give no row.
    """
    refs = _references(references).distinct()
    matched = refs.join(
        lines.withColumnRenamed("action_name", "lookup"),
        on=["repo_full_name", "path", "lookup"],
        how="inner",
    )
    return matched.select(
        "repo_full_name",
        "path",
        "action_raw",
        F.col("lookup").alias("action_name"),
        "action_version",
        "line_number",
    )


def referenced_lines(references: DataFrame, lines: DataFrame) -> DataFrame:
    """The scanned lines whose action some reference of the same file uses, each once.

    The lines of usage_all_matches without their references: a file that
    repeats an action many times gives one row per line, not one per pair.
    """
    used = _references(references).select("repo_full_name", "path", F.col("lookup").alias("action_name"))
    return lines.join(used, FILE_ACTION_KEY, "left_semi")


def distinct_usage(usage: DataFrame) -> DataFrame:
    """Whole-row deduplication of usage rows (exact strings and integers)."""
    return usage.select(*schemas.USAGE_COLUMNS).distinct()
