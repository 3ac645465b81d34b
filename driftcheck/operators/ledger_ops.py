"""Ledger refresh from landed PR status lookups, and ledger-derived tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.functions.text import py_strip
from driftcheck.operators.tables import insert_set
from driftcheck.sources.ledger import DEFAULT_HOST, pr_rows

PR_KEY = ["owner", "repo", "number"]


def pr_status(details: DataFrame) -> DataFrame:
    """Status of every PR from its latest successful (HTTP 200) lookup.

    'merged' when merged is true, else the state, else 'unknown'.  Failed
    lookups never count.  Columns: owner, repo, number, status.
    """
    ok = details.where(F.col("http_status") == 200).select(*PR_KEY, "fetched_at", "body")
    latest = ok.groupBy(*PR_KEY).agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body"))
    parsed = latest.select(*PR_KEY, F.from_json("body", schemas.PR_DETAIL).alias("d"))
    status = (
        F.when(F.coalesce(F.col("d.merged"), F.lit(False)), F.lit("merged"))
        .otherwise(F.coalesce(F.col("d.state"), F.lit("unknown")))
    )
    return parsed.select(*PR_KEY, status.alias("status"))


def refresh_ledger(parsed: DataFrame, details: DataFrame) -> DataFrame:
    """New status of each parsed ledger row and whether it changes.

    Without a successful lookup the old status stays.  A null old status
    counts as changed only when a lookup exists.  Columns: line_no, pr_url,
    old_status, new_status, changed, owner, repo.
    """
    looked_up = pr_status(details).withColumnRenamed("status", "looked_up")
    joined = parsed.join(looked_up, PR_KEY, "left")
    found = F.col("looked_up").isNotNull()
    new_status = F.when(found, F.col("looked_up")).otherwise(F.col("status"))
    changed = F.when(found, ~F.col("looked_up").eqNullSafe(F.col("status"))).otherwise(F.lit(False))
    return joined.select(
        "line_no",
        "pr_url",
        F.col("status").alias("old_status"),
        new_status.alias("new_status"),
        changed.alias("changed"),
        "owner",
        "repo",
    )


def rewrite_ledger_lines(lines: DataFrame, details: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Every ledger line with its status cell rewritten where a lookup changed it.

    A PR row whose latest successful lookup differs from its trimmed fifth
    "|" part gets that part replaced by " status "; the other parts are kept
    byte for byte.  Columns: line_no, text, changed.
    """
    rows = pr_rows(lines, host).join(pr_status(details), PR_KEY, "inner").select("line_no", "status")
    joined = lines.select("line_no", "text").join(rows, "line_no", "left")
    parts = F.split(F.col("text"), r"\|", -1)
    differs = (
        F.col("status").isNotNull()
        & (F.size(parts) >= 5)
        & ~py_strip(F.get(parts, 4)).eqNullSafe(F.col("status"))
    )
    rewritten = F.array_join(
        F.concat(
            F.slice(parts, 1, 4),
            F.array(F.concat(F.lit(" "), F.col("status"), F.lit(" "))),
            F.slice(parts, 6, F.greatest(F.size(parts) - 5, F.lit(0))),
        ),
        "|",
    )
    return joined.select(
        "line_no",
        F.when(differs, rewritten).otherwise(F.col("text")).alias("text"),
        F.coalesce(differs, F.lit(False)).alias("changed"),
    )


def ledger_daily(parsed: DataFrame) -> DataFrame:
    """PRs recorded per day, busiest first.

    One PR per pr_url: the smallest line_no among its lines with a date.  Columns:
    date, n_prs, day_rank (dense rank by n_prs descending).  Days are few, so
    the ranking window runs over a small table.
    """
    from pyspark.sql import Window

    firsts = parsed.where(F.col("date").isNotNull()).groupBy("pr_url").agg(F.min_by("date", "line_no").alias("date"))
    per_day = firsts.groupBy("date").agg(F.count(F.lit(1)).alias("n_prs"))
    w = Window.orderBy(F.desc("n_prs"))
    return per_day.select("date", "n_prs", F.dense_rank().over(w).cast("int").alias("day_rank"))


def ledger_status_summary(refreshed: DataFrame) -> DataFrame:
    """Counts of ledger PRs per refreshed status (one row per pr_url, its largest line_no)."""
    latest = refreshed.groupBy("pr_url").agg(
        F.max_by(F.struct("new_status", "owner", "repo"), "line_no").alias("r")
    )
    rows = latest.select(
        F.col("r.new_status").alias("status"), F.concat(F.col("r.owner"), F.lit("/"), F.col("r.repo")).alias("repo")
    )
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_prs"), F.count_distinct("repo").alias("n_repositories")
    )


def insert_ledger_exclusions(exclusions: DataFrame, parsed: DataFrame, as_of: dt.date) -> DataFrame:
    """Exclusions grown by every repository that has a ledger PR; prior rows keep excluded_at."""
    added = parsed.select(
        F.concat(F.col("owner"), F.lit("/"), F.col("repo")).alias("repo_full_name"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz").alias("excluded_at"),
    )
    return insert_set(exclusions.select(*[f.name for f in schemas.EXCLUSIONS.fields]), added, ["repo_full_name"])
