"""Which repositories are worth scanning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 2, 1)
ACTIVE_MONTHS = 6


def activity_cutoff(as_of: dt.date = DEFAULT_AS_OF):
    """Midnight of ``as_of`` minus six calendar months (month ends clamp), as TIMESTAMP_NTZ."""
    return F.add_months(F.lit(as_of), -ACTIVE_MONTHS).cast("timestamp_ntz")


def ineligibility_reason(
    repositories: DataFrame, as_of: dt.date = DEFAULT_AS_OF, exclude_repos: list[str] | tuple = ()
) -> DataFrame:
    """Each repository with the first reason it is not eligible, or null.

    Reasons in order: 'configured' (in ``exclude_repos``), 'archived' (true or
    null), 'fork' (true or null), 'inactive' (pushed_at null or before the
    cutoff).
    """
    excluded = F.col("repo_full_name").isin(list(exclude_repos)) if exclude_repos else F.lit(False)
    reason = (
        F.when(excluded, F.lit("configured"))
        .when(F.coalesce(F.col("archived"), F.lit(True)), F.lit("archived"))
        .when(F.coalesce(F.col("fork"), F.lit(True)), F.lit("fork"))
        .when(F.coalesce(F.col("pushed_at") < activity_cutoff(as_of), F.lit(True)), F.lit("inactive"))
    )
    return repositories.withColumn("reason", reason)


def eligible_repositories(
    repositories: DataFrame, as_of: dt.date = DEFAULT_AS_OF, exclude_repos: list[str] | tuple = ()
) -> DataFrame:
    """Repositories not excluded, not archived, not a fork and pushed within six months of ``as_of``.

    A null archived, fork or pushed_at fails.  Columns as the input.
    """
    cols = repositories.columns
    return ineligibility_reason(repositories, as_of, exclude_repos).where(F.col("reason").isNull()).select(*cols)


def stale_corpus(
    corpus: DataFrame,
    repositories: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    exclude_repos: list[str] | tuple = (),
) -> DataFrame:
    """Repositories still in the corpus that are not eligible, with the first reason.

    'not_listed' when the repository is absent from the repository table,
    otherwise the ineligibility reason.  Columns: repo_full_name, reason.
    """
    in_corpus = corpus.select("repo_full_name").distinct()
    reasons = ineligibility_reason(repositories, as_of, exclude_repos).select("repo_full_name", "reason")
    joined = in_corpus.join(reasons.withColumn("listed", F.lit(True)), "repo_full_name", "left")
    out = joined.select(
        "repo_full_name",
        F.when(F.col("listed").isNull(), F.lit("not_listed")).otherwise(F.col("reason")).alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())
