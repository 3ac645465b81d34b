"""Repository search responses: one typed row per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck import schemas

# Timestamps in search items are "yyyy-MM-ddTHH:mm:ssZ", read as UTC wall time.
PUSHED_AT_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"


def search_items(pages: DataFrame) -> DataFrame:
    """Every element of ``items`` in every search body, with its request context.

    Columns: request_id, fetched_at, position (0-based), item (struct).
    """
    parsed = pages.select("request_id", "fetched_at", F.from_json("body", schemas.SEARCH_PAGE).alias("b"))
    return parsed.select("request_id", "fetched_at", F.posexplode("b.items").alias("position", "item"))


def parse_pushed_at(text):
    """A search timestamp as TIMESTAMP_NTZ, null when null or not a valid landed-format time.

    The fields are taken apart and rebuilt as wall time, so the result does not
    depend on the session time zone.
    """
    part = [F.regexp_extract(text, PUSHED_AT_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(PUSHED_AT_PATTERN), F.try_make_timestamp_ntz(*part))


def repository_rows(items: DataFrame) -> DataFrame:
    """Search items flattened to the repository columns plus ordering keys."""
    it = F.col("item")
    return items.where(it.full_name.isNotNull()).select(
        it.full_name.alias("repo_full_name"),
        it.clone_url.alias("clone_url"),
        it.stargazers_count.alias("stars"),
        it.archived.alias("archived"),
        parse_pushed_at(it.pushed_at).alias("pushed_at"),
        it.fork.alias("fork"),
        it.size.alias("size"),
        it.default_branch.alias("default_branch"),
        F.col("fetched_at").alias("checked_at"),
        F.struct("fetched_at", "request_id", "position").alias("seq"),
    )


def latest_per_repository(rows: DataFrame) -> DataFrame:
    """One row per repo_full_name: the largest ``seq`` wins (latest fetch, then request, then position)."""
    best = rows.groupBy("repo_full_name").agg(F.max_by(F.struct(*schemas.REPOSITORY_COLUMNS[1:]), "seq").alias("r"))
    return best.select("repo_full_name", *[F.col(f"r.{c}").alias(c) for c in schemas.REPOSITORY_COLUMNS[1:]])


def normalize_repositories(pages: DataFrame) -> DataFrame:
    """Search responses flattened into one typed row per repository, the latest fetch winning.

    Items with a null full_name are dropped.  Ties on fetched_at go to the
    larger request_id, then the later position in the array.
    """
    return latest_per_repository(repository_rows(search_items(pages)))


def top_repositories(repositories: DataFrame, limit: int = 10000) -> DataFrame:
    """The ``limit`` most-starred repositories with at least one star.

    The input is already one row per repository, so overlapping pages count
    once before the cut.  Order: stars descending, then name ascending; rank
    is 1..n.  The cut plans as a top-k (TakeOrderedAndProject), so only
    ``limit`` rows per task reach the final merge.
    """
    ranked = repositories.where(F.col("stars") >= 1).orderBy(F.desc("stars"), F.asc("repo_full_name")).limit(limit)
    w = Window.orderBy(F.desc("stars"), F.asc("repo_full_name"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def validate_search_items(pages: DataFrame) -> DataFrame:
    """Every search item that breaks the repository record's rules, one row per rule.

    Rules: ``missing:F`` for a null or absent field F; ``bad_timestamp`` for a
    pushed_at string not in the landed format; ``bad_name`` for a full_name
    that is not two non-empty parts around one "/"; and ``bad_body`` (position
    null) for a body that is not an object with an items array.  Columns:
    request_id, position, repo_full_name, rule.
    """
    parsed = pages.select("request_id", "fetched_at", "body", F.from_json("body", schemas.SEARCH_PAGE).alias("b"))
    has_items = F.coalesce(
        F.array_contains(F.json_object_keys("body"), "items")
        & (F.get_json_object("body", "$.items").startswith("[")),
        F.lit(False),
    )
    bad_bodies = parsed.where(~has_items).select(
        "request_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("repo_full_name"),
        F.lit("bad_body").alias("rule"),
    )
    items = parsed.where(has_items).select("request_id", F.posexplode("b.items").alias("position", "item"))
    it = F.col("item")
    required = ["full_name", "clone_url", "stargazers_count", "archived", "pushed_at", "fork", "size"]
    checks = [F.when(it[f].isNull(), F.lit(f"missing:{f}")) for f in required]
    checks.append(F.when(it.pushed_at.isNotNull() & ~it.pushed_at.rlike(PUSHED_AT_PATTERN), F.lit("bad_timestamp")))
    checks.append(F.when(it.full_name.isNotNull() & ~it.full_name.rlike(r"^[^/]+/[^/]+\z"), F.lit("bad_name")))
    violations = items.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        it.full_name.alias("repo_full_name"),
        F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule"),
    )
    return violations.unionByName(bad_bodies)
