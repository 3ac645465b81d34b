"""Marketplace listing pages and action details: the action catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.functions.refs import action_key
from driftcheck.functions.versions import catalogue_major

CATALOGUE_COLUMNS = [
    "name",
    "slug",
    "owner",
    "repo",
    "stars",
    "latest_version",
    "latest_major_version",
    "checked_at",
]


def listing_entries(pages: DataFrame) -> DataFrame:
    """Every result of every listing body: page, fetched_at, position, name, slug."""
    parsed = pages.select("page", "fetched_at", F.from_json("body", schemas.LISTING_PAGE).alias("b"))
    exploded = parsed.select("page", "fetched_at", F.posexplode("b.results").alias("position", "r"))
    return exploded.select("page", "fetched_at", "position", F.col("r.name").alias("name"), F.col("r.slug").alias("slug"))


def listings(pages: DataFrame) -> DataFrame:
    """One listing per slug over all pages and fetches; its first place gives the name."""
    entries = listing_entries(pages).where(F.col("slug").isNotNull())
    first = entries.groupBy("slug").agg(F.min(F.struct("page", "position", "fetched_at", "name")).alias("f"))
    return first.select("slug", F.col("f.name").alias("name"))


def latest_details(details: DataFrame) -> DataFrame:
    """The latest-fetched detail of every slug, classified.

    Columns: slug, fetched_at, body, status ('ok', 'error' for an object with
    a top-level "error" key, 'not_object' for a body that is not a JSON
    object).
    """
    latest = details.groupBy("slug").agg(F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body")).alias("d"))
    keys = F.json_object_keys(F.col("d.body"))
    return latest.select(
        "slug",
        F.col("d.fetched_at").alias("fetched_at"),
        F.col("d.body").alias("body"),
        F.when(keys.isNull(), F.lit("not_object"))
        .when(F.array_contains(keys, "error"), F.lit("error"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def catalogue_rows(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Listings joined to their latest good detail, one row per slug (before name deduplication)."""
    good = latest_details(details).where(F.col("status") == "ok")
    parsed = good.select("slug", "fetched_at", F.from_json("body", schemas.ACTION_DETAIL).alias("d"))
    typed = parsed.select(
        "slug",
        F.col("d.payload.repository.owner").alias("owner"),
        F.col("d.payload.repository.name").alias("repo"),
        F.col("d.payload.action.stars").alias("stars"),
        F.col("d.payload.releaseData.latestRelease.tagName").alias("latest_version"),
        F.col("fetched_at").alias("checked_at"),
    )
    joined = listings(pages).join(typed, "slug", "inner")
    return joined.select(
        "name",
        "slug",
        "owner",
        "repo",
        "stars",
        "latest_version",
        catalogue_major(F.col("latest_version")).alias("latest_major_version"),
        "checked_at",
    )


def one_per_name(rows: DataFrame) -> DataFrame:
    """Keep, per name, the row with most stars (nulls lowest), then the smallest slug."""
    best = rows.groupBy("name").agg(
        F.min_by(
            F.struct(*[c for c in CATALOGUE_COLUMNS if c != "name"]),
            F.struct(F.coalesce(-F.col("stars").cast("bigint"), F.lit(2**62)), F.col("slug")),
        ).alias("b")
    )
    return best.select("name", *[F.col(f"b.{c}").alias(c) for c in CATALOGUE_COLUMNS if c != "name"])


def normalize_actions(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Listing pages and details flattened into one typed catalogue row per action name.

    A slug drops out when its latest detail is missing, not a JSON object or
    carries an "error" key.  latest_major_version is derived from the full
    latest tag.  Columns: name, slug, owner, repo, stars, latest_version,
    latest_major_version, checked_at.
    """
    return one_per_name(catalogue_rows(pages, details))


def catalogue_table(normalized: DataFrame) -> DataFrame:
    """The stored catalogue: the normalized rows in the table schema (commit_sha null)."""
    return normalized.select(
        "name",
        "owner",
        "repo",
        "stars",
        "latest_version",
        "latest_major_version",
        F.lit(None).cast("string").alias("commit_sha"),
        "checked_at",
    )


def one_per_action_key(catalogue: DataFrame) -> DataFrame:
    """One catalogue row per "owner/repo": most stars (nulls lowest), then the smallest name.

    Columns: action_name, latest_version, latest_major_version, stars.
    """
    keyed = catalogue.select(action_key(F.col("owner"), F.col("repo")).alias("action_name"), "*").where(
        F.col("action_name").isNotNull()
    )
    best = keyed.groupBy("action_name").agg(
        F.min_by(
            F.struct("latest_version", "latest_major_version", "stars", "name"),
            F.struct(F.coalesce(-F.col("stars").cast("bigint"), F.lit(2**62)), F.col("name")),
        ).alias("b")
    )
    return best.select(
        "action_name",
        F.col("b.latest_version").alias("latest_version"),
        F.col("b.latest_major_version").alias("latest_major_version"),
        F.col("b.stars").alias("stars"),
    )


def versioned_actions(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows with a major version, ranked by stars descending (nulls last), then name.

    Columns: rank, name, action_key, stars, latest_version, latest_major_version.
    The catalogue is bounded by the size of the marketplace, so the global
    ranking window runs over a small table.
    """
    rows = catalogue.where(F.col("latest_major_version").isNotNull())
    w = Window.orderBy(F.desc_nulls_last("stars"), F.asc("name"))
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "name",
        action_key(F.col("owner"), F.col("repo")).alias("action_key"),
        "stars",
        "latest_version",
        "latest_major_version",
    )


def top_actions(pages: DataFrame, normalized: DataFrame, limit: int = 9900) -> DataFrame:
    """The first ``limit`` marketplace listings that survive normalization, most-starred first.

    Listings are read in (page, position) order from the latest fetch of each
    page, which may list nothing, each slug at its first place.  Columns: rank, name, slug,
    action_key, stars.
    """
    entries = listing_entries(pages)
    latest_fetch = pages.groupBy("page").agg(F.max("fetched_at").alias("fetched_at"))
    current = entries.join(latest_fetch, ["page", "fetched_at"], "left_semi").where(F.col("slug").isNotNull())
    first_place = current.groupBy("slug").agg(F.min(F.struct("page", "position")).alias("place"))
    kept = first_place.join(normalized.select("slug", "name", "owner", "repo", "stars"), "slug", "inner")
    cut = kept.orderBy("place").limit(limit)
    w = Window.orderBy(F.desc_nulls_last("stars"), F.asc("name"), F.asc("slug"))
    return cut.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "name",
        "slug",
        action_key(F.col("owner"), F.col("repo")).alias("action_key"),
        "stars",
    )


def validate_actions(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogue details that break the action record's rules, one row per slug and rule.

    Rules: ``missing:F`` for a null name, owner, repo or stars;
    ``duplicate_name`` for slugs sharing a name; ``no_detail`` for listed
    slugs without any detail; ``error_detail`` for slugs whose latest detail
    has an "error" key.  Columns: slug, name, rule.
    """
    rows = catalogue_rows(pages, details)
    w = Window.partitionBy("name")
    counted = rows.withColumn("name_rows", F.when(F.col("name").isNotNull(), F.count(F.lit(1)).over(w)))
    checks = [F.when(F.col(f).isNull(), F.lit(f"missing:{f}")) for f in ("name", "owner", "repo", "stars")]
    checks.append(F.when(F.col("name_rows") > 1, F.lit("duplicate_name")))
    field_rules = counted.select(
        "slug", "name", F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule")
    )
    listed = listings(pages)
    status = latest_details(details).select("slug", "status")
    detail_rules = listed.join(status, "slug", "left").select(
        "slug",
        "name",
        F.when(F.col("status").isNull(), F.lit("no_detail"))
        .when(F.col("status") == "error", F.lit("error_detail"))
        .alias("rule"),
    )
    return field_rules.unionByName(detail_rules.where(F.col("rule").isNotNull()))


def catalogue_conflicts(normalized: DataFrame) -> DataFrame:
    """Action keys listed more than once, and whether their listings disagree on the major.

    Columns: action_key, n_rows, names (ascending), majors (distinct non-null,
    ascending), conflicting.
    """
    keyed = normalized.select(action_key(F.col("owner"), F.col("repo")).alias("action_key"), "name", "latest_major_version")
    grouped = keyed.where(F.col("action_key").isNotNull()).groupBy("action_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sort_array(F.collect_set("latest_major_version")).alias("majors"),
    )
    return grouped.where(F.col("n_rows") > 1).select(
        "action_key", "n_rows", "names", "majors", (F.size("majors") > 1).alias("conflicting")
    )
