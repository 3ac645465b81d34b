"""Tag pages and single ref lookups: commit SHAs of action tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas


def tag_elements(pages: DataFrame) -> DataFrame:
    """Valid elements of every tag page: non-empty name and commit SHA.

    Columns: action_name, page, fetched_at, position, tag, commit_sha.
    """
    parsed = pages.select("action_name", "page", "fetched_at", F.from_json("body", schemas.TAG_PAGE).alias("b"))
    exploded = parsed.select("action_name", "page", "fetched_at", F.posexplode("b").alias("position", "e"))
    rows = exploded.select(
        "action_name",
        "page",
        "fetched_at",
        "position",
        F.col("e.name").alias("tag"),
        F.col("e.commit.sha").alias("commit_sha"),
    )
    return rows.where((F.length("tag") > 0) & (F.length("commit_sha") > 0))


def normalize_tags(pages: DataFrame) -> DataFrame:
    """One commit SHA per (action_name, tag): the latest fetch wins, ties by smaller page, then first position."""
    rows = tag_elements(pages)
    order = F.struct(F.col("fetched_at"), (-F.col("page")).alias("p"), (-F.col("position")).alias("i"))
    best = rows.groupBy("action_name", "tag").agg(F.max_by("commit_sha", order).alias("commit_sha"))
    return best


def moving_tags(pages: DataFrame) -> DataFrame:
    """Tags whose commit SHA changed between fetches.

    One row per (action_name, tag) seen with more than one distinct SHA:
    n_shas, first_sha (earliest fetch) and latest_sha (latest fetch); ties go
    to the smaller page, then the earlier position.
    """
    rows = tag_elements(pages)
    early = F.struct(F.col("fetched_at"), F.col("page"), F.col("position"))
    late = F.struct(F.col("fetched_at"), (-F.col("page")).alias("p"), (-F.col("position")).alias("i"))
    grouped = rows.groupBy("action_name", "tag").agg(
        F.count_distinct("commit_sha").alias("n_shas"),
        F.min_by("commit_sha", early).alias("first_sha"),
        F.max_by("commit_sha", late).alias("latest_sha"),
    )
    return grouped.where(F.col("n_shas") > 1)


def resolve_sha_with_fallback(lookups: DataFrame) -> DataFrame:
    """Commit SHA of each looked-up tag: the ref's object SHA, else the tag's commit SHA.

    Each side uses its latest successful (HTTP 200) lookup that carries a
    SHA.  Columns: action_name, tag, commit_sha, source ('ref', 'tag' or null).
    """
    parsed = lookups.select(
        "action_name", "tag", "kind", "fetched_at", "http_status", F.from_json("body", schemas.REF_LOOKUP).alias("b")
    )
    sha = F.when(F.col("kind") == "ref", F.col("b.object.sha")).when(F.col("kind") == "tag", F.col("b.commit.sha"))
    ok = parsed.where(F.col("http_status") == 200).select("action_name", "tag", "kind", "fetched_at", sha.alias("sha"))
    ok = ok.where(F.col("sha").isNotNull())
    latest = ok.groupBy("action_name", "tag").agg(
        F.max_by(F.when(F.col("kind") == "ref", F.col("sha")), F.when(F.col("kind") == "ref", F.col("fetched_at"))).alias("ref_sha"),
        F.max_by(F.when(F.col("kind") == "tag", F.col("sha")), F.when(F.col("kind") == "tag", F.col("fetched_at"))).alias("tag_sha"),
    )
    pairs = lookups.select("action_name", "tag").distinct()
    joined = pairs.join(latest, ["action_name", "tag"], "left")
    return joined.select(
        "action_name",
        "tag",
        F.coalesce("ref_sha", "tag_sha").alias("commit_sha"),
        F.when(F.col("ref_sha").isNotNull(), F.lit("ref")).when(F.col("tag_sha").isNotNull(), F.lit("tag")).alias("source"),
    )
