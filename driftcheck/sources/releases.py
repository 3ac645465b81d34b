"""Release lists: when each version of an action came out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.sources.repositories import parse_pushed_at

# A version tag from which a shorter one ("v3", "v3.9") can be read.
FULL_TAG = r"^v[0-9]+(\.[0-9]+)+\z"


def published_releases(pages: DataFrame) -> DataFrame:
    """One row per (action_name, tag_name) that is out: published_at and whether it is final (no prerelease).

    The latest fetch of a release counts, ties by smaller page, then first
    position; drafts and releases without a readable time drop out afterwards.
    """
    parsed = pages.select("action_name", "page", "fetched_at", F.from_json("body", schemas.RELEASE_PAGE).alias("b"))
    rows = parsed.select("action_name", "page", "fetched_at", F.posexplode("b").alias("position", "r")).where(F.length("r.tag_name") > 0)
    order = F.struct(F.col("fetched_at"), (-F.col("page")).alias("p"), (-F.col("position")).alias("i"))
    latest = rows.groupBy("action_name", F.col("r.tag_name").alias("tag_name")).agg(F.max_by("r", order).alias("r"))
    out = latest.where(~F.coalesce("r.draft", F.lit(False))).select(
        "action_name",
        "tag_name",
        parse_pushed_at(F.col("r.published_at")).alias("published_at"),
        (~F.coalesce("r.prerelease", F.lit(False))).alias("is_final"),
    )
    return out.where("published_at is not null")


def release_places(releases: DataFrame) -> DataFrame:
    """Every tag that a release gives a time to: action_name, tag, published_at, place and exact.

    ``place`` counts the action's final releases up to that time, so the
    difference of two places is the number of releases between them.  A short
    tag without a release of its own ("v3", "v3.9") stands for the last final
    release below it ("v3.9.1"; "v30.1" is not below "v3") and is not ``exact``.
    """
    so_far = Window.partitionBy("action_name").orderBy("published_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = releases.withColumn("place", F.count_if("is_final").over(so_far))
    parts = F.split("tag_name", "\\.")
    shorter = F.filter(F.array(parts[0], F.when(F.size(parts) > 2, F.array_join(F.slice(parts, 1, 2), "."))), lambda t: t.isNotNull())
    below = placed.where(F.col("is_final") & F.col("tag_name").rlike(FULL_TAG))
    moving = below.select("action_name", F.explode(shorter).alias("tag"), "published_at", "place", F.lit(False).alias("exact"))
    exact = placed.select("action_name", F.col("tag_name").alias("tag"), "published_at", "place", F.lit(True).alias("exact"))
    best = exact.unionByName(moving).groupBy("action_name", "tag").agg(F.max(F.struct("exact", "published_at", "place")).alias("b"))
    return best.select("action_name", "tag", "b.published_at", "b.place", "b.exact")
