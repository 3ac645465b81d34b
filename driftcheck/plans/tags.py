"""Tag queries: commit SHAs of action tags."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import tables
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables, run_dir
from driftcheck.sources import marketplace, tags

log = logging.getLogger("driftcheck")


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    """One commit SHA per action and tag from landed tag pages."""
    return Audit(spark, root).tags


def moving_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags whose commit SHA changed between fetches."""
    return tags.moving_tags(Tables(spark, root).tag_pages)


def resolve_sha_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Commit SHA of each looked-up tag, preferring the ref object, then the tag's commit."""
    return tags.resolve_sha_with_fallback(Tables(spark, root).ref_lookups)


def split_by_tags(versioned: DataFrame, stored_tags: DataFrame, force: bool = False) -> DataFrame:
    """Versioned action keys marked 'skipped' (some stored tag) or 'pending' (none, or all when forced)."""
    keys = versioned.select("action_key").where(F.col("action_key").isNotNull()).distinct()
    have = stored_tags.select(F.col("action_name").alias("action_key")).distinct().withColumn("tagged", F.lit(True))
    joined = keys.join(have, "action_key", "left")
    skipped = F.coalesce(F.col("tagged"), F.lit(False)) & F.lit(not force)
    return joined.select("action_key", F.when(skipped, F.lit("skipped")).otherwise(F.lit("pending")).alias("status"))


def actions_missing_tags(spark: SparkSession, root: str) -> DataFrame:
    """Versioned catalogue actions split into those with stored tags and those still to resolve."""
    a = Audit(spark, root)
    return split_by_tags(a.versioned, a.tags)


def resolve_action_shas(
    t: Tables, store: str, prior_tags: DataFrame | None = None, force: bool = False
) -> DataFrame:
    """Load tags of pending versioned actions into the tags table and return it.

    The tags of earlier runs are read from ``store`` unless ``prior_tags`` are
    given.  Pending actions have no stored tag (all of them when ``force``); their
    tags come from the landed pages and are upserted by (action_name, tag).
    Skipped actions keep their stored rows.
    """
    spark = t.spark
    prior = prior_tags if prior_tags is not None else tables.read_table(spark, f"{store}/tags", schemas.TAGS)
    if prior is None:
        prior = spark.createDataFrame([], schemas.TAGS)
    versioned = marketplace.versioned_actions(marketplace.normalize_actions(t.marketplace_pages, t.marketplace_details))
    status = split_by_tags(versioned, prior, force)
    pending = status.where(F.col("status") == "pending").select(F.col("action_key").alias("action_name"))
    fresh = tags.normalize_tags(t.tag_pages).join(pending, "action_name", "left_semi")
    merged = tables.upsert(prior.select(*[f.name for f in schemas.TAGS.fields]), fresh.select("action_name", "tag", "commit_sha"), ["action_name", "tag"])
    tables.replace_snapshot(merged, f"{store}/tags")
    counts = {r["status"]: r["n"] for r in status.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("tags: %d pending, %d skipped actions", counts.get("pending", 0), counts.get("skipped", 0))
    return tables.read_table(spark, f"{store}/tags", schemas.TAGS)


def resolve_action_shas_job(spark: SparkSession, root: str) -> DataFrame:
    """For versioned actions without stored tags, load tags and commit SHAs from landed tag pages."""
    return resolve_action_shas(Tables(spark, root), run_dir(spark, "tags"))


def upsert_tag_batch(table: DataFrame, batch_pages: DataFrame) -> DataFrame:
    """Merge landed tag pages into a tags table; the latest (fetched_at, page, position) per tag wins."""
    elements = tags.tag_elements(batch_pages)
    batch = elements.select("action_name", "tag", "commit_sha", F.struct("fetched_at", "page", "position").alias("seq"))
    return tables.upsert(table.select("action_name", "tag", "commit_sha"), batch, ["action_name", "tag"], "seq")


def upsert_tags(table_dir: str, batch_pages: DataFrame) -> DataFrame:
    """Merge landed tag pages into the stored tags table, writing a new snapshot; moved tags get their new SHA."""
    spark = batch_pages.sparkSession
    current = tables.read_table(spark, table_dir, schemas.TAGS)
    if current is None:
        current = spark.createDataFrame([], schemas.TAGS)
    tables.replace_snapshot(upsert_tag_batch(current, batch_pages), table_dir)
    return tables.read_table(spark, table_dir, schemas.TAGS)
