"""Catalogue queries: the marketplace turned into the action catalogue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators import tables
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables, run_dir
from driftcheck.sources import marketplace

log = logging.getLogger("driftcheck")


def normalize_actions(spark: SparkSession, root: str) -> DataFrame:
    """One typed catalogue row per action name, from listing pages and details."""
    return Audit(spark, root).catalogue.select(*marketplace.CATALOGUE_COLUMNS)


def build_catalogue(t: Tables, store: str) -> DataFrame:
    """Build the action catalogue and replace the stored snapshot.

    Details that are errors or not JSON objects are written to a quarantine
    table beside it.  Returns the new snapshot.
    """
    spark = t.spark
    pages, details = t.marketplace_pages, t.marketplace_details
    quarantine = marketplace.latest_details(details).where(F.col("status") != "ok").select("slug", "fetched_at", "status")
    tables.replace_snapshot(quarantine, f"{store}/catalogue_quarantine")
    table = marketplace.catalogue_table(marketplace.normalize_actions(pages, details))
    tables.replace_snapshot(table, f"{store}/actions")
    out = tables.read_table(spark, f"{store}/actions", schemas.ACTIONS)
    log.info("catalogue: %d actions", out.count())
    return out


def catalogue_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the action catalogue from landed marketplace responses, replacing the previous snapshot."""
    return build_catalogue(Tables(spark, root), run_dir(spark, "catalogue"))


def versioned_actions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue actions with a latest major version, most-starred first."""
    return Audit(spark, root).versioned


def top_actions(spark: SparkSession, root: str, limit: int = 9900) -> DataFrame:
    """The first ``limit`` marketplace listings, read back most-starred first."""
    a = Audit(spark, root)
    return marketplace.top_actions(a.table("marketplace_pages"), a.catalogue, limit)


def catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories listed more than once in the catalogue and whether their majors disagree."""
    return marketplace.catalogue_conflicts(Audit(spark, root).catalogue)


def validate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue detail that breaks the action record's rules, also written to the table ``quarantine``."""
    t, store = Tables(spark, root), run_dir(spark, "validate-actions")
    tables.replace_snapshot(marketplace.validate_actions(t.marketplace_pages, t.marketplace_details), f"{store}/quarantine")
    return tables.read_table(spark, f"{store}/quarantine")


def read_catalogue_snapshots(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Catalogue snapshots written under older and newer schemas, read as one table.

    Each folder is read with the current schema, so columns an older
    snapshot lacks (such as commit_sha) come back as null.
    """
    frames = [spark.read.schema(schemas.ACTIONS).parquet(f) for f in folders]
    return tables.evolve_schema(frames, schemas.ACTIONS)
