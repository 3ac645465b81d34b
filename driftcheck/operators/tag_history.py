"""Tags over time: how old a version is, which commits a tag had, and which lines follow a moved tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.versions import MAJOR_DIGITS_PATTERN, catalogue_major, detected_major, is_full_sha
from driftcheck.operators.findings import FINDING_KEY
from driftcheck.operators.sizing import broadcast_if_small, join_small
from driftcheck.sources.marketplace import one_per_action_key

DAY_SECONDS = 86400


def outdated_age(mentions: DataFrame, places: DataFrame) -> DataFrame:
    """How many releases and full days each outdated line's version is behind the latest one.

    ``places`` is release_places: with every version's place in the ordered
    history, counting the releases in between is a subtraction, not a join
    over a range.  Unknown times give nulls; a version newer than the latest
    one is 0 behind.
    """
    end = lambda name, known: known.select(
        "action_name", F.col("tag").alias(f"{name}_tag"), F.col("published_at").alias(f"{name}_at"), F.col("place").alias(f"{name}_place")
    )
    rows = mentions.select(*FINDING_KEY, "action_name", "action_version", "latest_version")
    rows = rows.withColumn("detected_tag", F.col("action_version")).withColumn("latest_tag", F.col("latest_version"))
    both = join_small(rows, end("detected", places), ["action_name", "detected_tag"], "left")
    both = join_small(both, end("latest", places.where("exact")), ["action_name", "latest_tag"], "left")
    seconds = F.timestamp_diff("SECOND", F.col("detected_at"), F.col("latest_at"))
    return both.select(
        *rows.columns[:6],
        "detected_at",
        "latest_at",
        F.when(seconds <= 0, 0).otherwise(F.col("latest_place") - F.col("detected_place")).cast("long").alias("releases_behind"),
        F.when(seconds <= 0, 0).otherwise(F.floor(seconds / DAY_SECONDS)).cast("long").alias("days_behind"),
    )


def moved_tag_exposure(lines: DataFrame, tag_elements: DataFrame, moved: DataFrame, repositories: DataFrame) -> DataFrame:
    """Lines whose tag was moved to another commit, with the last time at which it showed another one.

    ``moved`` is moving_tags over the same ``tag_elements``.
    """
    tag = ["action_name", "tag"]
    others = tag_elements.join(moved, tag).where("commit_sha <> latest_sha").groupBy(*tag).agg(F.max("fetched_at").alias("moved_after"))
    known = moved.join(others, tag).select("action_name", F.col("tag").alias("action_version"), "first_sha", "latest_sha", "moved_after")
    exposed = join_small(lines.select(*FINDING_KEY, "action_name", "action_version").distinct(), known, ["action_name", "action_version"], "inner")
    stars = repositories.select("repo_full_name", "stars")
    return join_small(exposed, stars, "repo_full_name", "left").select(
        *FINDING_KEY, "action_name", "action_version", "first_sha", "latest_sha", "moved_after", "stars"
    )


def majors_of_commits(tag_elements: DataFrame) -> DataFrame:
    """The highest major version among all tags that ever pointed at a commit: action_name, commit_sha, pinned_major."""
    digits = F.substring(catalogue_major(F.col("tag")), 2, 1 << 30)
    major = F.when(digits.rlike(MAJOR_DIGITS_PATTERN), digits.cast("long"))
    return tag_elements.groupBy("action_name", "commit_sha").agg(F.max(major).alias("pinned_major"))


def outdated_pins(lines: DataFrame, tag_elements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines pinned to a full commit, with the major version it belongs to and whether that is behind the catalogue.

    The tags of every fetch count, so a commit is still known after its tag
    has moved on.  Lines with unknown commits stay, as not outdated.
    """
    pins = lines.where(is_full_sha(F.col("action_version")))
    pins = pins.select(*FINDING_KEY, "action_name", F.col("action_version").alias("commit_sha")).distinct()
    known = join_small(pins, majors_of_commits(tag_elements), ["action_name", "commit_sha"], "left")
    latest = broadcast_if_small(one_per_action_key(catalogue).select("action_name", "latest_major_version"))
    behind = F.col("pinned_major") < detected_major(F.col("latest_major_version"))
    return known.join(latest, "action_name", "left").select(
        *FINDING_KEY, "action_name", "commit_sha", "pinned_major", "latest_major_version", F.coalesce(behind, F.lit(False)).alias("is_outdated")
    )
