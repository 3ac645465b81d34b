"""What workflow files said at other times: all landed fetches, not only the latest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.versions import CATALOGUE_TAG_PATTERN, MAJOR_DIGITS_PATTERN, detected_major, is_full_sha
from driftcheck.operators.scan import reference_lines
from driftcheck.operators.sizing import join_small
from driftcheck.sources.corpus import FILE_KEY, yaml_suffix


def file_versions(files: DataFrame) -> DataFrame:
    """Every fetch of every YAML file: repo_full_name, path, fetched_at, next_at and lines.

    ``lines`` holds the reference lines of that version (null if its content
    is null or not UTF-8) and ``next_at`` the time of the following fetch.
    Repeated rows of a fetch count once.  Texts are scanned where they are
    read; only their reference lines are shuffled.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    rows = files.where(yaml_suffix(F.col("path"))).select(*FILE_KEY, "fetched_at", reference_lines(text).alias("lines"))
    in_order = Window.partitionBy(*FILE_KEY).orderBy("fetched_at")
    once = rows.withColumn("before", F.lag("fetched_at").over(in_order)).where("before is null or before < fetched_at")
    return once.select(*FILE_KEY, "fetched_at", F.lead("fetched_at").over(in_order).alias("next_at"), "lines")


def reference_history(versions: DataFrame) -> DataFrame:
    """Actions that a file added, removed or moved to other versions, against its previous readable version.

    Columns: repo_full_name, path, fetched_at, action_name, change ('added',
    'removed' or 'changed'), old_versions and new_versions (distinct, in
    binary order).  Moved and repeated lines alone give no row.
    """
    in_order = Window.partitionBy(*FILE_KEY).orderBy("fetched_at")
    pairs = versions.where("lines is not null").select(*FILE_KEY, "fetched_at", "lines", F.lag("lines").over(in_order).alias("old"))
    none = F.lit(None).cast("string")
    was = F.transform("old", lambda r: F.struct(r.action_name.alias("action_name"), r.action_version.alias("old"), none.alias("new")))
    now = F.transform("lines", lambda r: F.struct(r.action_name.alias("action_name"), none.alias("old"), r.action_version.alias("new")))
    uses = pairs.where("old is not null and old <> lines").select(*FILE_KEY, "fetched_at", F.inline(F.concat(was, now)))
    sets = uses.groupBy(*FILE_KEY, "fetched_at", "action_name").agg(
        F.sort_array(F.collect_set("old")).alias("old_versions"), F.sort_array(F.collect_set("new")).alias("new_versions")
    )
    change = F.when(F.size("old_versions") == 0, "added").when(F.size("new_versions") == 0, "removed").otherwise("changed")
    return sets.where("old_versions <> new_versions").select(
        *FILE_KEY, "fetched_at", "action_name", change.alias("change"), "old_versions", "new_versions"
    )


def lines_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The reference lines that files had at a moment, one row each."""
    then = F.lit(moment).cast("timestamp_ntz")
    current = versions.where((F.col("fetched_at") <= then) & (F.col("next_at").isNull() | (F.col("next_at") > then)))
    return current.select(*FILE_KEY, F.inline("lines"))


def commits_in_force(versions: DataFrame, tag_elements: DataFrame, moment: dt.datetime) -> DataFrame:
    """What every line ran at a moment: the commit behind its version, and the fetch that shows it.

    A full commit stands for itself.  A tag's commit comes from the latest
    fetch up to the moment that lists the tag, else from the first one after
    it; ties go to the smaller page, then the first position.  Branches and
    unknown tags stay with nulls.
    """
    then = F.lit(moment).cast("timestamp_ntz")
    place = [F.col("page"), F.col("position")]
    shown = F.struct("commit_sha", F.col("fetched_at").alias("seen_at"))
    is_past = F.col("fetched_at") <= then
    past = F.max_by(F.when(is_past, shown), F.when(is_past, F.struct("fetched_at", *[(-c).alias(f"p{i}") for i, c in enumerate(place)])))
    later = F.min_by(F.when(~is_past, shown), F.when(~is_past, F.struct("fetched_at", *place)))
    known = tag_elements.groupBy("action_name", F.col("tag").alias("action_version")).agg(F.coalesce(past, later).alias("shown"))
    pinned = is_full_sha(F.col("action_version"))
    found = join_small(lines_at(versions, moment), known, ["action_name", "action_version"], "left")
    return found.select(
        *FILE_KEY,
        "line_number",
        "action_name",
        "action_version",
        F.when(pinned, F.col("action_version")).otherwise(F.col("shown.commit_sha")).alias("commit_sha"),
        F.when(~pinned, F.col("shown.seen_at")).alias("seen_at"),
    )


def outdated_trend(versions: DataFrame, releases: DataFrame, months: list[dt.date]) -> DataFrame:
    """By month and action: lines, their repositories, the latest major released by then and the lines behind it.

    A month means its first midnight; only fetches and releases before it
    count.  A version of a file is spread to the months it was current in, so
    every file is read once, whatever the number of months.
    """
    all_months = F.array(*[F.lit(m) for m in months])
    start = lambda m: m.cast("timestamp_ntz")
    held = F.filter(all_months, lambda m: (F.col("fetched_at") < start(m)) & (F.col("next_at").isNull() | (F.col("next_at") >= start(m))))
    current = versions.select("repo_full_name", F.explode(held).alias("month"), "lines")
    lines = current.select("repo_full_name", "month", F.inline("lines")).where(F.col("action_version").startswith("v"))
    major = F.regexp_extract("tag_name", CATALOGUE_TAG_PATTERN, 1)
    majors = releases.where(F.col("is_final") & major.rlike(MAJOR_DIGITS_PATTERN)).select("action_name", major.cast("long").alias("major"), "published_at")
    out = majors.select("action_name", "major", F.explode(F.filter(all_months, lambda m: F.col("published_at") < start(m))).alias("month"))
    latest = out.groupBy("month", "action_name").agg(F.max("major").alias("latest_major"))
    behind = F.coalesce(detected_major(F.col("action_version")) < F.col("latest_major"), F.lit(False))
    # One row per repository first, so a common action is no hot key and no repository has to be told apart again.
    counted = join_small(lines, latest, ["month", "action_name"], "left").groupBy("month", "action_name", "repo_full_name").agg(
        F.count("*").alias("n"), F.count_if(behind).alias("n_behind"), F.max("latest_major").alias("latest_major")
    )
    return counted.groupBy("month", "action_name").agg(
        F.sum("n").alias("n_lines"),
        F.count("repo_full_name").alias("n_repositories"),
        F.max("latest_major").alias("latest_major"),
        F.sum("n_behind").alias("n_outdated"),
    )
