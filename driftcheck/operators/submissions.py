"""Pull requests ready to send, checked against the repository as it is now, and a last look at every changed line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.functions.refs import LINE_BREAK, USES_LINE_PATTERN
from driftcheck.operators.proposals import DEFAULT_BASE_BRANCH
from driftcheck.sources.corpus import FILE_KEY
from driftcheck.sources.ledger import DEFAULT_HOST

GONE, ARCHIVED = "gone", "archived"
UNPLANNED, UNKNOWN_TAG = "unplanned", "unknown_tag"


def latest_lookups(details: DataFrame) -> DataFrame:
    """Each repository's latest lookup that got an answer: held_back (gone, archived or null) and base."""
    answered = details.where(F.col("http_status").isin(200, 404))
    latest = answered.groupBy("repo_full_name").agg(F.max_by(F.struct("http_status", "body"), F.struct("fetched_at", "http_status", "body")).alias("l"))
    parsed = latest.select("repo_full_name", F.col("l.http_status").alias("http_status"), F.from_json("l.body", schemas.REPOSITORY_DETAIL).alias("d"))
    return parsed.select(
        "repo_full_name",
        F.when(F.col("http_status") == 404, F.lit(GONE)).when(F.col("d.archived"), F.lit(ARCHIVED)).alias("held_back"),
        F.coalesce("d.default_branch", F.lit(DEFAULT_BASE_BRANCH)).alias("base"),
    )


def submissions(planned: DataFrame, details: DataFrame, login: str, host: str = DEFAULT_HOST) -> DataFrame:
    """One pull request per proposed change, with head, base, compare address, title, body and held_back.

    The base is the default branch of the latest lookup, else the one that the
    proposal knows.  ``held_back`` says why a request cannot be sent.
    """
    known = latest_lookups(details).withColumnRenamed("base", "found")
    rows = planned.where(F.col("outcome") == "proposed").join(known, "repo_full_name", "left")
    rows = rows.withColumn("base", F.coalesce("found", "base_branch"))
    head = F.concat(F.lit(f"{login}:"), "branch_name")
    own = F.concat(F.lit(f"{login}:"), F.split_part("repo_full_name", F.lit("/"), F.lit(2)), F.lit(":"), "branch_name")
    address = F.concat(F.lit(f"https://{host}/"), "repo_full_name", F.lit("/compare/"), "base", F.lit("..."), own, F.lit("?expand=1"))
    return rows.select("repo_full_name", head.alias("head"), "base", address.alias("compare_url"), "title", "body", "held_back")


def altered_lines(patches: DataFrame, files: DataFrame) -> DataFrame:
    """Every line that a rewrite changes: repo_full_name, path, line_number, action_name, old_version and new_version.

    A line can hold several references; the first whose version differs counts.
    """
    both = patches.where("changed").join(files.select(*FILE_KEY, "content"), FILE_KEY)
    pairs = F.arrays_zip(F.split("content", LINE_BREAK, -1).alias("old"), F.split("new_content", LINE_BREAK, -1).alias("new"))
    lines = both.select(*FILE_KEY, F.posexplode(pairs).alias("at", "l")).where("l.old <> l.new")
    refs = lambda text, group: F.regexp_extract_all(text, F.lit(USES_LINE_PATTERN), F.lit(group))
    found = F.arrays_zip(
        refs("l.old", 1).alias("action_name"), refs("l.old", 2).alias("old_version"), refs("l.new", 2).alias("new_version")
    )
    first = F.try_element_at(F.filter(found, lambda r: ~r.old_version.eqNullSafe(r.new_version)), F.lit(1))
    return lines.select(*FILE_KEY, (F.col("at") + 1).cast("int").alias("line_number"), first.alias("r")).select(*FILE_KEY, "line_number", "r.*")


def verify_rewrites(altered: DataFrame, queue: DataFrame, tags: DataFrame) -> DataFrame:
    """``altered`` lines with ``problem``: unplanned, unknown_tag or null.

    A change is planned if the queue has that action and pair of versions for
    the file, on whatever line; its new version must be a known tag.
    """
    change = [*FILE_KEY, "action_name", "old_version", "new_version"]
    planned = queue.select(*FILE_KEY, "action_name", F.col("action_version").alias("old_version"), F.col("latest_version").alias("new_version"))
    known = tags.select("action_name", F.col("tag").alias("new_version"), F.lit(True).alias("is_known")).distinct()
    joined = altered.join(planned.distinct().withColumn("is_planned", F.lit(True)), change, "left").join(known, ["action_name", "new_version"], "left")
    problem = F.when(F.col("is_planned").isNull(), F.lit(UNPLANNED)).when(F.col("is_known").isNull(), F.lit(UNKNOWN_TAG))
    return joined.select(*FILE_KEY, "line_number", "action_name", "old_version", "new_version", problem.alias("problem"))
