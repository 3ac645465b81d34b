"""Everything a workflow runs, through the repository's own actions and reusable workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.operators.extract import FILE, REFERENCE, STEP
from driftcheck.sources.corpus import FILE_KEY
from driftcheck.sources.pulls import WORKFLOW_DIR

# A folder stands for the first of these files that it has.
ACTION_FILES = ("action.yml", "action.yaml")


def local_links(documents: DataFrame) -> DataFrame:
    """Files of a repository that run other files of it: repo_full_name, path and target.

    ``documents`` is the output of parse_documents.  A local reference names a
    file, or a folder with an action file; one without a file has no link.
    """
    refs = documents.where(F.col("kind").isin(REFERENCE, STEP) & F.col("value").startswith("./"))
    named = refs.select(*FILE_KEY, F.regexp_replace(F.substring("value", 3, 1 << 30), "/\\z", "").alias("name")).distinct()
    folder = F.when(F.col("name") == "", F.lit("")).otherwise(F.concat("name", F.lit("/")))
    places = F.array(F.col("name"), *[F.concat(folder, F.lit(f)) for f in ACTION_FILES])
    tried = named.select(*FILE_KEY, "name", F.posexplode(places).alias("turn", "target"))
    files = documents.where(F.col("kind") == FILE).select("repo_full_name", F.col("path").alias("target"))
    found = tried.join(files, ["repo_full_name", "target"]).groupBy(*FILE_KEY, "name").agg(F.min_by("target", "turn").alias("target"))
    return found.select(*FILE_KEY, "target").distinct()


def workflow_dependencies(documents: DataFrame, store: str) -> DataFrame:
    """Outside references that each workflow reaches: repo_full_name, path, action_raw and depth.

    ``depth`` is the smallest number of local references on the way, 0 for
    the workflow's own.  Each step joins the files reached last with the local
    links and goes on with those not reached before, so circles end.  Steps
    are written below ``store`` and are as many as the longest chain is long.
    """
    spark = documents.sparkSession
    links_path = f"{store}/links"
    local_links(documents).write.parquet(links_path)
    links = spark.read.parquet(links_path)
    starts = documents.where((F.col("kind") == FILE) & F.col("path").startswith(WORKFLOW_DIR))
    latest = starts.select(*FILE_KEY, F.col("path").alias("file"), F.lit(0).alias("depth"))
    steps: list[str] = []
    while True:
        steps.append(f"{store}/reached-{len(steps)}")
        latest.write.parquet(steps[-1])
        latest, reached = spark.read.parquet(steps[-1]), spark.read.parquet(*steps)
        if latest.isEmpty():
            break
        on = links.select("repo_full_name", F.col("path").alias("file"), "target")
        following = latest.join(on, ["repo_full_name", "file"]).select(*FILE_KEY, F.col("target").alias("file")).distinct()
        fresh = following.join(reached, [*FILE_KEY, "file"], "left_anti")
        latest = fresh.withColumn("depth", F.lit(len(steps)))
    refs = documents.where(F.col("kind").isin(REFERENCE, STEP) & ~F.col("value").startswith("./"))
    outside = refs.select("repo_full_name", F.col("path").alias("file"), F.col("value").alias("action_raw")).distinct()
    return reached.join(outside, ["repo_full_name", "file"]).groupBy(*FILE_KEY, "action_raw").agg(F.min("depth").alias("depth"))
