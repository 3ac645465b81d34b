"""The packed corpus of checked-out repository files.

The landed table holds one row per fetched file: ``repo_full_name``, ``path``
(repository relative), ``content`` (raw bytes), ``fetched_at`` and
``blob_sha``.  A file may be fetched several times; only its latest fetch is
current.  All work here is keyed by ``(repo_full_name, path)``, never by the
repository alone, so a huge repository spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_KEY = ["repo_full_name", "path"]

# Number of tasks that parse the corpus.  Parsing YAML costs CPU per byte, so
# the count is set explicitly rather than left to byte-based coalescing; the
# default is the session's shuffle partition count.  Aim for about 16 MB of
# workflow text per task.
CORPUS_PARTITIONS_CONF = "spark.driftcheck.corpus.partitions"


def corpus_partitions(spark) -> int:
    value = spark.conf.get(CORPUS_PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(value))


def latest_fetches(files: DataFrame) -> DataFrame:
    """The latest fetch of every (repo_full_name, path), whatever its content.

    Rows equal in the key and ``fetched_at`` are copies of one fetch, so any
    of them may win.  A ``row_number`` window keeps one row per key; Spark
    applies the ``rn = 1`` limit inside each task before the shuffle, so
    older fetches and copies mostly never cross the network, and the key
    includes the path, so a huge repository spreads over many tasks.
    """
    w = Window.partitionBy(*FILE_KEY).orderBy(F.desc("fetched_at"))
    ranked = files.select(*FILE_KEY, "content", "fetched_at").withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def yaml_suffix(path) -> object:
    """Workflow-like files: the path ends with ".yml" or ".yaml", case-sensitive."""
    return path.endswith(".yml") | path.endswith(".yaml")


def current_yaml_files(files: DataFrame) -> DataFrame:
    """Latest fetch of each YAML file, with ``text`` decoded when it is valid UTF-8.

    Columns: repo_full_name, path, content (bytes), fetched_at, text (null when
    the content is null or not valid UTF-8), skip_reason.
    """
    # Keys are never null in landed rows; saying so explicitly keeps every
    # branch that reads the corpus identical, so Spark reuses one shuffle.
    keyed = files.where(F.col("repo_full_name").isNotNull() & F.col("path").isNotNull())
    yaml_rows = keyed.where(yaml_suffix(F.col("path"))).select(*FILE_KEY, "content", "fetched_at")
    # Hash-partitioning by the file key here is the one shuffle of the corpus:
    # the deduplication window and the parse stage both run on it.
    spread = yaml_rows.repartition(corpus_partitions(files.sparkSession), *FILE_KEY)
    latest = latest_fetches(spread)
    decoded = F.try_validate_utf8(F.col("content").cast("string"))
    return latest.select(
        *FILE_KEY,
        "content",
        "fetched_at",
        decoded.alias("text"),
        F.when(F.col("content").isNull(), F.lit("null_content"))
        .when(decoded.isNull(), F.lit("not_utf8"))
        .alias("skip_reason"),
    )


def read_workflow_files(files: DataFrame) -> DataFrame:
    """The current corpus: one row per readable YAML file.

    Columns: repo_full_name, path, content (decoded text, unchanged: line
    endings, a byte-order mark and all characters kept), fetched_at.  A file
    whose latest fetch is null or not UTF-8 is skipped; an older readable
    fetch never stands in for it.  Files anywhere in the tree count.
    """
    current = current_yaml_files(files)
    return current.where(F.col("skip_reason").isNull()).select(
        *FILE_KEY, F.col("text").alias("content"), "fetched_at"
    )


def skipped_workflow_files(files: DataFrame) -> DataFrame:
    """Current YAML files that cannot be read, with the reason (null_content, not_utf8)."""
    current = current_yaml_files(files)
    return current.where(F.col("skip_reason").isNotNull()).select(
        *FILE_KEY, "fetched_at", F.col("skip_reason").alias("reason")
    )


def find_pr_templates(files: DataFrame) -> DataFrame:
    """Per repository, the PR template file directly inside ``.github/``.

    A file counts when its path is ``.github/NAME`` with no further "/" and
    NAME lower-cased is ``pull_request_template.md``; templates in subfolders
    or elsewhere do not.  The latest fetch must be valid UTF-8.  With several
    (names differing in case) the smallest path wins.  Output: repo_full_name,
    path, content.
    """
    name = F.substring(F.col("path"), 9, 1 << 30)
    candidates = files.where(
        F.col("path").startswith(".github/")
        & ~name.contains("/")
        & (F.lower(name) == F.lit("pull_request_template.md"))
    ).select(*FILE_KEY, "content", "fetched_at")
    latest = latest_fetches(candidates)
    decoded = latest.select(*FILE_KEY, F.try_validate_utf8(F.col("content").cast("string")).alias("text"))
    readable = decoded.where(F.col("text").isNotNull())
    best = readable.groupBy("repo_full_name").agg(F.min_by(F.struct("path", "text"), "path").alias("t"))
    return best.select("repo_full_name", F.col("t.path").alias("path"), F.col("t.text").alias("content"))


def fetched_repositories(files: DataFrame) -> DataFrame:
    """Distinct repositories with at least one landed file row (any path, any content)."""
    return files.select("repo_full_name").distinct()
