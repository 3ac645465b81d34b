"""The usage table as JSON files, one folder per repository.

There are as many files as repositories, so what each of them costs decides.
On a mounted file system Spark's writer starts a process per file to set its
permissions, and its reader keeps the list of all files on the driver.  There
the tasks write, list and read the files themselves; ``root`` is a folder that
all workers share.  Other file systems are left to Spark's writer and reader.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck import schemas
from driftcheck.operators.tables import file_system

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders that hold the repositories' folders, so that many tasks can list them.
SHELVES = 256
# Lines of one file, at most: a repository with more has several, which several tasks read.
FILE_LINES = 200_000
# Lines that a task hands to Spark at once.
BATCH_LINES = 10_000
# A longer folder name ends in a digest; file systems allow 255 bytes.
NAME_LENGTH = 180


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a path of the machine's own file tree; None when it is on another file system."""
    fs, path = file_system(spark, folder)
    return fs.makeQualified(path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def folder_name(repo: str) -> str:
    """The folder of a repository: its name with all but plain characters as %XX of their UTF-8 bytes."""
    name = re.sub(rb"[^A-Za-z0-9_.-]", lambda m: b"%%%02X" % m[0][0], repo.encode()).decode()
    if len(name) > NAME_LENGTH:
        name = f"{name[:NAME_LENGTH - 65]}-{hashlib.sha256(repo.encode()).hexdigest()}"
    return f"repo={name}"


def _writer(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the lines, which come sorted by repository; a file gets its name once it is complete."""
        task, files = TaskContext.get(), 0
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for (shelf, repo), group in groupby(rows, key=lambda row: row[:2]):
            folder = os.path.join(root, f"shelf={shelf}", folder_name(repo))
            os.makedirs(folder, exist_ok=True)
            for n, first in enumerate(group):
                name = f"part-{task.partitionId():05d}-{n:05d}.json"
                started = os.path.join(folder, f".{name}-{task.taskAttemptId()}")
                with open(started, "w", encoding="utf-8", newline="\n") as out:
                    out.writelines(line + "\n" for _, _, line in chain([first], islice(group, FILE_LINES - 1)))
                os.replace(started, os.path.join(folder, name))
                files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return run


def write_usage_json(usage: DataFrame, folder: str) -> None:
    """Write usage as JSON, one folder per repository (``repo=<name>/``).

    The repository name travels inside each row as well, so names with
    dots, a leading dot or any Unicode survive the round trip; the folder only
    groups the files.  Rows are gathered by repository, and adaptive execution
    splits a large repository into as many writer tasks as its size needs.
    """
    rows = usage.select(*schemas.USAGE_COLUMNS)
    root = mounted_path(usage.sparkSession, folder)
    if root is None:
        keyed = rows.withColumn("repo", F.col("repo_full_name"))
        keyed.hint("rebalance", "repo").write.mode("errorifexists").partitionBy("repo").json(folder)
        return
    os.makedirs(root)
    repo = F.coalesce("repo_full_name", F.lit(""))
    lines = rows.select(F.pmod(F.hash(repo), F.lit(SHELVES)).alias("shelf"), repo.alias("repo"), F.to_json(F.struct(*rows.columns)).alias("line"))
    gathered = lines.hint("rebalance", "repo").sortWithinPartitions("repo")
    gathered.mapInArrow(_writer(root), "files long").agg(F.sum("files")).collect()


def _visible(name: str) -> bool:
    """Whether Spark's readers would read a file or folder of this name."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def _files_below(path: str) -> Iterator[str]:
    if os.path.isfile(path):
        yield path
    for folder, inside, names in os.walk(path):
        inside[:] = filter(_visible, inside)
        yield from (os.path.join(folder, name) for name in names if _visible(name))


def _lines_of(path: str) -> Iterator[str]:
    with open(path, encoding="utf-8", newline="\n") as file:
        yield from file


def _each(strings_of, name: str):
    """A mapInArrow function that gives the strings that ``strings_of`` finds at each path, as column ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = chain.from_iterable(strings_of(path) for batch in batches for path in batch.column(0).to_pylist())
        while some := list(islice(found, BATCH_LINES)):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], names=[name])

    return run


def read_usage_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read every JSON file under ``folder`` recursively with the declared usage schema."""
    root = mounted_path(spark, folder)
    if root is None:
        rows = spark.read.schema(schemas.USAGE).option("recursiveFileLookup", "true").json(folder)
        return rows.select(*schemas.USAGE_COLUMNS).distinct()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = spark.createDataFrame([(os.path.join(root, name),) for name in os.listdir(root) if _visible(name)], "path string")
    files = tops.repartition(tasks, "path").mapInArrow(_each(_files_below, "path"), "path string")
    lines = files.repartition(tasks, "path").mapInArrow(_each(_lines_of, "line"), "line string")
    rows = lines.select(F.from_json("line", schemas.USAGE).alias("row")).where(F.col("row").isNotNull())
    return rows.select(*[F.col("row")[c].alias(c) for c in schemas.USAGE_COLUMNS]).distinct()
