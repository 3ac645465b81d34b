"""Exactly-once output of micro-batches without deleting anything.

A micro-batch writes its rows to a fresh folder and then publishes a small
commit file for its stream and batch id.  Batch ids start again with a new
checkpoint, so the stream's own id belongs to the name.  A replayed batch whose commit exists is
skipped; a folder without a commit (a stopped attempt) is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftcheck.operators.tables import child_path, file_system, read_small_file, write_new_file

COMMIT_PREFIX = "_COMMIT-"


def stream_id(spark: SparkSession) -> str:
    """Inside foreachBatch, the id that the stream's checkpoint keeps across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def _commit_name(stream: str, batch_id: int) -> str:
    return f"{COMMIT_PREFIX}{stream}-{batch_id:012d}.json"


def is_committed(spark: SparkSession, out_dir: str, stream: str, batch_id: int) -> bool:
    fs, path = file_system(spark, child_path(out_dir, _commit_name(stream, batch_id)))
    return fs.exists(path)


def commit_batch(spark: SparkSession, out_dir: str, batch_id: int, frames: dict[str, DataFrame]) -> None:
    """Write each named frame of one micro-batch, then publish its commit file."""
    stream = stream_id(spark)
    if is_committed(spark, out_dir, stream, batch_id):
        return
    attempt = uuid.uuid4().hex[:12]
    folders = {}
    for name, df in frames.items():
        folder = child_path(out_dir, f"{name}/batch-{batch_id:012d}-{attempt}")
        df.write.mode("errorifexists").parquet(folder)
        folders[name] = folder
    write_new_file(spark, child_path(out_dir, _commit_name(stream, batch_id)), json.dumps({"batch": batch_id, "folders": folders}))


def committed(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """All committed rows of one named output, read with ``schema``."""
    fs, jdir = file_system(spark, out_dir)
    folders = []
    if fs.exists(jdir):
        for st in fs.listStatus(jdir):
            leaf = st.getPath().getName()
            if leaf.startswith(COMMIT_PREFIX):
                entry = json.loads(read_small_file(spark, child_path(out_dir, leaf)))
                if name in entry["folders"]:
                    folders.append(entry["folders"][name])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
