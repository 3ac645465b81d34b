"""Streams whose state is the latest landed row per key: ledger lookups and catalogue details.

Each micro-batch upserts its rows into a small keyed table (the later
``fetched_at`` wins, whatever the arrival order) and publishes a new
snapshot.  The snapshot records the last batch of every stream that fed it, so a
replayed batch is skipped and a new checkpoint's batches are not.  The state holds one row per key and grows with the number of PRs
or catalogue entries, not with the stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.operators import tables
from driftcheck.streaming.commits import stream_id


def _last_batches(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """The last merged batch by stream id."""
    snap = tables.current_snapshot(spark, state_dir)
    if snap is None:
        return {}
    marker = f"{snap}/_BATCH.json"
    fs, path = tables.file_system(spark, marker)
    return json.loads(tables.read_small_file(spark, marker))["batches"] if fs.exists(path) else {}


def merge_latest(state: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """State and batch merged so each key keeps its row with the latest fetched_at (then body)."""
    rows = batch if state is None else state.unionByName(batch)
    return tables.latest_by_key(rows, key, F.struct("fetched_at", "body"))


def start(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    key: list[str],
    state_dir: str,
    checkpoint: str,
    keep=None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that keeps the latest row per ``key`` of rows landing in ``landing``.

    ``keep`` is an optional filter applied before merging (failed lookups
    never overwrite a status).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    columns = [f.name for f in schema.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stream_name, done = stream_id(session), _last_batches(session, state_dir)
        if batch_id <= done.get(stream_name, -1):
            return
        rows = batch.where(keep) if keep is not None else batch
        state = tables.read_table(session, state_dir, schema)
        merged = merge_latest(state, rows.select(*columns), key)
        tables.replace_snapshot_marked(merged, state_dir, {"batches": {**done, stream_name: batch_id}})

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def state(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The current latest-row table (empty before the first batch)."""
    df = tables.read_table(spark, state_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)
