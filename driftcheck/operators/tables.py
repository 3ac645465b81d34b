"""Writing tables: snapshots, upserts, set inserts, schema evolution and validation.

Plain Parquet has no MERGE, and a job must never overwrite the path it
reads.  Every write therefore goes to a new snapshot folder; a small pointer
file names the current one and is replaced only after the snapshot is
complete, so readers see either the old or the new table, never a half one.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER_PREFIX = "_CURRENT-"


def jvm_of(spark: SparkSession):
    return spark.sparkContext._jvm


def file_system(spark: SparkSession, path: str):
    jpath = jvm_of(spark).org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def child_path(base: str, leaf: str) -> str:
    return base.rstrip("/") + "/" + leaf if "://" in base else os.path.join(base, leaf)


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file under a name that does not exist yet: write a sibling, then rename."""
    fs, target = file_system(spark, path)
    tmp = jvm_of(spark).org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, target = file_system(spark, path)
    jio = jvm_of(spark).java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(target), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the current snapshot of a table, or None when it has none yet.

    Each published snapshot adds a pointer file whose name sorts after the
    earlier ones; the greatest name is current.  Pointers are never rewritten.
    """
    fs, jdir = file_system(spark, table_dir)
    if not fs.exists(jdir):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(jdir)]
    pointers = sorted(n for n in names if n.startswith(POINTER_PREFIX) and n.endswith(".json"))
    if not pointers:
        return None
    return json.loads(read_small_file(spark, child_path(table_dir, pointers[-1])))["snapshot"]


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current snapshot of a table, read with ``schema`` when given."""
    snap = current_snapshot(spark, table_dir)
    if snap is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snap)


def replace_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new snapshot folder of the table, then make it current.

    The previous snapshot stays readable until the new one is complete, and
    the folder being read is never written: a job may read a table's current
    snapshot and replace it in the same plan.  A rerun after a stop writes a
    fresh folder with the same rows; a half-written folder is never current.
    """
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    snap = child_path(table_dir, f"snapshot-{stamp}")
    df.write.mode("errorifexists").parquet(snap)
    write_new_file(spark, child_path(table_dir, f"{POINTER_PREFIX}{stamp}.json"), json.dumps({"snapshot": snap}))
    return snap


def replace_snapshot_marked(df: DataFrame, table_dir: str, marker: dict) -> str:
    """replace_snapshot, also leaving ``marker`` as ``_BATCH.json`` inside the snapshot before it turns current."""
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    snap = child_path(table_dir, f"snapshot-{stamp}")
    df.write.mode("errorifexists").parquet(snap)
    write_new_file(spark, child_path(snap, "_BATCH.json"), json.dumps(marker))
    write_new_file(spark, child_path(table_dir, f"{POINTER_PREFIX}{stamp}.json"), json.dumps({"snapshot": snap}))
    return snap


def latest_by_key(batch: DataFrame, key: list[str], seq: Column | str) -> DataFrame:
    """One row per key of a batch: the row with the largest ``seq``."""
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    cols = [c for c in batch.columns if c not in key]
    staged = batch.select(*key, seq_col.alias("_seq"), F.struct(*cols).alias("_row"))
    best = staged.groupBy(*key).agg(F.max_by("_row", "_seq").alias("_row"))
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def upsert(table: DataFrame, batch: DataFrame, key: list[str], seq: Column | str | None = None) -> DataFrame:
    """Merge a batch into a table by key; the batch row replaces the whole table row.

    Within the batch the largest ``seq`` per key wins (when ``seq`` is given,
    else the batch must already be one row per key).  Keys absent from the
    batch keep their row.  Applying the same batch twice gives the same table.
    """
    rows = latest_by_key(batch, key, seq) if seq is not None else batch
    rows = rows.select(*table.columns)
    kept = table.join(rows.select(*key), key, "left_anti")
    return kept.unionByName(rows)


def insert_set(table: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Add rows whose key is not yet in the table; existing rows are kept as they are."""
    fresh = rows.select(*table.columns).dropDuplicates(key).join(table.select(*key), key, "left_anti")
    return table.unionByName(fresh)


def evolve_schema(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Read snapshots written under older schemas as one table in ``schema``.

    Columns missing from an older snapshot come back as null.
    """
    out = None
    for df in frames:
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
        out = aligned if out is None else out.unionByName(aligned)
    return out


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys that occur more than once: the key columns and their count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def assert_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Raise when ``df`` repeats a key."""
    clash = key_violations(df, key).limit(1).collect()
    if clash:
        raise ValueError(f"{what}: key {key} repeats, e.g. {clash[0].asDict()}")
