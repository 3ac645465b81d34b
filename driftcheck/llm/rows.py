"""Running a Python function over the texts of a table in bounded Arrow slices."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from driftcheck.session import checkpoint_dir

# Text bytes handed to a function at once.  A single longer text still goes
# through whole, alone.
SLICE_BYTES = 4 << 20

# Bytes of all texts together that a model is fitted on, at most.
SAMPLE_BYTES = 48 << 20

ROW = "row"
PLACE, SIZE, KEY = "_text_place", "_text_size", "_text_key"


def ship_by_value(module: str) -> None:
    """Send the functions of a module to the Python workers with the job, so that workers need no copy of it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship_by_value(__name__)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` together."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // max_bytes
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


def give_back() -> None:
    """Return free memory to the system: Spark keeps Python workers for later tasks, and so whatever they have grown to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def over_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    work: Callable[[list], dict],
    fields: list[tuple[str, T.DataType]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Columns that ``work`` computes from a text column, beside the kept columns in the struct ``row``.

    ``work`` gets a list of texts (None for null) and returns one list or
    array per name in ``fields``.  Packing the kept columns in a struct means
    that their names never clash with the computed ones.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias(ROW), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([packed.schema[ROW], *[T.StructField(n, t) for n, t in fields]])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                made = work(part.column("text").to_pylist())
                arrays = [part.column(ROW), *[pa.array(made[n], type=target.field(n).type) for n, _ in fields]]
                yield pa.RecordBatch.from_arrays(arrays, names=[ROW, *[n for n, _ in fields]])
        give_back()

    return packed.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back: later steps start from the files."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, text: str = "text", key: str | None = None) -> DataFrame:
    """``df`` with the columns by which sample_texts picks: the text's hash and length, and the row's id if it has one.

    Add them before a join: only they move through it then, and the few texts
    that are picked in the end.
    """
    own = F.col(f"`{text}`")
    return df.withColumns({PLACE: F.xxhash64(own), SIZE: F.octet_length(own), KEY: F.col(f"`{key}`") if key else F.lit(0)})


def texts_and(df: DataFrame, text: str, *others: Column) -> DataFrame:
    """The column ``text`` and others, with those of ``placed``, which are added if they are missing."""
    return (df if PLACE in df.columns else placed(df, text)).select(F.col(f"`{text}`").alias("text"), PLACE, SIZE, KEY, *others)


def sample_texts(texts: DataFrame, rows: int, max_bytes: int = SAMPLE_BYTES) -> list[str]:
    """At most ``rows`` different texts of a table from texts_and, picked by hash whatever the partitions are.

    A text that very many rows repeat counts once.  First hashes alone are
    compared, and only the share of them that fills the sample with a margin,
    so what reaches Spark's driver grows with neither the table nor the number
    of tasks.  All texts together have at most ``max_bytes``.
    """
    different = texts.agg(F.approx_count_distinct(PLACE, 0.02)).head()[0] or 0
    last = min((1 << 63) - 1, -(1 << 63) + int((1.2 * rows + 100) / max(1, different) * (1 << 64)))
    near = texts.where(F.col(PLACE) <= F.lit(last)).groupBy(PLACE).agg(F.min(KEY).alias("key"), F.max(SIZE).alias("size"))
    picked, held = [], 0
    for place, key, size in sorted(near.collect())[:rows]:
        held += size or 0
        if held <= max_bytes:
            picked.append((place, key))
    if not picked:
        return []
    one = F.col(PLACE).isin([place for place, _ in picked]) & F.col(KEY).isin(list({key for _, key in picked}))
    return [r["text"] for r in sorted(texts.where(one).groupBy(PLACE).agg(F.min("text").alias("text")).collect())]


def fold(id_column: Column, parts: int) -> Column:
    """Number from 0 to ``parts`` - 1 that depends on nothing but the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % parts
