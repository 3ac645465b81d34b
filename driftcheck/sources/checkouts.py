"""Checked-out repositories on a shared file system, read as the file corpus.

Spark's file readers skip hidden folders such as ``.github/`` and drop files
whose names start with "_", which are exactly the files this audit needs.
The walk therefore runs in a ``mapInArrow`` stage over a manifest of
repositories, which only lists paths.  The paths are then spread over all
tasks and read, so the files of one large checkout are read by many.  The
manifest (``repo_full_name``, ``dir_name``) names the folder of each
repository below ``root``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEMPLATE_NAME = "pull_request_template.md"

FILE_ROWS = T.StructType(
    [
        T.StructField("repo_full_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("blob_sha", T.StringType()),
    ]
)
_ARROW = pa.schema(
    [
        ("repo_full_name", pa.string()),
        ("path", pa.string()),
        ("content", pa.binary()),
        ("fetched_at", pa.timestamp("us")),
        ("blob_sha", pa.string()),
    ]
)


def git_blob_sha(data: bytes) -> str:
    """The object id git gives a file's bytes."""
    return hashlib.sha1(b"blob %d\0" % len(data) + data).hexdigest()


def is_corpus_file(path: str) -> bool:
    """YAML files anywhere, and PR templates directly in ``.github``: what the audit reads."""
    folder, _, name = path.rpartition("/")
    return name.endswith((".yml", ".yaml")) or (folder == ".github" and name.lower() == TEMPLATE_NAME)


def walk_checkout(folder: str) -> Iterator[str]:
    """Relative path, with "/", of every corpus file below ``folder``, found without opening any.

    Hidden folders and files are included; the ``.git`` folder is not part of
    the checkout.  Symbolic links are never followed, to files or folders or
    as ``folder`` itself: a repository could point them at anything that the
    worker can read.  A missing folder yields nothing.
    """
    todo = [""] if not os.path.islink(folder) and os.path.isdir(folder) else []
    while todo:
        inside = todo.pop()
        with os.scandir(os.path.join(folder, inside)) as entries:
            for entry in sorted(entries, key=lambda e: e.name):
                path = inside + entry.name
                if entry.is_dir(follow_symlinks=False) and path != ".git":
                    todo.append(path + "/")
                elif entry.is_file(follow_symlinks=False) and is_corpus_file(path):
                    yield path


def _lister(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for repo, dirname in zip(batch.column("repo_full_name").to_pylist(), batch.column("dir_name").to_pylist()):
                files = list(walk_checkout(os.path.join(root, dirname)))
                columns = [pa.array(c, pa.string()) for c in ([repo] * len(files), [dirname] * len(files), files)]
                yield pa.RecordBatch.from_arrays(columns, names=["repo_full_name", "dir_name", "file"])

    return run


# A batch of file rows is sent back once it holds this many bytes of content.
OUTPUT_BATCH_BYTES = 64 << 20


def _reader(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {name: [] for name in _ARROW.names}
        held = 0
        for batch in batches:
            for repo, dirname, file in zip(*(batch.column(c).to_pylist() for c in ("repo_full_name", "dir_name", "file"))):
                full = os.path.join(root, dirname, file)
                with os.fdopen(os.open(full, os.O_RDONLY | os.O_NOFOLLOW), "rb") as fh:
                    data = fh.read()
                    changed = os.fstat(fh.fileno()).st_mtime
                when = dt.datetime.fromtimestamp(changed, dt.timezone.utc).replace(tzinfo=None)
                out["repo_full_name"].append(repo)
                out["path"].append(file)
                out["content"].append(data)
                out["fetched_at"].append(when)
                out["blob_sha"].append(git_blob_sha(data))
                held += len(data)
                if held >= OUTPUT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW)
                    out, held = {name: [] for name in _ARROW.names}, 0
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW)

    return run


def read_checkouts(manifest: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Landed file rows (repo_full_name, path, content, fetched_at, blob_sha) of checkouts below ``root``.

    Only YAML files and PR templates are opened, see walk_checkout.
    ``fetched_at`` is the file's modification time (UTC wall time) and
    ``blob_sha`` its git object id, so the result can stand in for a packed
    corpus table.
    """
    rows = manifest.select("repo_full_name", "dir_name").distinct()
    n = partitions or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = rows.repartition(n, "repo_full_name").mapInArrow(_lister(root), "repo_full_name string, dir_name string, file string")
    spread = files.repartition(n, "repo_full_name", "file")
    return spread.mapInArrow(_reader(root), FILE_ROWS).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
