"""Reading checkouts from a folder tree, hidden folders and odd names included."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from driftcheck.operators.tables import read_table
from driftcheck.plans.corpus import pack_checkouts
from driftcheck.sources.checkouts import git_blob_sha, read_checkouts
from driftcheck.sources.corpus import read_workflow_files
from tests.conftest import rows_of


def write(root, rel, data: bytes):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as fh:
        fh.write(data)


def test_tree_reader_sees_hidden_folders(spark):
    root = tempfile.mkdtemp(prefix="checkouts-")
    write(root, "acme_app/.github/workflows/ci.yml", b"jobs:\n  a:\n    uses: x/y@v1\n")
    write(root, "acme_app/.github/workflows/_reuse.yml", b"jobs: {}\n")
    write(root, "acme_app/.git/config", b"[core]\n")
    write(root, "acme_app/README.md", b"hello\n")
    write(root, "acme_app/.github/Pull_Request_Template.md", b"hello\n")
    write(root, "acme_app/docs/pull_request_template.md", b"hello\n")
    write(root, "secret.yml", b"key: made up\n")
    os.symlink(os.path.join(root, "secret.yml"), os.path.join(root, "acme_app", "link.yml"))
    os.symlink(os.path.join(root, "acme_app"), os.path.join(root, "acme_app", "loop"))
    os.symlink(os.path.join(root, "acme_app"), os.path.join(root, "acme_link"))
    # A file that nobody may read is no matter, as long as it is not part of the corpus.
    os.chmod(os.path.join(root, "acme_app", "README.md"), 0)
    write(root, "acme_.github/.github/workflows/x.yaml", b"on: push\n")
    manifest = spark.createDataFrame(
        [("acme/app", "acme_app"), ("acme/.github", "acme_.github"), ("acme/gone", "acme_gone"), ("acme/link", "acme_link")],
        "repo_full_name string, dir_name string",
    )
    files = read_checkouts(manifest, root)
    got = sorted((r.repo_full_name, r.path, r.blob_sha) for r in files.collect())
    assert got == sorted(
        [
            ("acme/app", ".github/workflows/ci.yml", git_blob_sha(b"jobs:\n  a:\n    uses: x/y@v1\n")),
            ("acme/app", ".github/workflows/_reuse.yml", git_blob_sha(b"jobs: {}\n")),
            ("acme/app", ".github/Pull_Request_Template.md", git_blob_sha(b"hello\n")),
            ("acme/.github", ".github/workflows/x.yaml", git_blob_sha(b"on: push\n")),
        ]
    )
    assert git_blob_sha(b"") == "e69de29bb2d1d6434b8b29ae775ad8c2e48c5391"
    current = {(r.repo_full_name, r.path) for r in read_workflow_files(files).collect()}
    assert current == {
        ("acme/app", ".github/workflows/ci.yml"),
        ("acme/app", ".github/workflows/_reuse.yml"),
        ("acme/.github", ".github/workflows/x.yaml"),
    }


def test_one_checkout_is_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="checkouts-")
    for i in range(40):
        write(root, f"big/{i}.yml", b"x")
    manifest = spark.createDataFrame([("acme/big", "big")], "repo_full_name string, dir_name string")
    tasks = [r[0] for r in read_checkouts(manifest, root, 4).select(F.spark_partition_id()).collect()]
    assert len(tasks) == 40 and len(set(tasks)) == 4


def test_packed_corpus_is_a_table(spark, tmp_path):
    write(tmp_path, "in/a_b/x/y.yaml", b"\xff")
    write(tmp_path, "in/a_b/empty.yml", b"")
    folders = spark.createDataFrame([("a_b",), ("a_b",)], "checkout string")
    packed = pack_checkouts(folders, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows_of(packed) == [("a_b", "empty.yml", b""), ("a_b", "x/y.yaml", b"\xff")]
    assert rows_of(read_table(spark, f"{tmp_path}/out/packed_corpus")) == rows_of(packed)
