"""Properties: results do not depend on partitioning; upserts can be applied twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftcheck.operators import tables
from driftcheck.plans.audit import Audit
from driftcheck.session import Tables
from driftcheck.sources import repositories, tags
from driftcheck.sources.corpus import CORPUS_PARTITIONS_CONF
from tests.conftest import rows_of


@pytest.fixture
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_usage_and_queue_do_not_depend_on_partitioning(spark, odd, partitions):
    baseline_usage = rows_of(Audit(spark, odd).usage)
    baseline_queue = rows_of(Audit(spark, odd).queue)
    spark.conf.set(CORPUS_PARTITIONS_CONF, partitions)
    try:
        assert rows_of(Audit(spark, odd).usage) == baseline_usage
        assert rows_of(Audit(spark, odd).queue) == baseline_queue
    finally:
        spark.conf.unset(CORPUS_PARTITIONS_CONF)


def test_snapshots_never_overwrite_what_they_read(spark, odd, tmp_path):
    table_dir = str(tmp_path / "repositories")
    first = repositories.normalize_repositories(Tables(spark, odd).repo_pages)
    tables.replace_snapshot(first, table_dir)
    current = tables.read_table(spark, table_dir)
    # Replacing a table from a plan that reads its own current snapshot.
    tables.replace_snapshot(current.where(F.col("stars") > 0), table_dir)
    assert rows_of(tables.read_table(spark, table_dir)) == rows_of(first.where(F.col("stars") > 0))


def test_usage_json_round_trip_is_exact(spark, odd):
    from driftcheck.plans import corpus

    assert rows_of(corpus.usage_json_roundtrip(spark, odd)) == rows_of(Audit(spark, odd).usage)


def test_usage_json_round_trip_keeps_odd_names(spark, tmp_path):
    from driftcheck import schemas
    from driftcheck.plans.corpus import read_usage_json, write_usage_json

    rows = [
        ("a.b/c.d", ".github/workflows/x.yml", "a/b@v1", "a/b", "v1", 3),
        (".dot/.repo", "w.yml", "./local", "Unknown", "Unknown", -1),
        ("ünï/cödé", "w.yml", "x/y@main", "x/y", "main", 1),
        ("sp ace/r=1%2F", "w.yml", "x/y@v2", "x/y", "v2", 2),
    ]
    usage = spark.createDataFrame(rows, schemas.USAGE)
    folder = str(tmp_path / "json")
    write_usage_json(usage, folder)
    assert rows_of(read_usage_json(spark, folder)) == sorted(rows, key=repr)


def test_usage_json_has_one_folder_per_repository_and_no_list_of_files_on_the_driver(spark, tmp_path, monkeypatch):
    from driftcheck import schemas
    from driftcheck.sources import usage_files

    monkeypatch.setattr(usage_files, "FILE_LINES", 3)
    names = ["a/b", "A/b", "a/" + "n" * 300, "_a/b"]
    rows = [(name, f"{i}.yml", "x/y@v1\n\u2028", "x/y", "v1", i) for name in names for i in range(10)]
    folder = str(tmp_path / "json")
    usage_files.write_usage_json(spark.createDataFrame(rows, schemas.USAGE), folder)
    folders = [path for path in (tmp_path / "json").rglob("repo=*") if path.is_dir()]
    assert len(folders) == len(names) and all(len(list(path.glob("*.json"))) >= 4 for path in folders)
    read = usage_files.read_usage_json(spark, folder)
    assert rows_of(read) == sorted(rows, key=repr)
    assert read.inputFiles() == []


def test_usage_json_round_trip_on_another_file_system(spark, tmp_path):
    from driftcheck import schemas
    from driftcheck.plans.corpus import read_usage_json, write_usage_json

    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.usage.link./shared", f"file://{tmp_path}")
    rows = [("a/b", "w.yml", "x/y@v1", "x/y", "v1", 1), (".c/d", "w.yml", "x/y@v1", "x/y", "v1", 1)]
    write_usage_json(spark.createDataFrame(rows, schemas.USAGE), "viewfs://usage/shared/json")
    assert rows_of(read_usage_json(spark, "viewfs://usage/shared/json")) == sorted(rows, key=repr)
