"""Plan shape: broadcast of the bounded catalogue, no cartesian product, Python only in the YAML stage."""

from __future__ import annotations

import datetime as dt

from driftcheck.operators import file_history
from driftcheck.plans import findings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_dir):
    df = findings.find_outdated(spark, f"{data_dir}/sf0.01")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PythonMapInArrow" in text or "MapInArrow" in text


def test_corpus_is_shuffled_once(spark, data_dir):
    from driftcheck.plans.audit import Audit

    usage = Audit(spark, f"{data_dir}/sf0.01").usage
    usage.collect()
    text = usage._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    repartitions = [ln for ln in final.splitlines() if "REPARTITION_BY_NUM" in ln and "ReusedExchange" not in ln]
    reused = [ln for ln in final.splitlines() if "ReusedExchange" in ln and "REPARTITION_BY_NUM" in ln]
    assert len(repartitions) == 1 and len(reused) == 1


def test_corpus_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    from driftcheck.plans.audit import Audit

    usage = Audit(spark, f"{data_dir}/sf0.01").usage
    usage.collect()
    scans = [ln for ln in plan_text(usage).splitlines() if "FileScan parquet" in ln and "content" in ln]
    assert scans
    for line in scans:
        assert "blob_sha" not in line
        assert "EndsWith(path" in line


def test_run_counts_parse_the_corpus_once(spark, data_dir):
    from driftcheck.plans.reports import run_counts

    plan = run_counts(spark, f"{data_dir}/odd")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_size_checks_move_no_rows(spark):
    from driftcheck.operators.sizing import broadcast_if_small

    names = spark.range(10)
    assert "broadcast" in broadcast_if_small(names, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_small(names, 9) is names


def test_trend_counts_each_repository_in_one_aggregation(spark):
    """No second set of groups by repository is held in memory to tell repositories apart."""
    lines = "array<struct<line_number:int,action_name:string,action_version:string>>"
    versions = spark.createDataFrame(
        [("o/a", dt.datetime(2025, 1, 1), None, [(1, "x/y", "v1"), (2, "x/y", "v2")]), ("o/b", dt.datetime(2025, 1, 1), None, [(1, "x/y", "v1")])],
        f"repo_full_name string, fetched_at timestamp_ntz, next_at timestamp_ntz, lines {lines}",
    )
    releases = spark.createDataFrame(
        [("x/y", "v2.0.0", True, dt.datetime(2025, 1, 1))], "action_name string, tag_name string, is_final boolean, published_at timestamp_ntz"
    )
    trend = file_history.outdated_trend(versions, releases, [dt.date(2025, 2, 1)])
    assert [tuple(r) for r in trend.collect()] == [(dt.date(2025, 2, 1), "x/y", 3, 2, 2, 2)]
    plan = trend._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [" in line and "repo_full_name" in line.split("]")[0] for line in plan.splitlines()) == 1
    assert "count(distinct" not in plan
