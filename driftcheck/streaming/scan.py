"""Keep the usage table current while workflow files keep landing.

Every micro-batch parses the file versions it brings with the batch
operators and appends, per file, the version it saw and the usage rows of
the newest version in the batch.  The current usage is read from those
append-only outputs: for each file only its newest version counts, whatever
order the versions arrived in, so a refetch replaces a file's rows and an
unreadable newest version removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck import schemas
from driftcheck.operators import attribution, extract, scan
from driftcheck.operators.sizing import join_small
from driftcheck.sources import corpus
from driftcheck.streaming.commits import commit_batch, committed

FILE_ROWS = T.StructType(
    [
        T.StructField("repo_full_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("blob_sha", T.StringType()),
    ]
)
VERSIONS = T.StructType([*schemas.REFERENCES.fields[:2], T.StructField("fetched_at", T.TimestampNTZType())])
TAGGED_USAGE = T.StructType([*schemas.USAGE.fields, T.StructField("fetched_at", T.TimestampNTZType())])


def usage_of_batch(files: DataFrame, fast_yaml: bool = True) -> tuple[DataFrame, DataFrame]:
    """(versions, usage tagged with fetched_at) of one batch of landed file rows."""
    yaml_rows = files.where(corpus.yaml_suffix(F.col("path")))
    versions = yaml_rows.select("repo_full_name", "path", "fetched_at").distinct()
    current = corpus.read_workflow_files(yaml_rows)
    refs = extract.extract_references(current, fast_yaml)
    lines = scan.scan_reference_lines(current)
    usage = attribution.distinct_usage(attribution.usage_first_match(refs, lines))
    tagged = usage.join(current.select("repo_full_name", "path", "fetched_at"), ["repo_full_name", "path"])
    return versions, tagged


def start(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, fast_yaml: bool = True, max_files_per_trigger: int | None = None
):
    """Start the scan stream over Parquet files landing in ``landing``; it stops when all have been read."""
    reader = spark.readStream.schema(FILE_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        versions, tagged = usage_of_batch(batch, fast_yaml)
        commit_batch(batch.sparkSession, out_dir, batch_id, {"versions": versions, "usage": tagged})

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_usage(spark: SparkSession, out_dir: str, eligible: DataFrame) -> DataFrame:
    """Usage of eligible repositories from the newest version of every file seen so far."""
    versions = committed(spark, out_dir, "versions", VERSIONS)
    newest = versions.groupBy("repo_full_name", "path").agg(F.max("fetched_at").alias("fetched_at"))
    usage = committed(spark, out_dir, "usage", TAGGED_USAGE)
    live = usage.join(newest, ["repo_full_name", "path", "fetched_at"], "left_semi")
    live = join_small(live, eligible.select("repo_full_name"), "repo_full_name", "left_semi")
    return live.select(*schemas.USAGE_COLUMNS).distinct()
