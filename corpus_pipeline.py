"""A document corpus made ready for training: filtered, deduplicated, decontaminated, masked and tokenized.

Each stage reads what the one before it wrote.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.llm import byte_bpe, compression_quality, decontamination, minmax_dedup, skip_chain_pii
from driftcheck.llm.queries import labelled, tokenizer_file
from driftcheck.session import Tables, checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; null and empty texts have a score like all others."""
    model = compression_quality.fit(labelled(spark, sf_dir, "quality", 3, 1))
    return compression_quality.score(docs, model).where("score >= 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is alike in five-word shingles: the one with the smallest id.

    A document is an id with a text, so unrelated texts that share an id all
    stay.  Rows without an id stay; repeated rows of a kept document become one.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    known = docs.where("doc_id is not null").select(whole, "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    found = minmax_dedup.near_duplicates(known, doc_id="key", width=5)
    groups = found.select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = groups.join(known.select("key", "doc_id").distinct(), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    kept = known.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; null and empty texts repeat none."""
    found = decontamination.contaminated(docs, Tables(spark, sf_dir).benchmark)
    return found.where(F.size("item_ids") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay."""
    return skip_chain_pii.masked(docs, skip_chain_pii.fit(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' columns with ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    A null text has no tokens.  Columns that have these names already are replaced.
    """
    made = ["n_tokens", "token_ids"]
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in made]
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(*kept, *made)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the shared checkpoint folder and read again."""
    docs = Tables(spark, sf_dir).documents
    base = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
