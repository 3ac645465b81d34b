"""One function per job over a folder of tables: ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``.

Each takes (spark, folder) and returns a DataFrame.  Tokenizer files come from
the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.llm import (
    byte_bpe,
    compression_quality,
    decontamination,
    filter_audit,
    hamming_search,
    host_trust,
    main_text,
    merkle_manifest,
    minmax_dedup,
    pu_toxicity,
    repeated_passages,
    skip_chain_pii,
    token_store,
)
from driftcheck.llm.rows import fold, placed
from driftcheck.session import Tables, checkpoint_dir

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(name: str) -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled(spark: SparkSession, root: str, label: str, parts: int, held_out: int) -> DataFrame:
    """Texts with a label, without those of the held-out fold: ``text`` and ``label``."""
    tables = Tables(spark, root)
    known = tables.labels.select("doc_id", F.col(label).alias("label")).where(
        F.col("label").isNotNull() & (fold(F.col("doc_id"), parts) != held_out)
    )
    texts = placed(tables.documents.select("doc_id", "text").where("doc_id is not null"), key="doc_id")
    return texts.join(known.distinct(), "doc_id").drop("doc_id")


def predictions(scored: DataFrame, parts: int, held_out: int) -> DataFrame:
    """The scores by document, and which documents the model has learned nothing from."""
    doc_id = F.col("row.doc_id")
    return scored.select(
        doc_id.alias("doc_id"),
        F.coalesce(fold(doc_id, parts) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text, learned from two thirds of the ids."""
    model = compression_quality.fit(labelled(spark, root, "quality", 3, 1))
    return predictions(compression_quality.score(Tables(spark, root).documents, model, keep=["doc_id"]), 3, 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the ids."""
    documents = Tables(spark, root).documents
    model = pu_toxicity.fit(labelled(spark, root, "toxic", 5, 0), documents)
    return predictions(pu_toxicity.score(documents, model, keep=["doc_id"]), 5, 0)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(Tables(spark, root).documents, ranks, keep=["doc_id"]), ranks)
    return decoded.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token store and read every one back: where its ids start, their number and checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex[:12]}"
    token_store.build(Tables(spark, root).documents, tokenizer_file("word_bpe_49k.json"), path)
    stored = token_store.read_documents(spark, path)
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats benchmark items, with their ids."""
    tables = Tables(spark, root)
    found = decontamination.contaminated(tables.documents, tables.benchmark, keep=["doc_id"])
    return found.where(F.size("item_ids") > 0).select(F.col("row.doc_id").alias("doc_id"), "item_ids")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate component by shingles of four words."""
    return minmax_dedup.near_duplicates(Tables(spark, root).documents, width=4)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has: counts and a digest of what stays."""
    kept = repeated_passages.without_repeats(Tables(spark, root).documents)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return hamming_search.nearest(Tables(spark, root).embeddings, F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, url rule and verdict."""
    return host_trust.judge(Tables(spark, root).pages, URL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    documents = Tables(spark, root).documents
    found = skip_chain_pii.find(documents, skip_chain_pii.fit(documents), keep=["doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[count(kind) for kind in skip_chain_pii.KINDS],
        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, by source."""
    tables = Tables(spark, root)
    return filter_audit.audit(tables.documents, tables.labels)


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, and whether its proof still holds for a changed copy.

    The copy stands in for a damaged download: the texts of a third of the ids are in lower case.
    """
    documents = Tables(spark, root).documents
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold(F.col("doc_id"), 3) == 0, lower).otherwise(F.col("text"))
    leaf, received = merkle_manifest.digest_of(*fields(F.col("text"))), merkle_manifest.digest_of(*fields(changed))
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), received.alias("received"))
    proved = merkle_manifest.manifest(leaves, "lang", ["doc_id"])
    siblings = F.replace(F.replace("proof", F.lit(":"), F.lit("")), F.lit(","), F.lit(""))
    folded = proved.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        merkle_manifest.fold(F.col("row.received"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract(Tables(spark, root).pages)
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
