"""The operators at work on a data folder: one query each, with production settings.

Each takes ``(spark, data_dir)``, reads whole tables and returns one row per document,
page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import (
    centroids, decontamination, filter_audit, line_dedup, mixing, packing, passages, quality,
    secrets, simhash, toxicity, url_filter,
)
from textlens.session import new_output_path
from textlens.sources.tables import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mixed_word_counts(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; position, length and checksum of each, read back."""
    return write_and_read_tokens(spark, read_table(spark, data_dir, "documents"))


def write_and_read_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` for the lower-case word tokenizer, in a fresh shared folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_output_path(spark, "token-files")
    packing.write_token_files(docs, path, tokenizer, end_id=1)
    return packing.read_token_spans(spark.read.parquet(path))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    found = quality.ledger(read_table(spark, data_dir, "documents"))
    return found.withColumn("base_failed", ~quality.passes("length-1", F.col("failed"))).withColumn(
        "kept", quality.passes("web-1", F.col("failed")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word runs, at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: 13-word windows; contaminated from 5% of its words."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow each page, and the rule that decides."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secrets.spans_text(certain), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity.score_toxicity(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that an earlier line repeats within two edits."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, step by step in every order they could run."""
    return filter_audit.audit_orders(filter_audit.count_failures(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings around 16 centroids, moved three times."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 35 words or more that occur elsewhere too, as digests."""
    found = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
