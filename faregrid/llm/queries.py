"""Each corpus operator applied to its whole table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import (
    alignment,
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    license_scan,
    order_minhash,
    packing,
    simhash,
    suffix_dedup,
    token_counts,
    url_filter,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint as 16 hex digits, and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, tables_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the url of every page."""
    return url_filter.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.license_labels(_documents(spark, tables_dir))


def edit_sensitive_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's Order MinHash, compared with an edited copy's and the next document's."""
    return order_minhash.fingerprints_with_edits(_documents(spark, tables_dir))


def token_totals_by_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the documents' token counts."""
    return token_counts.totals_by_limit(token_counts.token_lengths(_documents(spark, tables_dir)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 4096."""
    return packing.packed(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.languages(_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return byte_bpe.token_ids(_documents(spark, tables_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    cut = suffix_dedup.without_repeats(_documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "repeats.n_bytes",
        (F.col("repeats.n_bytes") - F.octet_length("repeats.kept")).alias("n_removed"),
        "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def cross_tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how usual their links are."""
    aligned = alignment.aligned_tokens(_documents(spark, tables_dir))
    digest = F.when(F.col("groups").isNull(), "").otherwise(F.sha2("groups", 256))
    return alignment.link_strength(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the group that they form."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
