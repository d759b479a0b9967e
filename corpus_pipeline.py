"""From raw documents to packed training sequences, in stages that each write their result.

Every stage reads all that the one before kept. ``run`` keeps the stages' tables under the folder
named by ``spark.checkpoint.dir``, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import exact_dedup, language_id, packing, simhash, suffix_dedup
from faregrid.session import written

#: Passages of over 50 words are cut. Of 100 runs of 51 words in running text, 98 have this many bytes.
PASSAGE_BYTES = 250


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return language_id.with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first"), F.lit(True).alias("_stays")
    )
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share out of all of them."""
    return suffix_dedup.documents_without_repeats(docs, window=PASSAGE_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document's tokens in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns where each document's tokens are packed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
