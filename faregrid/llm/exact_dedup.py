"""Exact duplicates: texts that are the same up to the length of white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import unused_name


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are grouped by the 128-bit hash of their normalised text and, within a hash, by the text's
    bytes, so texts whose hashes collide stay apart. Copies are counted before the shuffle; it
    carries each text once per task however often it occurs. Rows then find their group by both
    digests, without their text.

    ``keep_id`` is the smallest id of the group. Null ids count as members but are only kept if no
    row of the group has an id. Rows that repeat an id and its text are all marked as kept.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    hashed = rows.select(
        "doc_id",
        "text",
        F.encode(content_hash(F.col("text")), "UTF-8").alias("hash"),
    )
    groups = (
        hashed.groupBy("hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def without_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each group of equal texts.

    Of rows that repeat both id and text, any one stays.
    """
    kept = (
        exact_duplicates(docs, id_col, text_col)
        .where("kept")
        .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    )
    digest = unused_name(docs, "_text_digest")
    keyed = docs.withColumn(digest, F.sha2(normalised(F.col(text_col)), 256))
    same = keyed[id_col].eqNullSafe(kept["_kept_id"]) & (keyed[digest] == kept["_kept_text"])
    return (
        keyed.join(kept, same, "left_semi")
        .dropDuplicates([id_col, digest])
        .select(*docs.columns)
    )
