"""Exact token totals of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.tokens import tokenizer_file, word_encoder
from faregrid.session import written

LENGTHS_PER_BLOCK = 1024


def token_lengths(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``length``, the number of tokens, of every row's whole text; 0 for a null text."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file("word_bpe_49k.json"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            counts = [len(encoder.encode(text.as_py() or b"")) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(counts, dtype=np.int64))], ["length"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(read, "length long")


def totals_by_limit(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, which answers every question about limits up to the next one.

    * ``documents`` have this ``length``; ``documents_from`` have it or more, ``tokens_from`` tokens
      in all; ``rank`` is the share of documents of this length or less, so the smallest length whose
      rank reaches q is the q-quantile.
    * ``tokens_at_limit`` is what remains if every document is cut after ``length`` tokens. A limit
      ``c`` between two lengths keeps ``tokens_at_limit`` of the longer one less
      ``documents_from`` of it for each token that ``c`` falls short.

    The histogram is as short as the longest document is long, and is written, so that texts are
    encoded once. Its suffix sums are taken within
    blocks of lengths, and over the blocks, so no task gets it whole. An empty table gives no rows.
    """
    histogram = written(
        lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "length-histogram"
    ).withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    tokens = F.col("documents") * F.col("length")
    blocks = histogram.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    after = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    summed = histogram.join(after, "block").select(
        "length", "documents", "all_documents", "all_tokens",
        (F.sum("documents").over(inside) + F.col("later_documents")).alias("documents_from"),
        (F.sum(tokens).over(inside) + F.col("later_tokens")).alias("tokens_from"),
    )
    longer = F.col("documents_from") - F.col("documents")
    return summed.select(
        "length", "documents", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("length")).alias("tokens_at_limit"),
        (1 - longer / F.col("all_documents")).alias("rank"),
    )
