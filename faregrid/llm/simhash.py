"""SimHash fingerprints and groups of near-duplicate documents.

A document's fingerprint has 64 bits; near copies differ in few of them. Fingerprints within a
given number of bits are linked, and documents that links connect form one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.graph import connected_components
from faregrid.session import written

SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A text shorter than
    a shingle is one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1:])]
        or [digest(joined, SEED)],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[at:at + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row.

    A null text has no words, so its fingerprint is 0.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", words_per_shingle) for t in batch.column(1)]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, fingerprint bigint")


def pivot_fingerprints(count: int) -> list[int]:
    """Reference fingerprints: fixed pseudo-random 64-bit values, as signed longs."""
    drawn = np.random.default_rng(SEED).integers(-(1 << 63), 1 << 63, size=count, dtype=np.int64)
    return drawn.tolist()


def block_keys(max_bits: int) -> list[int]:
    """Bit masks of which at least one hides all differences of two linked fingerprints.

    The 64 bits fall into ``max_bits + 2`` blocks. At most ``max_bits`` of them hold a difference,
    so some two blocks are the same in both fingerprints.
    """
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_pairs(prints: DataFrame, max_bits: int = 3, pivots: int = 16) -> DataFrame:
    """Pairs (``src``, ``dst``) that connect all fingerprints linked by ``max_bits`` or fewer bits.

    ``prints`` has one column ``fingerprint`` without repeats. The table of Hamming distances to
    the reference fingerprints is computed once. By the triangle inequality, two fingerprints whose
    distances to any reference differ by more than ``max_bits`` are not linked, so such pairs go
    before their own distance is taken. Only fingerprints that agree in two blocks of bits
    (``block_keys``) meet.

    A tight group of near copies would link each with each. So every fingerprint is first tried
    against the smallest one that it meets; the groups which that forms are then joined by links
    between different groups only.

    Each fingerprint stands once per key, in rows much larger than the files they come from. So the
    joins are merge joins: judged by those files, Spark would broadcast all of these rows.
    """
    distances = [
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in
        pivot_fingerprints(pivots)
    ]
    table = prints.select("fingerprint", *[d.alias(f"d{i}") for i, d in enumerate(distances)])
    keys = F.array(*[
        F.struct(F.lit(i).cast("byte").alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(block_keys(max_bits))
    ])
    met = table.select("*", F.explode(keys).alias("key")).select("*", "key.*").drop("key")

    def near(a: str, b: str):
        gaps = [F.abs(F.col(f"{a}.d{i}") - F.col(f"{b}.d{i}")) for i in range(pivots)]
        bits = F.bit_count(F.col(f"{a}.fingerprint").bitwiseXOR(F.col(f"{b}.fingerprint")))
        return (F.greatest(*gaps) <= max_bits) & (bits <= max_bits)

    same_key = (F.col("a.block") == F.col("b.block")) & (F.col("a.bits") == F.col("b.bits"))
    first = (
        met.groupBy("block", "bits")
        .agg(F.min("fingerprint").alias("fingerprint"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .select("block", "bits", "fingerprint", *[d.alias(f"d{i}") for i, d in enumerate(distances)])
    )
    pair = (F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))
    stars = written(
        met.alias("b").hint("merge")
        .join(first.alias("a"), same_key & near("a", "b") & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .select(*pair)
        .distinct(),
        "star-links",
    )
    groups = connected_components(prints.select(F.col("fingerprint").alias("id")), stars)
    grouped = written(
        met.hint("merge").join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint"), "near-candidates"
    )
    between = (
        grouped.alias("a").hint("merge")
        .join(grouped.alias("b"), same_key & (F.col("a.label") < F.col("b.label")) & near("a", "b"))
        .select(F.col("a.label").alias("src"), F.col("b.label").alias("dst"))
        .distinct()
    )
    return stars.unionByName(between)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the row's group, per row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and a group is
    all that links connect. Documents without words (null texts too) share fingerprint 0. Rows with
    one id are each judged by their text; a group all of whose ids are null has a null
    ``component_id``. Other columns of ``docs`` are not read.
    """
    rows = written(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    prints = written(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints"
    )
    links = written(linked_pairs(prints.select("fingerprint"), max_bits), "fingerprint-links")
    labels = connected_components(prints.select(F.col("fingerprint").alias("id")), links)
    labelled = written(
        prints.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint"), "fingerprint-groups"
    )
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    named = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
