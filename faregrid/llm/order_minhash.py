"""Order MinHash: document fingerprints whose likeness follows edit distance.

Plain MinHash ignores where a text's pieces stand. Here each part of the fingerprint takes a few
pieces with the smallest hashes and hashes them in their order in the text, so moved passages lower
the likeness as well as changed ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 5
SKETCHES = 64
TUPLE = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Each sketch multiplies the pieces' hashes by its own odd number and so puts them in its own order.
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, size=SKETCHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Hashes that are compared at once.
CELLS = 1 << 17


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def numbered_pieces(text: str, piece: int = PIECE) -> np.ndarray:
    """A hash per run of ``piece`` code points, in text order; each repeat of a run counts anew.

    A shorter text is one piece; an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return points
    size = min(piece, len(points))
    count = len(points) - size + 1
    codes = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        codes = codes * _FACTOR + points[i:i + count]
    codes = _mix(codes)
    # Sorting the codes with their positions in the low bits puts repeats together, in text order.
    low = np.uint64(count.bit_length())
    at = np.sort((codes >> low) << low | np.arange(count, dtype=np.uint64))
    starts = np.flatnonzero(np.concatenate(([True], (at[1:] >> low) != (at[:-1] >> low))))
    repeat = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))
    numbers = np.zeros(count, dtype=np.uint64)
    numbers[(at & np.uint64((1 << int(low)) - 1)).astype(np.int64)] = repeat
    return _mix(codes + numbers * _FACTOR)


def signature(text: str) -> np.ndarray:
    """``SKETCHES`` 32-bit values; equal texts have equal signatures.

    Each sketch orders all pieces anew and takes the ``TUPLE`` smallest.
    """
    codes = numbered_pieces(text)
    count = len(codes)
    if not count:
        return np.zeros(SKETCHES, dtype=np.uint32)
    short = (codes >> np.uint64(32)).astype(np.uint32)
    chosen = np.empty((SKETCHES, min(TUPLE, count)), dtype=np.int64)
    step = max(1, CELLS // count)
    for start in range(0, SKETCHES, step):
        hashes = np.multiply.outer(FACTORS[start:start + step], short)
        sketch = np.arange(len(hashes))
        for k in range(chosen.shape[1]):
            smallest = hashes.argmin(axis=1)
            chosen[start:start + step, k] = smallest
            hashes[sketch, smallest] = np.iinfo(np.uint32).max
    chosen.sort(axis=1)
    total = np.arange(SKETCHES, dtype=np.uint64)
    for places in chosen.T:
        total = _mix(total * _FACTOR + codes[places])
    return (total >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values of two signatures, from 0 to 1."""
    return float(np.mean(a == b))


def as_text(values: np.ndarray) -> str:
    """A signature as hexadecimal digits."""
    return values.astype(">u4").tobytes().hex()


def in_buckets(docs: DataFrame, place: str) -> DataFrame:
    """Rows in ranges of descending ``place``, each range followed by the row that comes after it.

    Adds ``bucket`` and ``guest``. The first row of each range also goes, as a guest, to the range
    before it, and the very first one to the last range. Only the ranges' bounds and first places
    pass through the driver: one number for each shuffle partition.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile(place, [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = sorted(set(cuts))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col(place))) if cuts else F.lit(0)
    rows = docs.withColumn("bucket", bucket.cast("int"))
    heads = sorted(
        (r["bucket"], r["head"]) for r in rows.groupBy("bucket").agg(F.max(place).alias("head")).collect()
    )
    to: Column = F.lit(None).cast("int")
    for i, (_, head) in enumerate(heads):
        to = F.when(F.col(place) == head, F.lit(heads[i - 1][0])).otherwise(to)
    own = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(to.alias("bucket"), F.lit(True).alias("guest"))
    seats = F.when(to.isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (
        rows.withColumn("seat", F.explode(seats))
        .select(*docs.columns, "seat.*")
        .repartitionById(parts, "bucket")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first code points of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


FIELDS = (
    ("n_chars", "bigint"), ("edited_sha256", "string"), ("fingerprint", "string"),
    ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double"),
)


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's fingerprint, with its likeness to an edited copy and to the next document.

    Documents follow each other by descending id, and the first comes after the last. Null ids come
    last, and rows that share an id follow each other by their text. The edited copy is ``edited``
    with the next document. A null text is empty; empty texts are alike.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("place"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            done = []
            for doc_id, text, bucket, guest in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting is not None and waiting[2] == bucket:
                    own = signature(text)
                    doc, before, _, mark = waiting
                    changed = edited(before, text)
                    new = signature(changed)
                    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                    done.append((
                        doc, len(before), digest, as_text(mark), as_text(new),
                        likeness(mark, new), likeness(mark, own),
                    ))
                    waiting = None if guest else (doc_id, text, bucket, own)
                elif not guest:
                    waiting = (doc_id, text, bucket, signature(text))
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*done), (batch.schema.field(0).type, *ARROW_TYPES))],
                    names=["doc_id", *[name for name, _ in FIELDS]],
                )

    ordered = in_buckets(rows, "place").sortWithinPartitions(
        "bucket", "guest", F.desc("place"), F.md5("text")
    )
    schema = f"doc_id {kind}, " + ", ".join(f"{name} {kind}" for name, kind in FIELDS)
    return ordered.select("doc_id", "text", "bucket", "guest").mapInArrow(read, schema)


ARROW_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
