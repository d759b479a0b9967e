"""Packing of token sequences: best-fit decreasing over all documents at once."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.tokens import tokenizer_file, word_encoder
from faregrid.session import written

CAPACITY = 4096
END_OF_DOCUMENT = 1
RANK_BITS = 48


class OpenSequences:
    """Sequences with room left, as ranges of numbers, found by the room they have.

    A segment tree over the possible rooms counts the ranges below each node, so the tightest room
    that fits is found in as many steps as the tree has levels.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.ranges[room].append((first, count))
            self._change(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._change(room, -1)
        return self.ranges[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length``, or None."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Each row (length, first, count, sequence, offset) says that the pieces of that length numbered
    ``first`` to ``first + count - 1`` lie at ``offset`` in ``count`` successive sequences from
    ``sequence``. Pieces of one length are interchangeable, so whole ranges are placed at a time and
    the work depends on the number of lengths, not of documents.
    """
    rooms, plan, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            else:
                first, count = rooms.take(room)
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if count > full else 0
            for sequence, many, deep in ((first, full, each), (first + full, 1, rest)):
                for layer in range(deep if many else 0):
                    plan.append((length, placed, many, sequence, capacity - room + layer * length))
                    placed += many
                    left -= many
            rooms.add(room - each * length, first, full)
            rooms.add(room - rest * length, first + full, 1 if rest else 0)
            rooms.add(room, first + full + bool(rest), count - full - bool(rest))
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int = CAPACITY
) -> DataFrame:
    """The documents' token sequences in pieces of at most ``capacity`` tokens.

    ``part`` and ``nth`` number the pieces of one length within each task's output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(definition.value), TaskContext.get().partitionId(), defaultdict(int)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            if rows:
                row, *columns = map(pa.array, zip(*rows))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), *[c.cast(k) for c, k in zip(columns, kinds)]],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        read,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long",
    )


def packed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    tokenizer: str | None = None, capacity: int = CAPACITY,
) -> DataFrame:
    """Per piece of a document: its place in sequences of at most ``capacity`` tokens.

    Every row is encoded (a null text is empty) and closed by the end token. Only documents longer
    than a sequence are cut. Returns ``doc_id``, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``sequence_id`` and
    ``offset``. ``tokenizer`` is a tokenizer file's contents.

    The result is that of best-fit decreasing over all documents. Only the number of pieces of each
    length, at most ``capacity`` numbers, comes to the driver, which plans where each goes; every
    piece then looks up its own place by its number among the pieces of its length.
    """
    spark = docs.sparkSession
    pieces = written(
        token_pieces(docs, id_col, text_col, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity),
        "token-pieces",
    )
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    totals = pieces.groupBy("length").count().collect()
    plan = best_fit_plan({r["length"]: r["count"] for r in totals}, capacity)
    shared = spark.sparkContext.broadcast((plan[:, 0] << RANK_BITS | plan[:, 1], plan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = shared.value
        order = np.argsort(keys)
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            found = rows[order[np.searchsorted(keys, length << RANK_BITS | number, "right", order) - 1]]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "number"}
            columns["sequence_id"] = pa.array(found[:, 3] + number - found[:, 1])
            columns["offset"] = pa.array(found[:, 4])
            yield pa.RecordBatch.from_pydict(columns)

    numbered = pieces.join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    )
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        place,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
