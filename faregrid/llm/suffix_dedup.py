"""Passages that occur more than once in a corpus, found by external induced suffix sorting.

Every window, a string of as many bytes as a passage has at least, has one anchor: its leftmost run
of a quarter as many bytes with the smallest hash. Equal windows have the same anchor at the same place, so only segments of text around
equal anchors are compared, wherever in the corpus they stand. Their suffixes are sorted by
induction: the order of the suffixes one byte further right, and how much neighbours in it share,
give the order and the shared lengths at this byte.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.columns import unused_name
from faregrid.session import written

WINDOW = 400
#: Start places that are read at once; no window may be longer.
SLAB = 1 << 18
TEXTS_AT_ONCE = 256
PLACE_BITS = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(0, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(2 * SLAB, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(2 * SLAB, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


def anchor_length(window: int) -> int:
    return window // 4


def anchored_runs(text: bytes, window: int = WINDOW) -> Iterator[tuple[int, int, int, int]]:
    """(first, last, place, hash): windows that start from ``first`` to ``last`` share an anchor.

    Long texts are read in slabs; a run that a slab's end cuts in two is still found in both parts.
    """
    anchor = anchor_length(window)
    width = window - anchor + 1
    for slab in range(0, max(len(text) - window + 1, 0), SLAB):
        part = np.frombuffer(text, dtype=np.uint8, count=min(SLAB + window - 1, len(text) - slab), offset=slab)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[:len(part)])))
        count = len(part) - anchor + 1
        hashes = (sums[anchor:] - sums[:count]) * _INVERSES[:count]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
        keys = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(count, dtype=np.uint64)
        # Smallest key of every window: of the end of one block and the start of the next.
        blocks = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
        blocks[:count] = keys
        blocks = blocks.reshape(-1, width)
        starts = np.minimum.accumulate(blocks, axis=1).ravel()
        ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - window + 1
        smallest = np.minimum(ends[:windows], starts[width - 1:width - 1 + windows])
        changes = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
        first = np.concatenate(([0], changes))
        last = np.concatenate((changes, [windows])) - 1
        place = (smallest[first] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        yield from zip((first + slab).tolist(), (last + slab).tolist(), (place + slab).tolist(),
                       hashes[place].view(np.int64).tolist())


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def segments(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """The text around each run of windows: ``run``, ``key``, ``start``, ``length``, ``anchor``, ``hash``,
    and ``segment``, a digest of its bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 40
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            rows = []
            for key, text in zip(batch.column(0), batch.column(1)):
                key, text = key.as_py(), text.as_py()
                for first, last, place, code in anchored_runs(text, window):
                    digest = xxhash.xxh3_64_intdigest(memoryview(text)[first:last + window]) - (1 << 63)
                    rows.append((run, key, first, last + window - first, place - first, code, digest))
                    run += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), RUN_TYPES)], names=RUN_FIELDS
                )

    return texts.select("key", "text").mapInArrow(
        read, "run long, key binary, start int, length int, anchor int, hash long, segment long"
    )


RUN_FIELDS = ["run", "key", "start", "length", "anchor", "hash", "segment"]
RUN_TYPES = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]


class ByteColumns:
    """Segments of a shard, aligned at their anchors and kept on disk byte column by byte column.

    Only one column at a time is in memory. The file is the task's own scratch space, like a sort's
    spill, and goes when the task ends or dies.
    """

    def __init__(self, window: int) -> None:
        self.file = tempfile.TemporaryFile()
        self.blocks: list[tuple[int, int]] = []
        self.left, self.right = window - anchor_length(window), window
        self.anchors: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, anchors: np.ndarray, texts: list[bytes]) -> None:
        for at in range(0, len(texts), 4096):
            some, places = texts[at:at + 4096], anchors[at:at + 4096]
            rows = np.zeros((len(some), self.left + self.right), dtype=np.uint8)
            for row, text, place in zip(rows, some, places):
                row[self.left - place:self.left - place + len(text)] = np.frombuffer(text, dtype=np.uint8)
            self.blocks.append((self.file.tell(), len(some)))
            self.file.write(np.ascontiguousarray(rows.T))
            self.anchors.append(places)
            self.lengths.append(np.array([len(t) for t in some]))

    def column(self, place: int) -> np.ndarray:
        """Each segment's byte at ``place`` relative to its anchor, plus one; 0 outside of it."""
        parts = []
        for start, count in self.blocks:
            self.file.seek(start + (place + self.left) * count)
            parts.append(np.frombuffer(self.file.read(count), dtype=np.uint8))
        inside = (place >= -self.all_anchors) & (place < self.all_lengths - self.all_anchors)
        return np.where(inside, np.concatenate(parts).astype(np.uint16) + np.uint16(1), np.uint16(0))

    def close_input(self) -> None:
        self.all_anchors, self.all_lengths = np.concatenate(self.anchors), np.concatenate(self.lengths)


def repeated_windows(columns: ByteColumns) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(item, from, to): bytes of each segment covered by windows that another segment has too.

    From right to left, tuples of a byte and the rank of the suffix behind it are taken from a queue
    with a bucket for each byte, which yields the suffixes' order at this byte. Neighbours with the
    same byte share one more than the least that lay between them before; others share nothing.
    """
    columns.close_input()
    window = columns.right
    count = len(columns.all_anchors)
    order, shared = np.arange(count), np.zeros(count + 1, dtype=np.int32)
    found = []
    for place in range(window - 1, -columns.left - 1, -1):
        keys = columns.column(place)[order]
        taken = np.argsort(keys, kind="stable")
        keys = keys[taken]
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] > 0))
        longer = np.zeros(count + 1, dtype=np.int32)
        if len(same):
            between = np.stack((taken[same] + 1, taken[same + 1] + 1), axis=1).ravel()
            longer[same + 1] = 1 + np.minimum.reduceat(shared, between)[::2]
        order, shared = order[taken], longer
        if place <= 0:
            mark = np.zeros(count, dtype=bool)
            mark[order[np.maximum(shared[:-1], shared[1:]) >= window]] = True
            found.append(np.packbits(mark))
    for at in range(0, count, 1 << 15):
        end = min(at + (1 << 15), count)
        marks = np.zeros((end - at, len(found) + 2), dtype=bool)
        for offset, packed in enumerate(found):
            marks[:, offset + 1] = np.unpackbits(packed[at // 8:-(-end // 8)])[:end - at]
        item, nearest = np.nonzero(marks[:, 1:-1] & ~marks[:, :-2])
        _, farthest = np.nonzero(marks[:, 1:-1] & ~marks[:, 2:])
        anchor = columns.all_anchors[at + item]
        yield at + item, anchor - farthest, anchor - nearest + window


def compared(parts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``hash``, ``segment``, ``from``, ``to``: repeated bytes within segments around equal anchors.

    ``parts`` has ``hash``, ``segment``, ``anchor`` and the segment's ``bytes``, each segment once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, names = ByteColumns(window), []
        for batch in batches:
            if len(batch):
                columns.add(batch.column(2).to_numpy().astype(np.int64), batch.column(3).to_pylist())
                names.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if names:
            code, segment = (np.concatenate(c) for c in zip(*names))
            for item, start, end in repeated_windows(columns):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code[item]), pa.array(segment[item]), pa.array(start.astype(np.int32)),
                     pa.array(end.astype(np.int32))],
                    ["hash", "segment", "from", "to"],
                )

    return (
        parts.select("hash", "segment", "anchor", "bytes")
        .repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash")
        .mapInArrow(read, "hash long, segment long, `from` int, `to` int")
    )


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` and ``spans``, the byte ranges (``from``, ``to``) of a text that occur elsewhere too.

    ``texts`` has ``key`` (``text_key``) and ``text`` as bytes. Ranges may overlap. Texts without any
    are left out. A segment that occurs twice as a whole is repeated throughout. Only segments that
    differ around one anchor are sorted, and their text is cut out for that. Most anchors occur once, so
    their segments can't be repeated; they are left out before anything is stored.
    """
    found = segments(texts, window)
    shared = written(
        found.groupBy("hash").agg(F.count(F.lit(1)).alias("segments")).where("segments > 1").select("hash"),
        "shared-anchors",
    )
    runs = written(found.join(shared, "hash", "left_semi").select(*RUN_FIELDS), "segments")
    kinds = written(
        runs.groupBy("hash", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min("run").alias("run")),
        "segment-kinds",
    )
    several = kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("hash")
    wanted = (
        runs.join(kinds.join(several, "hash").select("run"), "run")
        .groupBy("key")
        .agg(F.collect_list(F.struct("hash", "segment", "anchor", "start", "length")).alias("cuts"))
    )
    parts = (
        texts.dropDuplicates(["key"]).join(wanted, "key")
        .select("text", F.explode("cuts").alias("cut"))
        .select("cut.hash", "cut.segment", "cut.anchor",
                F.substring("text", F.col("cut.start") + 1, F.col("cut.length")).alias("bytes"))
    )
    whole = runs.select("run", "length").join(kinds.where("copies > 1"), "run").select(
        "hash", "segment", F.lit(0).alias("from"), F.col("length").alias("to")
    )
    repeated = written(compared(parts, window).unionByName(whole), "repeated-segments")
    return (
        runs.join(repeated, ["hash", "segment"])
        .select("key", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    )


def without(text: bytes, spans: Iterable[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many separate runs of bytes went."""
    kept, at, runs = [], 0, 0
    last = -1
    for start, end in sorted((s["from"], s["to"]) for s in spans):
        if start > last:
            runs += 1
            kept.append(text[at:start])
        last = at = max(last, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def without_repeats(
    docs: DataFrame, text_col: str = "text", whole_characters: bool = False, window: int = WINDOW,
    result_col: str = "repeats",
) -> DataFrame:
    """``docs`` with the struct ``result_col``: ``kept``, the bytes that stay, ``n_bytes`` and ``n_spans``.

    A byte goes if it lies in a string of ``window`` bytes that also starts anywhere else, in this text
    or another; every copy goes. Strings are judged on the input and never cross texts. A null text
    is empty, and texts shorter than ``window`` stay whole. Ids and other columns are not read. With
    ``whole_characters``, a character of which a cut removes a part goes as a whole.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(text.alias("text")).select(text_key(F.col("text")).alias("key"), "text")
    own_key, key, found = (unused_name(docs, name) for name in ("_own_key", "_key", "_spans"))
    spans = written(repeated_spans(texts, window), "repeated-spans").withColumnsRenamed({"key": key, "spans": found})

    @F.pandas_udf("kept binary, n_bytes long, n_spans long")
    def cut(texts, spans):
        import pandas as pd

        rows = []
        for data, found in zip(texts, spans):
            kept, runs = without(bytes(data), found if found is not None else ())
            if runs and whole_characters:
                kept = kept.decode("utf-8", "ignore").encode()
            rows.append((kept, len(data), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_spans"])

    cut_once = cut.asNondeterministic()  # or later filters on its result would run it again
    keyed = docs.withColumn(own_key, text_key(text))
    return keyed.join(spans, F.col(own_key) == F.col(key), "left").select(
        *docs.columns, cut_once(text, F.col(found)).alias(result_col)
    )


def documents_without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages of ``window`` bytes or more cut from ``text``; rows of which nothing is left go.

    ``n_chars`` is counted anew, if there is such a column. Null and empty texts stay as they are. Rows that
    repeat a long text are all cut, since each holds a copy of the other.
    """
    result = unused_name(docs, "repeats")
    repeats = F.col(result)
    cut = without_repeats(docs, whole_characters=True, window=window, result_col=result).withColumn(
        "text", F.when(repeats["n_spans"] > 0, repeats["kept"].cast("string")).otherwise(F.col("text"))
    )
    left = cut.where((F.col("text") != "") | (repeats["n_spans"] == 0))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
