"""Stretches of words that repeat with a period, as in looping generated text, and texts without them.

A run is a stretch of words with a smallest period q, words q apart being equal, that is at least four
periods and six words long and can't be extended. Periods are looked for octave by octave, from one
power of two to the next, in overlapping tiles that grow with the octave. What tiles find of one period
is then brought together and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.session import written

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words of a tile for short periods. Tiles for longer periods have eight times the octave's first period.
TILE_WORDS = 1 << 18
FRAGMENTS = "array<struct<period:long,`from`:long,`to`:long>>"
NONE = np.zeros((0, 3), dtype=np.int64)
RUNS = "array<struct<start:long,length:long,period:long>>"
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def tile_fragments(
    words: np.ndarray, octaves: range, before: bool, after: bool, known: np.ndarray = NONE, seed: int = 0
) -> np.ndarray:
    """(period, from, to): where words of a tile equal the word one period on, for periods of ``octaves``.

    Octave k has the periods from 2**k to 2**(k+1) - 1. A boundary stands at every 2**k-th word. A run
    covers at least two boundaries with as many equal words behind each, which hashes of blocks find;
    the blocks are chained and extended to both sides like a Z-function. Fragments too short for a run
    are left out, unless they touch an end of the tile behind which the text goes on (``before``,
    ``after``). So are multiples of shorter periods, those of ``known`` fragments too.
    """
    size = len(words)
    blocks = [words * np.uint64(MIXERS[2]) + np.uint64(seed)]
    found = [NONE]
    for octave in range(octaves.stop):
        step = 1 << octave
        if 2 * step > size:
            break
        here = blocks[octave]
        if octave in octaves:
            rows = -(-(len(here) - step) // step)
            behind = np.zeros(rows * step, dtype=np.uint64)
            behind[:len(here) - step] = here[step:]
            row, column = np.nonzero(behind.reshape(rows, step) == here[:rows * step:step, None])
            start, period = row * step, column + step
            inside = start + period < len(here)
            start, period = start[inside], period[inside]
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.ones(len(start), dtype=bool)
            first[1:] = (np.diff(start) != step) | (np.diff(period) != 0)
            at = np.flatnonzero(first)
            chained = np.diff(np.append(at, len(start)))
            low, period = start[at], period[at]
            high = low + chained * step
            edge = (before & (low < step)) | (after & (high + period + step > size))
            kept = edge | (chained >= 2)
            low, high, period = low[kept], high[kept], period[kept]
            for level in reversed(range(octave)):
                part, width = blocks[level], 1 << level
                more = high + period + width <= size
                more[more] = part[high[more]] == part[(high + period)[more]]
                high = high + more * width
                more = low >= width
                more[more] = part[low[more] - width] == part[(low + period)[more] - width]
                low = low - more * width
            long_enough = high - low >= np.maximum(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
            edge = (before & (low == 0)) | (after & (high + period == size))
            found.append(np.stack((period, low, high), axis=1)[long_enough | edge])
        with np.errstate(over="ignore"):
            mixed = here[:-step] * np.uint64(MIXERS[0]) + here[step:]
            blocks.append((mixed ^ (mixed >> np.uint64(29))) * np.uint64(MIXERS[1]))
    fragments = without_multiples(np.concatenate(found), known)
    if any((words[a:b] != words[a + q:b + q]).any() for q, a, b in fragments):
        return tile_fragments(words, octaves, before, after, known, seed + 1)  # two unequal blocks had one hash
    return fragments


def without_multiples(fragments: np.ndarray, known: np.ndarray = NONE) -> np.ndarray:
    """Leave out fragments that lie in one, ``known`` or not, of a shorter period that divides theirs."""
    fragments = fragments[np.argsort(fragments[:, 0], kind="stable")]
    shorter, kept = known.tolist(), []
    while len(fragments):
        if not shorter:
            kept.append(fragments[0])
            shorter.append(fragments[0].tolist())
            fragments = fragments[1:]
        period, start, end = shorter.pop()
        inside = (fragments[:, 1] >= start) & (fragments[:, 2] + fragments[:, 0] <= end + period)
        fragments = fragments[~(inside & (fragments[:, 0] % period == 0) & (fragments[:, 0] > period))]
    return np.array(kept, dtype=np.int64).reshape(-1, 3)


def merged(fragments: np.ndarray) -> np.ndarray:
    """Fragments of one period that overlap or touch, as one."""
    rows: list[list[int]] = []
    for period, start, end in sorted(fragments.tolist()):
        if rows and rows[-1][0] == period and start <= rows[-1][2]:
            rows[-1][2] = max(rows[-1][2], end)
        else:
            rows.append([period, start, end])
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def fragments_of(texts: list[list[bytes]], tile_words: int = TILE_WORDS) -> list[list[list[int]]]:
    """Each text's fragments, from the tiles of all texts in a row. Neighbouring tiles overlap by a third.

    A number that occurs once stands between two texts, so no run goes beyond its text. What touches
    the end of a tile may; it is left out.
    """
    seen: dict[bytes, int] = {}
    numbers, ends = [], []
    for words in texts:
        numbers += [seen.setdefault(word, len(seen)) for word in words]
        ends.append(len(numbers))
        numbers.append(-len(ends))
    row = np.array(numbers, dtype=np.int64).view(np.uint64)
    longest, octave, found = max(map(len, texts), default=0), 0, NONE
    while LEAST_PERIODS << octave <= longest:
        size, last = max(tile_words, 8 << octave), octave + 1
        while 8 << last <= size and LEAST_PERIODS << last <= longest:
            last += 1
        step, known = size * 2 // 3, merged(found)
        for start in range(0, max(len(row) - size + step, 1), step):
            place = np.array([0, start, start])
            part = tile_fragments(
                row[start:start + size], range(octave, last), start > 0, start + size < len(row), known - place
            )
            found = np.concatenate((found, part + place))
        octave = last
    ends = np.array([*ends, len(row)])
    text = np.searchsorted(ends, found[:, 1], "right")
    inside = found[:, 2] + found[:, 0] <= ends[text]
    starts = np.concatenate(([0], ends[:-1] + 1))
    out: list[list[list[int]]] = [[] for _ in texts]
    for at, (period, start, end) in zip(text[inside].tolist(), found[inside].tolist()):
        out[at].append([period, start - int(starts[at]), end - int(starts[at])])
    return out


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile_words: int = TILE_WORDS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``runs`` by start and period, and ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0. ``collapsed`` is the text without
    the words that a run repeats, joined by single spaces. A text that is null or has no words has no
    runs and is empty. Repeated rows and ids are each judged; no other column is read. Only texts with a
    fragment are shuffled.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("period", "from", "to")]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = [(text or b"").split() for text in batch.column(1).to_pylist()]
                fragments = [
                    [dict(zip(("period", "from", "to"), f)) for f in found]
                    for found in fragments_of(texts, tile_words)
                ]
                words = pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), words, pa.array(fragments, kind)], ["doc_id", "words", "fragments"]
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    searched = written(
        rows.mapInArrow(read, f"doc_id {id_kind}, words string, fragments {FRAGMENTS}").withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "period-fragments",
    )
    plain = searched.where(F.size("fragments") == 0).select(
        "doc_id", F.array().cast(RUNS).alias("runs"), F.col("words").alias("collapsed")
    )
    stitched = stitch(searched.select("_row", F.inline("fragments"))).groupBy("_row").agg(
        F.collect_list(F.struct("period", "from", "to")).alias("stitched")
    )

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def collapse(texts, stitched):
        import pandas as pd

        return pd.DataFrame([collapsed(t, s) for t, s in zip(texts, stitched)], columns=["runs", "collapsed"])

    repeated = (
        searched.where(F.size("fragments") > 0)
        .join(stitched, "_row", "left")
        .select("doc_id", collapse.asNondeterministic()("words", "stitched").alias("found"))
        .select("doc_id", "found.runs", "found.collapsed")
    )
    return plain.unionByName(repeated)


def stitch(fragments: DataFrame) -> DataFrame:
    """Join a text's fragments of one period that overlap or touch; those long enough for a run stay."""
    in_order = Window.partitionBy("_row", "period").orderBy("from", "to")
    earlier = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn("_starts", F.coalesce(F.col("from") > earlier, F.lit(True)).cast("int"))
        .withColumn("_piece", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_row", "period", "_piece")
        .agg(F.min("from").alias("from"), F.max("to").alias("to"))
        .where(
            F.col("to") - F.col("from")
            >= F.greatest(LEAST_WORDS - F.col("period"), (LEAST_PERIODS - 1) * F.col("period"))
        )
    )


def collapsed(text: str, stitched: list[dict] | None) -> tuple[list[dict], str]:
    """A text's runs, and the text without the words that they repeat."""
    found = [(f["period"], f["from"], f["to"]) for f in (stitched if stitched is not None else ())]
    runs = without_multiples(np.array(found, dtype=np.int64).reshape(-1, 3))
    words = text.split(" ")
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for period, start, end in runs:
        change[start + period] += 1
        change[end + period] -= 1
    stays = (np.cumsum(change) == 0).tolist()
    rows = sorted((start, end + period - start, period) for period, start, end in runs.tolist())
    return (
        [dict(zip(("start", "length", "period"), row)) for row in rows],
        " ".join([word for word, kept in zip(words, stays) if kept]),
    )
