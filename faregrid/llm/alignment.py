"""Alignment of two tokenizers' tokens over the same texts, and how strongly their ids belong together.

Both tokenizers cut a space and the text behind it. Where a token of each ends at the same byte, the
text is cut into groups. Within a group, tokens of the two sides whose bytes overlap are linked. Counts
of these links over all documents tell which ids of one vocabulary stand for which of the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.tokens import tokenizer_file
from faregrid.session import written

#: Neither tokenizer joins what lies before a space to the space, unless that is white space itself.
CHUNK_START = re.compile(r"(?<=\S) ")
SPACE_BEHIND_SPACE = re.compile(r"\s ")
#: Chunks that a process remembers, the first ones that it meets: some 300 bytes each.
CHUNKS_KEPT = 600_000
#: A link that makes up this share of all links or more is looked up in the tasks. There can't be more
#: than its inverse of them, so their table has at most 262,144 rows of 17 bytes.
FREQUENT_SHARE = 1 / (1 << 18)


class Aligner:
    """Encodes texts with both tokenizers and cuts them into groups, each distinct chunk once.

    What is known of a chunk are the ids of its groups in order, as numbers of ``names``, and its links.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        vocabulary = {i: token for token, i in self.first.get_vocab(False).items()}
        self.first_bytes = [
            bytes(map(letters.__getitem__, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)
        ]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        #: Ids with what follows them: within a group, at the end of its first side, at its own end.
        self.names = [f"{i}{end}" for i in range(len(self.first_bytes)) for end in ",|"]
        self.second_names = len(self.names)
        self.names += [f"{i}{end}" for i in range(len(self.second_bytes)) for end in ",;"]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def chunks(self, texts: list[str]) -> list[list[tuple[bytes, bytes] | None]]:
        """What is known of every text's chunks.

        A chunk stands behind a space; the first one behind the space that both sides put before a
        text. ``None`` stands for a chunk that the tokens of one side don't spell.
        """
        cut = [chunks_of(text) for text in texts]
        new = {chunk for chunks in cut for chunk in chunks if chunk not in self.known}
        self.learn([chunk for chunk in new if chunk[-1:].strip()])
        for chunk in new:
            if not chunk[-1:].strip():  # white space at a text's end, which would run into the next chunk
                self.learn([chunk])
        found = [[self.known[chunk] for chunk in chunks] for chunks in cut]
        if len(self.known) > CHUNKS_KEPT:
            for chunk in new:
                del self.known[chunk]
        return found

    def learn(self, chunks: list[str]) -> None:
        """Align ``chunks`` as one text; halve it until what can't be spelled stands alone."""
        if not chunks:
            return
        text = " ".join(chunks)
        data = b" " + text.encode()
        a = self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.second.encode(text, num_threads=1)
        a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(a_bytes) == data and b"".join(b_bytes) == data:
            a_ends = dict(zip(accumulate(map(len, a_bytes)), count(1)))
            b_ends = dict(zip(accumulate(map(len, b_bytes)), count(1)))
            self.align(chunks, np.array(a, np.int64), np.array(b, np.int64), a_ends, b_ends)
        elif len(chunks) == 1:
            self.known[chunks[0]] = None
        else:
            self.learn(chunks[:len(chunks) // 2])
            self.learn(chunks[len(chunks) // 2:])

    def align(self, chunks: list[str], a: np.ndarray, b: np.ndarray, a_ends: dict, b_ends: dict) -> None:
        """Cut both sides' ids where tokens of both end, and link the tokens within each group.

        Between two ends next to each other, of whichever side, lies one pair of linked tokens.
        """
        common = sorted(a_ends.keys() & b_ends.keys())
        a_cuts, b_cuts = (np.array([0, *map(ends.get, common)]) for ends in (a_ends, b_ends))
        ids = np.empty(len(a) + len(b), np.int32)
        a_sizes, b_sizes = np.diff(a_cuts), np.diff(b_cuts)
        a, b = 2 * a, 2 * b
        a[a_cuts[1:] - 1] += 1
        b[b_cuts[1:] - 1] += 1
        ids[np.arange(len(a)) + np.repeat(b_cuts[:-1], a_sizes)] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts[1:], b_sizes)] = b + self.second_names

        a_places, b_places = (np.fromiter(ends, np.int64, len(ends)) for ends in (a_ends, b_ends))
        ends = np.union1d(a_places, b_places)
        links = a[np.searchsorted(a_places, ends)] >> 1 << 32 | b[np.searchsorted(b_places, ends)] >> 1

        ids, links = ids.tobytes(), links.tobytes()
        chunk_ends = np.cumsum([1 + (len(c) if c.isascii() else len(c.encode())) for c in chunks])
        groups = np.searchsorted(common, chunk_ends, "right")
        id_at = link_at = 0
        for chunk, next_id, next_link in zip(
            chunks,
            (4 * (a_cuts[groups] + b_cuts[groups])).tolist(),
            (8 * np.searchsorted(ends, chunk_ends, "right")).tolist(),
        ):
            self.known[chunk] = ids[id_at:next_id], links[link_at:next_link]
            id_at, link_at = next_id, next_link


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per Python process, whose later tasks find the chunks that it remembers."""
    return Aligner(byte_level, pieces)


def chunks_of(text: str) -> list[str]:
    """The parts of a text that both tokenizers encode apart, without the space before each."""
    spaced = " " + text
    if SPACE_BEHIND_SPACE.search(spaced):
        first, *others = CHUNK_START.split(spaced)
        chunks = [first[1:], *others]
    else:
        chunks = text.split(" ")
    if len(chunks) > 1 and not chunks[-1]:  # a lone space at the end would be an empty text
        chunks[-2:] = [chunks[-2] + " "]
    return chunks


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes follow from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def aligned_tokens(
    docs: DataFrame,
    folder: str | None = None,
    byte_level: str = "byte_bpe_50k.json",
    pieces: str = "piece_bpe_32k.model",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``groups``, ``n_a``, ``n_b``, ``n_groups``, ``links`` and ``times``.

    ``groups`` lists the ids of both sides in order, as in ``a1,a2|b1;a3|b2,b3``. ``links`` are the
    distinct linked id pairs, as ``a * 2**32 + b``, and ``times`` how often each occurs in the text. A
    text that is null or empty, or that the tokens of one side don't spell byte by byte, has no tokens:
    ``groups`` is null and the rest is zero or empty. Repeated rows and ids are each aligned; no other
    column is read. The tokenizers' files are read from ``folder``, by default that of TOKENIZER_DIR.
    """
    definition = tokenizer_file(byte_level, folder)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], pieces), "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*shared.value)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                rows, links, times, ends = [], [], [], [0]
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for text, found in zip(texts, known.chunks(texts)):
                    if not text or None in found:
                        rows.append((None, 0, 0, 0))
                        ends.append(ends[-1])
                        continue
                    ids, linked = (np.frombuffer(b"".join(parts), kind) for parts, kind in zip(zip(*found), ("i4", "i8")))
                    a = np.count_nonzero(ids < known.second_names)
                    n = np.count_nonzero((ids < known.second_names) & (ids % 2 == 1))
                    rows.append(("".join([known.names[i] for i in ids.tolist()])[:-1], a, len(ids) - a, n))
                    some, often = np.unique(linked, return_counts=True)
                    links.append(some)
                    times.append(often)
                    ends.append(ends[-1] + len(some))
                offsets = pa.array(ends, pa.int32())
                empty = [np.zeros(0, dtype=np.int64)]
                groups, a, b, n = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array(groups, pa.string()),
                        *[pa.array(c, pa.int64()) for c in (a, b, n)],
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links or empty), pa.int64())),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times or empty), pa.int64())),
                    ],
                    ["doc_id", "groups", "n_a", "n_b", "n_groups", "links", "times"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        read,
        f"doc_id {kind}, groups string, n_a long, n_b long, n_groups long, links array<long>, times array<long>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, its ``count`` over all documents, and whether it is its second id's most frequent (``best``).

    Ties are all best. A second id has at most as many links as the first vocabulary has ids.
    """
    counts = (
        aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l"))
        .groupBy(F.col("l.links").alias("link"))
        .agg(F.sum("l.times").alias("count"))
    )
    of_second_id = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_second_id))


def link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links`` and ``times``.

    ``n_best`` counts the document's links that are best in :func:`link_counts`, ``count_sum`` adds up
    the counts of all its links. Frequent links are looked up where the document is; only the rare ones
    are sent to meet their counts.
    """
    aligned = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = written(link_counts(aligned), "link-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") >= F.lit(total * FREQUENT_SHARE)).orderBy("link").toPandas()
    table = aligned.sparkSession.sparkContext.broadcast(
        (frequent["link"].to_numpy("int64"), frequent["count"].to_numpy("int64"), frequent["best"].to_numpy("bool"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, best = table.value
        for batch in batches:
            links, times = batch.column(1), batch.column(2)
            lengths = np.diff(links.offsets.to_numpy())
            link, often = links.flatten().to_numpy(), times.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lengths)
            place = np.minimum(np.searchsorted(known, link), max(len(known) - 1, 0))
            found = known[place] == link if len(known) else np.zeros(len(link), dtype=bool)
            sums = np.zeros((3, len(batch)), dtype=np.int64)
            np.add.at(sums[0], row, often)
            np.add.at(sums[1], row[found], (often * best[place])[found] if len(known) else often[found])
            np.add.at(sums[2], row[found], (often * number[place])[found] if len(known) else often[found])
            offsets = np.concatenate(([0], np.cumsum(np.bincount(row[~found], minlength=len(batch)))))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), *map(pa.array, sums),
                    pa.ListArray.from_arrays(offsets, pa.array(link[~found])),
                    pa.ListArray.from_arrays(offsets, pa.array(often[~found])),
                ],
                ["_row", "n_links", "n_best", "count_sum", "links", "times"],
            )

    looked_up = written(
        aligned.select("_row", "links", "times").mapInArrow(
            look_up,
            "_row long, n_links long, n_best long, count_sum long, links array<long>, times array<long>",
        ),
        "frequent-links",
    )
    rare = (
        looked_up.select("_row", F.explode(F.arrays_zip("links", "times")).alias("l"))
        .select("_row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
        .join(counts, "link")
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
            F.sum(F.col("times") * F.col("count")).alias("_sum"),
        )
    )
    sums = looked_up.join(rare, "_row", "left").select(
        "_row", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )
    return aligned.drop("links", "times").join(sums, "_row").drop("_row")
