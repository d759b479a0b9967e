"""Byte-level BPE: texts to token ids and back.

A text is split into words by the tokenizer's pattern, and each word into bytes. The two
neighbours with the lowest rank merge, again and again, until no neighbours have a rank. A task
merges each distinct word once and remembers its ids.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.tokens import Remembered, tokenizer_file

#: Letters and numbers newer than Unicode 16, which the tokenizer does not know as such.
NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
LETTER = rf"[\p{{L}}--[{NEWER_LETTERS}]]"
NUMBER = rf"[\p{{N}}--[{NEWER_NUMBERS}]]"
OTHER = rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER_LETTERS}{NEWER_NUMBERS}]]"
#: The split pattern of the tokenizer.
PATTERN = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?{OTHER}+|\s+(?!\S)|\s+")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Parts of a text that no word of ``PATTERN`` reaches across.
PARTS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: A key in the queue of merges is a rank times this, plus a place in the word.
PLACES = 1 << 40
#: Words up to this many bytes are merged without a queue, which is quicker for them.
SHORT_WORD = 64
NO_RANK = 1 << 40


def read_ranks(contents: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: lines of a base64 token and its rank."""
    return {base64.b64decode(a): int(b) for a, b in map(str.split, contents.splitlines())}


class BytePairCodec:
    """Encodes and decodes with one set of ranks, and remembers the ids of parts of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.parts = Remembered(self.part_ids)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word.

        ``ends`` holds where the piece that starts at a byte ends, or 0 if none starts there, and
        ``before`` the start of the piece in front. Neighbours that have a rank together wait in a
        queue by that rank and then by their place.
        """
        rank, lengths, size = self.ranks.get, self.lengths, len(word)
        whole = rank(word)
        if whole is not None:
            return [whole]
        if size <= SHORT_WORD:
            return self.merge_short(word)
        ends, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        queue = [r * PLACES + at for at in range(size - 1) if (r := rank(word[at:at + 2])) is not None]
        heapify(queue)
        while queue:
            joined, start = divmod(heappop(queue), PLACES)
            cut, end = ends[start], start + lengths[joined]
            if not 0 < cut < size or ends[cut] != end:
                continue  # one of the two has merged with another neighbour
            ends[start], ends[cut] = end, 0
            if end < size:
                before[end] = start
                if (r := rank(word[start:ends[end]])) is not None:
                    heappush(queue, r * PLACES + start)
            if start and (r := rank(word[before[start]:end])) is not None:
                heappush(queue, r * PLACES + before[start])
        return [rank(word[start:end]) for start, end in enumerate(ends) if end]

    def merge_short(self, word: bytes) -> list[int]:
        """Token ids of a short word: the first of the lowest ranks is looked up in a list after each merge."""
        rank, size = self.ranks.get, len(word)
        pieces = [word[at:at + 1] for at in range(size)]
        pairs = [rank(word[at:at + 2], NO_RANK) for at in range(size - 1)]
        while (lowest := min(pairs, default=NO_RANK)) < NO_RANK:
            at = pairs.index(lowest)
            pieces[at] += pieces.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(pieces[at] + pieces[at + 1], NO_RANK)
            if at:
                pairs[at - 1] = rank(pieces[at - 1] + pieces[at], NO_RANK)
        return [rank(piece) for piece in pieces]

    def part_ids(self, parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            one_word = part.isascii() and part.removeprefix(" ").isalpha()
            words = [part] if one_word else PATTERN.findall(part)
            yield array("i", [i for word in words for i in self.merge(word.encode())]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit numbers."""
        return self.parts.join(PARTS.findall(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(contents: str) -> BytePairCodec:
    """The codec of a rank file's contents, kept for later tasks of the same process."""
    return BytePairCodec(read_ranks(contents))


def token_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, the ``ids`` of its whole text, and ``decoded``, the bytes they stand for.

    ``ranks`` is a rank file's contents. A null or empty text has no ids. Each row is encoded by itself,
    so ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(shared.value)
        for batch in batches:
            found = [np.frombuffer(pairs.encode((t.as_py() or b"").decode("utf-8", "replace")), np.int32) for t in batch.column(1)]
            if found:
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                decoded = pa.array([pairs.decode(i.tolist()) for i in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, ids array<int>, decoded binary")
