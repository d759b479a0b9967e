"""Token ids of texts, from the files of public tokenizers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from struct import pack

WORDS_KEPT = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads the file and sends it to the tasks, whose machines need not have it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Remembered:
    """What ``learn`` says of words, as bytes, each found once while it stays in use.

    About ``WORDS_KEPT`` words are kept, in two halves. When the newer half is full, words that were not met
    since the older one was closed are forgotten.
    """

    def __init__(self, learn: Callable[[list], Iterable[bytes]]):
        self.learn = learn
        self.known: dict = {}
        self.older: dict = {}

    def join(self, words: list) -> bytes:
        """What is known of ``words``, in their order."""
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > WORDS_KEPT // 2:
                self.known, self.older = {}, self.known
                new = set(words)
            unknown = new.difference(self.older)
            self.known.update((word, self.older[word]) for word in new - unknown)
            if unknown:
                unknown = list(unknown)
                self.known.update(zip(unknown, self.learn(unknown)))
        return b"".join(map(self.known.__getitem__, words))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what white space separates.

    Each word between ASCII white space is encoded by itself and remembered, as little-endian 32-bit ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words = Remembered(self.ids)

    def ids(self, words: list[bytes]) -> Iterable[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return (pack(f"<{len(ids)}I", *ids) for ids in (encoding.ids for encoding in found))

    def encode(self, text: bytes) -> bytes:
        return self.words.join(text.split())


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer file's contents, kept for later tasks of the same process."""
    return WordEncoder(definition)
