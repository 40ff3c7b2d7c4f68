"""Token ids of whole texts, by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: New chunks gather until they reach this many characters or chunks; then those that
#: gathered before them are forgotten.
CACHE_CHARS, CACHE_CHUNKS = 8_000_000, 350_000

# How the byte-level vocabulary splits a text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A single space between two non-space characters always starts a new word, so the
# ids of a text are those of its chunks, joined.
_BREAK = re.compile(r" (?=\S)(?<=\S )")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    itself where it is printable, else the next free code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


def _chunks(text: str) -> list[str]:
    if not _OTHER_SPACE.search(text) and "\n " not in text and " \n" not in text:
        parts = text.split(" ")
        if "" not in parts:
            return parts
    return _BREAK.split(text)


class TextEncoder:
    """Encodes texts chunk by chunk and remembers the chunks it has seen.

    ``folder`` holds the vocabulary file and defaults to the environment
    variable TOKENIZER_DIR of the process that encodes.  The file must be a
    byte-level BPE vocabulary.
    """

    def __init__(self, folder: str | None = None, file: str = TOKENIZER_FILE):
        tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        self.whole, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.chars = 0

    def _word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.merge(letters)])

    def _after_letters(self, word: str) -> bytes:
        """Ids of a word that doesn't start with a space: mostly punctuation or a line's first word."""
        if (ids := self.inner.get(word)) is None:
            ids = self.inner[word] = self._word(word)
            self.chars += len(word)
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk and the space before it."""
        if (ids := self.known.get(chunk)) is None:
            if (ids := self.older.get(chunk)) is not None:
                pass
            elif chunk.isalpha():
                ids = b"".join([self.packed[t.id] for t in self.merge(f"\u0120{chunk}")]) if chunk.isascii() else self._word(f" {chunk}")
            elif chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
                ids = self._chunk(chunk[:-1]) + self._after_letters(chunk[-1])
            else:
                first, *rest = _WORDS.findall(f" {chunk}")
                start = self._chunk(first[1:]) if first[1:].isalpha() else self._word(first)
                ids = start + b"".join(map(self._after_letters, rest))
            self.known[chunk] = ids
            self.chars += len(chunk)
        return ids

    def __call__(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            # Added tokens are cut out before a text is split into words.
            return b"".join([self.packed[i] for i in self.whole(text, add_special_tokens=False).ids])
        if self.chars > CACHE_CHARS or len(self.known) + len(self.inner) > CACHE_CHUNKS:
            self.older, self.known, self.inner, self.chars = self.known, {}, {}, 0
        first, *rest = _chunks(text)
        ids = list(map(self.known.get, rest))
        if None in ids:
            ids = [self._chunk(c) if i is None else i for c, i in zip(rest, ids)]
        return b"".join([*map(self._after_letters, _WORDS.findall(first)), *ids])


def worker_encoder(spark: SparkSession, folder: str | None = None) -> Callable[[], TextEncoder]:
    """A function that gives a Python worker its encoder.

    The worker keeps it for its later tasks with the same function.  It drops a broadcast
    object, and the encoder in it, on a task that doesn't use it, so that the
    remembered chunks take no memory from other work.
    """
    kept = spark.sparkContext.broadcast({})

    def encoder() -> TextEncoder:
        if "encoder" not in kept.value:
            kept.value["encoder"] = TextEncoder(folder)
        return kept.value["encoder"]

    return encoder
