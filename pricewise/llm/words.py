"""Words between ASCII white space, and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

KNOWN_WORDS = 1 << 20  # hashes that a worker keeps
SLICE_BYTES = 1 << 20  # text worked on at once, unless one text is longer
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers


class WordHashes(dict):
    """64-bit hashes of words, each computed when the word is first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The parts of a text between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in `column` are short enough to work on at once."""
    for b in batches:
        ends = np.cumsum(pc.binary_length(b[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < b.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield b.slice(first, last - first)
            first = last


@cache
def powers(factor: int, size: int) -> np.ndarray:
    """`factor` to the powers from 0 to below `size`, among 64-bit numbers."""
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, factor, np.uint64)])


class Words:
    """Where the words of some texts lie, found on all their bytes at once.

    `start` and `end` are places in `data`, the texts in a row; `row` is the text
    of each word and `hash` a 64-bit hash, the same for equal words."""

    WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[offsets] = True
        word = np.r_[False, ~self.WHITE[self.data], False]
        self.start = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
        self.end = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        size = max(SLICE_BYTES, 1 << len(self.data).bit_length())
        sums = np.r_[np.uint64(0), np.cumsum(self.VALUES[self.data] * powers(FACTOR, size)[:len(self.data)], dtype=np.uint64)]
        self.hash = (sums[self.end] - sums[self.start]) * powers(pow(FACTOR, -1, 1 << 64), size)[self.start]
        self.hash ^= self.hash >> np.uint64(29)
        self.hash *= np.uint64(0xBF58476D1CE4E5B9)
