"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run of period q holds equal words q apart. It is at least two periods and 12 words
long, so runs with a period below 12 hold some 6 words twice, q apart, and runs with
a period from 6 * 2**n hold so many words twice. Equal grams of that length in one
document are the seeds; each is extended along its lag, unless a table of how far
every lag is covered shows that a run found before holds it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewise.llm.words import FACTOR, WordHashes, slices, split_words

LEAST_WORDS = 12


class Grams:
    """Hashes of any number of words from any position, by prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        def powers(x: int) -> np.ndarray:
            return np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), x, np.uint64)])

        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * powers(FACTOR)[:-1], dtype=np.uint64)]
        self.back = powers(pow(FACTOR, -1, 1 << 64))

    def at(self, start: np.ndarray, size: int) -> np.ndarray:
        value = (self.sums[start + size] - self.sums[start]) * self.back[start]
        return (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys may occur more than once; few of the others remain."""
    slots = (keys >> np.uint64(64 - (4 * len(keys) + 1).bit_length())).astype(np.int64)
    return np.bincount(slots)[slots] > 1


def seeds(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs start, and their lags: multiples of a period are among them.

    `begins` and `ends` say for each word where its document lies."""
    grams, size = Grams(hashes), LEAST_WORDS // 2
    at = np.arange(len(hashes))
    starts, lags = [], []
    while True:
        at = at[(ends[at] - at >= size) & (ends[at] - begins[at] >= 2 * size)]
        if not len(at):
            break
        key = grams.at(at, size) ^ begins[at].astype(np.uint64) * np.uint64(FACTOR)  # each document for itself
        some = repeated(key)
        at, key = at[some], key[some]
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.r_[True, key[1:] != key[:-1]][:len(key)]
        group = np.cumsum(new) - 1
        many = np.bincount(group, minlength=1)[group] > 1
        at, group = at[many], group[many]
        if not len(at):
            break
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        group = np.cumsum(np.r_[False, group[1:] != group[:-1]])
        gap = np.r_[np.where(group[1:] == group[:-1], np.diff(at), len(hashes)), len(hashes)]
        nearest = np.minimum.reduceat(gap, first)[group]
        # A gram that meets itself within half its length is periodic. Where the word before goes on with
        # that period, it does so at every such place, so two of them never start a run together.
        inner = (nearest <= size // 2) & (at > begins[at])
        inner[inner] = hashes[at[inner] - 1] == hashes[at[inner] - 1 + nearest[inner]]
        edge = np.flatnonzero(~inner)
        place = group * (len(hashes) + 4 * size) + at
        low = np.searchsorted(place, place[edge] - 2 * size, "right")
        count = np.searchsorted(place, place[edge] + 2 * size) - low
        other = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        one, two = at[np.repeat(edge, count)], at[other]
        start, lag = np.minimum(one, two), np.abs(one - two)
        keep = lag >= (size if size > LEAST_WORDS // 2 else 1)
        start, lag = start[keep], lag[keep]
        overlap = np.maximum(lag, LEAST_WORDS - lag)
        keep = start + lag + overlap <= ends[start]
        keep &= (start == begins[start]) | (hashes[start - 1] != hashes[start + lag - 1])
        start, lag, overlap = start[keep], lag[keep], overlap[keep]
        whole = grams.at(start + overlap - size, size) == grams.at(start + lag + overlap - size, size)
        starts.append(start[whole])
        lags.append(lag[whole])
        at = np.sort(at)
        size *= 2
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.unique(np.c_[np.concatenate(starts), np.concatenate(lags)], axis=0)
    return pairs[:, 0], pairs[:, 1]


def matching(hashes: np.ndarray, start: int, lag: int, end: int) -> int:
    """How many words from `start` equal those `lag` later, before `end`."""
    at, step = start, 64
    while at + lag < end:
        stop = min(at + step, end - lag)
        differ = hashes[at:stop] != hashes[at + lag:stop + lag]
        if differ.any():
            return at + int(differ.argmax()) - start
        at, step = stop, 2 * step
    return end - lag - start


def find_runs(hashes: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Runs of each document as (start, length, period); `hashes` holds the words of all in a row."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    offsets = np.cumsum(sizes) - sizes
    start, lag = seeds(hashes, np.repeat(offsets, sizes), np.repeat(offsets + sizes, sizes))
    owner = np.searchsorted(offsets, start, "right") - 1
    covered: dict[int, int] = {}  # by lag, up to which word runs are known
    for a, q, n in zip(start.tolist(), lag.tolist(), owner.tolist()):
        if a < covered.get(q, 0):
            continue
        begin = int(offsets[n])
        length = q + matching(hashes, a, q, begin + int(sizes[n]))
        if length >= max(LEAST_WORDS, 2 * q):
            runs[n].append((a - begin, length, q))
            for multiple in range(q, length // 2 + 1, q):
                covered[multiple] = a + length - multiple
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """`words` with only the first period of each run."""
    if not runs:
        return words
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period:start + length] = b"\1" * (length - period)
    return [w for w, g in zip(words, gone) if not g]


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for b in slices(batches):
        texts = [split_words(t) for t in b["text"].to_pylist()]
        runs = find_runs(known.of([w for t in texts for w in t]), np.array([len(t) for t in texts], np.int64))
        named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        kept = [b" ".join(collapsed(t, r)).decode("utf-8", "surrogatepass") for t, r in zip(texts, runs)]
        yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(named, RUNS), pa.array(kept, pa.string())],
                                         ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text without their repetitions.

    A run is a stretch of at least 12 words and two periods in which words one
    period apart are equal, and which no neighbouring word extends; the smallest
    such period counts. Returns (doc_id, runs, collapsed) for each row: `runs` has
    start (the word's number, from 0), length and period of each run, by start and
    period; `collapsed` has the words outside runs and each run's first period,
    with one space between them.

    Words are what ASCII white space separates; null and empty texts have none.
    Each row is looked at alone, whatever its doc_id."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
