"""Removal of passages that occur more than once, word for word.

Every run of 35 words is a window. Windows with equal words share an anchor, the
8 words in them whose hash is smallest, so equal windows can be sought anchor
by anchor. Stretches of windows around anchors that occur more than once are
dealt into shards by their anchor. Each shard is held as a compressed FM-index
over its words, and a backward search over the index's wavelet matrix tells how
far back from a word a stretch still has another occurrence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import settled
from pricewise.llm.words import Words, slices, split_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_PASSAGES = 20_000  # passages in one index
CROWD = 500  # different passages around one anchor from which each window is dealt by itself


def anchored_runs(hashes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: (first window, windows, anchor, outline).

    `hashes` holds the words of several texts in a row and `ends` the end of the
    text of each word. The outline tells most runs with different words apart."""
    grams = len(hashes) - ANCHOR_WORDS + 1
    starts = np.flatnonzero(ends - np.arange(len(ends)) >= window)
    if not len(starts):
        return (*(np.zeros(0, np.int64),) * 4,)
    gram = np.zeros(grams, np.uint64)
    for i in range(ANCHOR_WORDS):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + grams]
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    place = np.uint64(len(hashes).bit_length())
    least = (gram >> place << place) | np.arange(grams, dtype=np.uint64)  # ties go to the leftmost
    span, wanted = 1, window - ANCHOR_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[starts] & np.uint64((1 << int(place)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    first, count = starts[new], np.diff(np.r_[new, len(starts)])
    outline = gram[first] * np.uint64(31) + gram[first + count - 1 + window - ANCHOR_WORDS]
    return first, count, gram[at[new]].view(np.int64), outline.view(np.int64)


class PassageIndex:
    """Compressed FM-index over the words of passages, none longer than `longest`.

    `text` has the words as numbers from 1, and 0 after each passage. A passage
    counts as often as `copies` says, at each of its words."""

    def __init__(self, text: np.ndarray, copies: np.ndarray, longest: int) -> None:
        order, rank, span = np.argsort(text, kind="stable"), text.astype(np.int64), 1
        while span <= longest:
            key = rank * (int(rank.max()) + 1) + np.r_[rank[span:], np.zeros(min(span, len(rank)), np.int64)][:len(rank)]
            order = np.argsort(key)
            found = key[order]
            rank[order] = np.cumsum(np.r_[False, found[1:] != found[:-1]])
            span *= 2
        self.occurrences = np.r_[0, np.cumsum(copies[order])]
        before = text[order - 1]
        self.levels = []
        for level in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (before >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little").view(np.uint64)
            ones = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((np.uint8(level), packed, ones, len(bits) - int(ones[-1])))
            before = np.r_[before[~bits], before[bits]]
        # Where the rows of a word start, less where the last level holds it.
        words = np.arange(int(text.max()) + 1)
        held = np.zeros(len(words), np.int64)
        held[before[np.r_[True, before[1:] != before[:-1]]]] = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        self.shift = np.searchsorted(text[order], words) - held

    def step(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Bounds of rows, moved to the rows that have `words` in front."""
        for level, packed, ones, zeros in self.levels:
            block, bit = rows >> 6, (rows & 63).astype(np.uint64)
            rank = ones[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            rows = np.where(words >> level & 1, zeros + rank, rows - rank)
        return rows + self.shift[words]

    def reach(self, text: np.ndarray, last: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """How far left from `last` the words of `text` occur at least twice, down to `floor`."""
        left = last + 1
        who, at, low, high = np.arange(len(last)), last, np.zeros_like(last), np.full_like(last, len(self.occurrences) - 1)
        while len(who):
            words = text[at]
            low, high = np.split(self.step(np.r_[low, high], np.r_[words, words]), 2)
            good = self.occurrences[high] - self.occurrences[low] >= 2
            left[who[good]] = at[good]
            good &= at > floor[who]
            who, at, low, high = who[good], at[good] - 1, low[good], high[good]
        return left


def repeated_windows(passages: list[bytes], copies: np.ndarray, window: int) -> np.ndarray:
    """For each passage, a number whose bit n is set if the window from word n occurs twice or more.

    `passages` are different from each other; each stands for so many `copies`."""
    parts = [p.split() for p in passages]
    sizes = np.array([len(p) for p in parts])
    number: dict[bytes, int] = {}
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    text[np.delete(np.arange(len(text)), starts + sizes)] = [number.setdefault(w, len(number) + 1) for p in parts for w in p]
    index = PassageIndex(text, np.repeat(np.minimum(copies, 2), sizes + 1), int(sizes.max()))
    edges = np.zeros(len(text) + 1, np.int64)
    low, high = starts, starts + sizes - window  # windows not decided yet, as ranges
    probe = high
    while len(low):
        left = index.reach(text, probe + window - 1, low)
        twice = left <= probe
        np.add.at(edges, left[twice], 1)
        np.add.at(edges, probe[twice] + 1, -1)
        # Occurring words settle the windows to their left, others those to the right that hold them too.
        low, high = np.r_[low, np.where(twice, probe + 1, left)], np.r_[np.where(twice, left, probe) - 1, high]
        low, high = low[low <= high], high[low <= high]
        probe = (low + high) // 2
    found = np.flatnonzero(np.cumsum(edges[:-1]))
    owner = np.searchsorted(starts, found, "right") - 1
    bits = np.zeros(len(passages), np.int64)
    np.bitwise_or.at(bits, owner, np.int64(1) << (found - starts[owner]))
    return bits


def _anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.bincount(words.row)
    return anchored_runs(words.hash, np.cumsum(sizes)[words.row] if len(words.row) else words.row, window)


def _find_anchors(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = Words(b["text"])
            first, _, anchor, outline = _anchored(words, window)
            yield pa.RecordBatch.from_arrays([b["row"].take(pa.array(words.row[first])), pa.array(anchor), pa.array(outline)],
                                             ["row", "anchor", "outline"])
    return run


def passage_name(passage: bytes) -> int:
    """A signed 64-bit hash that stands for the passage."""
    return xxhash.xxh64_intdigest(passage) - (1 << 63)


def _cut_passages(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = Words(b["text"])
            first, count, anchor, _ = _anchored(words, window)
            row, data = words.row, words.data.tobytes()
            wanted = {name: np.zeros(len(first), bool) for name in ("repeated", "crowded")}
            for name, mask in wanted.items():  # anchors are looked for in the list of their own document
                sizes = np.diff(b[name].offsets.to_numpy())
                listed = np.repeat(np.arange(b.num_rows, dtype=np.int64), sizes) * 0x2545F4914F6CDD1D ^ b[name].flatten().to_numpy()
                mask[:] = np.isin(row[first] * 0x2545F4914F6CDD1D ^ anchor, listed)
            alone = np.repeat(wanted["crowded"], np.where(wanted["crowded"], count, 1))
            turn = np.repeat(np.arange(len(first)), np.where(wanted["crowded"], count, 1))
            start = first[turn] + np.arange(len(turn)) - np.searchsorted(turn, turn)
            keep = wanted["repeated"][turn]
            start, turn, alone = start[keep], turn[keep], alone[keep]
            last = start + np.where(alone, 1, count[turn]) + window - 2
            text = [b" ".join(data[i:j].split()) for i, j in zip(words.start[start].tolist(), words.end[last].tolist())]
            shard = anchor[turn]
            shard[alone] = [passage_name(t) for t, a in zip(text, alone.tolist()) if a]
            began = np.searchsorted(row, row[start])
            yield pa.RecordBatch.from_arrays(
                [b["row"].take(pa.array(row[start])), pa.array(start - began), pa.array(shard), pa.array(text, pa.binary())],
                ["row", "at", "shard", "passage"])
    return run


def _place_passages(window: int):
    """Passages by name instead of their words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _cut_passages(window)(batches):
            name = pa.array([passage_name(p) for p in b["passage"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b["row"], b["at"], b["shard"], name], ["row", "at", "shard", "name"])
    return run


def _merge_passages(window: int):
    """Passages without their place: equal ones of a batch become one row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _cut_passages(window)(batches):
            merged = pa.Table.from_batches([b]).group_by(["shard", "passage"]).aggregate([([], "count_all")])
            yield from merged.select(["shard", "passage", "count_all"]).rename_columns(["shard", "passage", "copies"]).to_batches()
    return run


def _search_shard(window: int):
    def run(part: pa.Table) -> pa.Table:
        passages = part["passage"].to_pylist()
        bits = repeated_windows(passages, part["copies"].to_numpy(), window)
        name = pa.array([passage_name(p) for p in passages], pa.int64())
        return pa.table({"shard": part["shard"], "name": name, "windows": pa.array(bits)}).filter(pa.array(bits != 0))
    return run


def without_repeats(words: list[bytes], repeats: list[dict] | None, window: int) -> list[bytes]:
    """`words` less those in repeated windows; `repeats` has bits of windows from word `at` on."""
    if not repeats:
        return words
    gone = bytearray(len(words))
    for r in repeats:
        at, windows = r["at"], r["windows"]
        while windows:
            skip = (windows & -windows).bit_length() - 1
            run = (~(windows >> skip) & (windows >> skip) + 1).bit_length() - 1
            gone[at + skip:at + skip + run + window - 1] = b"\1" * (run + window - 1)
            windows = windows >> skip + run
            at += skip + run
    return [w for w, g in zip(words, gone) if not g]


def _remove(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = [split_words(t) for t in b["text"].to_pylist()]
            kept = [without_repeats(t, r, window) for t, r in zip(texts, b["repeats"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([b" ".join(k).decode("utf-8", "surrogatepass") for k in kept], pa.string()),
                 pa.array([len(t) for t in texts], pa.int64()), pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64())],
                ["doc_id", "kept", "n_words", "n_removed"])
    return run


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words of passages that occur more than once.

    A word goes if some `window` words in a row that hold it start anywhere else
    too, in any document of `docs`; all occurrences go, the first one as well.
    `window` is between 8 and 70 words. Returns (doc_id, kept, n_words, n_removed)
    for each row; `kept` has the remaining words with one space between them.

    Words are what ASCII white space separates. Null and empty texts have none.
    Rows count one by one: a repeated row repeats its passages, whatever its
    doc_id, which may be null."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"))
    row = docs.schema["row"].dataType.simpleString()
    anchors = docs.mapInArrow(_find_anchors(window), f"row {row}, anchor long, outline long")
    counts = settled(anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.approx_count_distinct("outline", 0.2) > CROWD).alias("crowded")).filter("n > 1"))
    shards = 1 + (counts.agg(F.sum("n")).first()[0] or 0) // SHARD_PASSAGES
    wanted = anchors.select("row", "anchor").join(counts, "anchor").groupBy("row").agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))
    marked = docs.join(wanted, "row")
    # Each part of the shards gets its passages in one shuffle, merged before and after it.
    part = F.pmod(F.xxhash64("shard"), F.lit(shards)).alias("part")
    found = (marked.mapInArrow(_merge_passages(window), "shard long, passage binary, copies long").select(part, "*").repartition("part")
             .groupBy("part", "shard", "passage").agg(F.sum("copies").alias("copies"))
             .groupBy("part").applyInArrow(_search_shard(window), "shard long, name long, windows long"))
    repeats = (marked.mapInArrow(_place_passages(window), f"row {row}, at long, shard long, name long").join(found, ["shard", "name"])
               .groupBy("row").agg(F.collect_set(F.struct("at", "windows")).alias("repeats")))
    return docs.join(repeats, "row", "left").select(F.col("row.doc_id").alias("doc_id"), "text", "repeats").mapInArrow(
        _remove(window), f"doc_id {doc_id}, kept string, n_words long, n_removed long")
