"""Finding passages of a benchmark in documents, allowing for small edits.

A test item that occurs with at most k edits keeps at least one of k + 1
pieces of it whole. One automaton per task finds the pieces of all items in a
single pass over each text. Around each hit, a bit-parallel edit distance
(one machine operation for a whole column of the distance table) tells
whether the item really occurs there."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.rows import without
from pricewise.llm.scratch import settled

EDIT_RATE = 0.05
LEAST_CHARS = 20
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """`item` cut into edits + 1 pieces of nearly one length: (offset, piece)."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """An item prepared for its edit distance to any part of a text."""

    def __init__(self, item: str) -> None:
        self.size, self.masks = len(item), {}
        for i, c in enumerate(item):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def closest(self, text: str) -> tuple[int, int]:
        """(edits, end) of the part of `text` closest to the item, the first of several."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        rises, falls, score, best = full, 0, self.size, (self.size, 0)
        for end, c in enumerate(text, 1):
            match = self.masks.get(c, 0)
            level = (((match & rises) + rises) ^ rises) | match | falls
            up, down = (falls | ~(level | rises)) & full, rises & level
            score += bool(up & top) - bool(down & top)
            up, down = (up << 1) & full, (down << 1) & full
            rises, falls = (down | ~(level | up)) & full, up & level
            best = min(best, (score, end))
        return best


class Finder:
    """All items of one block, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float) -> None:
        self.items, self.pieces = [], ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            edits = math.floor(edit_rate * len(text))
            for offset, piece in pieces(text, edits):
                found.setdefault(piece, []).append((len(self.items), offset))
            self.items.append((item_id, len(text), edits, Pattern(text)))
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """item_id -> (edits, end) of the closest occurrence within the budget."""
        best: dict[int, tuple[int, int]] = {}
        if not self.items:
            return best
        seen: set[tuple[int, int]] = set()
        for last, (length, places) in self.pieces.iter(text):
            for n, offset in places:
                start = last + 1 - length - offset
                if (n, start) in seen:
                    continue
                seen.add((n, start))
                item_id, size, edits, pattern = self.items[n]
                if best.get(item_id, (1,))[0] == 0:
                    continue
                low = max(0, start - edits)
                off, end = pattern.closest(text[low:start + size + edits])
                if off <= edits:
                    best[item_id] = min(best.get(item_id, (off, low + end)), (off, low + end))
        return best


def _search(shared, edit_rate: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value, edit_rate)
        for b in batches:
            rows = [(doc_id, item_id, off, end) for doc_id, text in zip(b.column(0).to_pylist(), b.column(1))
                    for item_id, (off, end) in sorted(finder.search(plain(text.as_py())).items())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "item_id", "edits", "end"])
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
                 least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, edits, end).

    One row per row of `docs` and item found; `edits` and `end` (the position
    in the plain text) belong to the closest occurrence. An item is found with
    up to `edit_rate` times its length in edits, after letter case and white
    space are evened out. Items that are null, or shorter than `least_chars`
    then, say nothing about a leak and take no part. Null and empty texts hold
    nothing; equal items are each reported.

    The benchmark is searched for in blocks of about eight million characters,
    the most that is broadcast at once; each block reads the texts again."""
    size = F.length("text")
    items = benchmark.filter(size >= least_chars).select("item_id", "text")
    blocks = max(1, math.ceil((items.agg(F.sum(size)).first()[0] or 0) / BLOCK_CHARS))
    results = []
    for n in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        texts = [(r.item_id, t) for r in rows if len(t := plain(r.text)) >= least_chars]
        shared = docs.sparkSession.sparkContext.broadcast(texts)
        found = docs.select("doc_id", "text").mapInArrow(
            _search(shared, edit_rate), "doc_id long, item_id long, edits int, end long")
        results.append(settled(found))
        shared.unpersist()
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` without those that hold a benchmark item; rows without a doc_id stay."""
    return without(docs, contaminated(docs, benchmark, **options))
