"""Ranked search of all documents for the terms of given items, scored in whole numbers.

Documents are scored in tiles. One matrix holds the term weights of some items, in
the few terms that those items have; another holds what each term adds in each
document of a tile. Their product, taken in float64 by the linear algebra library,
is exact: a tile has so few terms that every sum stays a whole number below 2**53."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.scratch import settled

BLOCK_CHARS = 8_000_000  # the most text of items that is sent to the tasks at once
ITEMS = 256  # in one tile
TERMS = 4096
DOCUMENTS = 512
IMPACT = 1_000_000  # no term adds more times its weight

# Letters and digits of ASCII and all other characters form terms; only A to Z change case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_counts(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Occurrences of the vocabulary in texts: (text, term, count), and the length of each text in terms."""
    found = [terms_of(t) for t in texts]
    sizes = [len(f) for f in found]
    term = np.fromiter((n for f in found for n in map(vocabulary.get, f, repeat(-1))), np.int64, sum(sizes))
    key = (np.repeat(np.arange(len(texts)), sizes) * len(vocabulary) + term)[term >= 0]
    key, count = np.unique(key, return_counts=True)
    return *np.divmod(key, max(1, len(vocabulary))), count, sizes


class ItemTile:
    """Some items' weights, in the terms that these items have."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray) -> None:
        terms = np.unique(np.concatenate(items))
        self.column = np.full(len(weights), -1)
        self.column[terms] = np.arange(len(terms))
        self.weights = np.zeros((len(items), len(terms)))
        for row, item in zip(self.weights, items):
            row[self.column[item]] = weights[item]
        self.width = int(min(TERMS, (1 << 53) // (IMPACT * max(1, int(weights.max(initial=1))))))

    def scores(self, documents: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Scores of all items in a tile of documents, given what its terms add."""
        column = self.column[term]
        total = np.zeros((len(self.weights), documents), np.int64)
        for first in range(0, self.weights.shape[1], self.width):
            part = self.weights[:, first:first + self.width]
            here = (column >= first) & (column < first + self.width)
            dense = np.zeros((part.shape[1], documents))
            dense[column[here] - first, row[here]] = impact[here]
            total += (part @ dense).astype(np.int64)
        return total


class Best:
    """The k highest scores of each item so far, ties to the smaller document."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, doc, score = np.r_[self.item, item], np.r_[self.doc, docs[at]], np.r_[self.score, scores[item, at]]
        order = np.lexsort((doc, -score, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        self.item, self.doc, self.score = (x[order][rank < self.k] for x in (item, doc, score))
        last = order[rank == self.k - 1]
        self.least[item[last]] = score[last]


def _count(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = shared.value
        holding, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for b in batches:
            _, term, _, sizes = term_counts(b["text"].to_pylist(), vocabulary)
            holding += np.bincount(term, minlength=len(vocabulary))
            documents, length = documents + len(sizes) - sizes.count(0), length + sum(sizes)
        # Two more numbers follow the terms: all documents with terms, and all their terms.
        numbers = np.r_[holding, documents, length]
        some = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(numbers[some])], ["number", "amount"])
    return run


def _rank(shared, statistics, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, items), (weights, documents, length) = shared.value, statistics.value
        tiles = [ItemTile(items[i:i + ITEMS], weights) for i in range(0, len(items), ITEMS)]
        best = [Best(len(t.weights), k) for t in tiles]
        for b in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, b.num_rows, DOCUMENTS)):
            row, term, count, sizes = term_counts(b["text"].to_pylist(), vocabulary)
            damping = np.array([10 + 90 * n * documents // max(1, length) for n in sizes])
            impact = 1000 * IMPACT * count // (1000 * count + 8 * damping[row])
            for tile, top in zip(tiles, best):
                top.add(tile.scores(len(sizes), row, term, impact), b["doc_id"].to_numpy())
        for n, top in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(top.item + n * ITEMS), pa.array(top.doc), pa.array(top.score)],
                                             ["item", "doc_id", "score"])
    return run


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """Best documents for items given as rows of (item_id, text)."""
    spark = docs.sparkSession
    terms: dict[int | None, set[bytes]] = {}
    for r in rows:
        terms.setdefault(r.item_id, set()).update(terms_of(r.text))
    ids = [i for i, found in terms.items() if found]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*terms.values())))}
    shared = spark.sparkContext.broadcast(
        (vocabulary, [np.array([vocabulary[t] for t in sorted(terms[i])]) for i in ids]))
    counted = dict(docs.select("text").mapInArrow(_count(shared), "number long, amount long")
                   .groupBy("number").agg(F.sum("amount")).collect())
    documents, length = (counted.get(len(vocabulary) + i, 0) for i in (0, 1))
    weights = np.array([term_weight(documents, counted.get(n, 0)) for n in range(len(vocabulary))], np.int64)
    statistics = spark.sparkContext.broadcast((weights, documents, length))
    found = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        _rank(shared, statistics, k), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return settled(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                   .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents that score highest for each item: (item_id, rank from 1, doc_id, score).

    A document scores for each different term that it shares with the item: more
    for a rare term, for one that it repeats, and if it is short. Scores are whole
    numbers and exact; equal ones rank by doc_id, and only scores above 0 count.

    `docs` holds doc_id and text, `items` item_id and text. Null texts have no
    terms. Every row of `docs` counts as a document, repeated ones too; those
    without a doc_id count in the statistics but are not returned. Rows of `items`
    with one item_id, null included, are one item.

    Items are taken in blocks of about eight million characters, the most that is
    sent to the tasks at once; each block reads the texts twice."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = [_search(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).select("item_id", "text").collect(), k)
             for n in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
