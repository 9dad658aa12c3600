"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of letter trigrams,
counted over all its texts. A text belongs to the language that codes it in
the fewest nats per letter. A limit, calibrated per language on the letters
that the model learned from, tells texts that fit none of the languages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
CHUNK = 1 << 20
SHARPNESS = 10.0
REJECT_SIGMAS = 4.0
STEADY_LETTERS = 64


@cache
def letter_classes() -> np.ndarray:
    """Class 1 to 255 of each letter by code point, 0 for all else.

    With one byte per letter a model has at most 2**24 trigrams. Letters that
    share a class are 255 code points apart, so hardly in one alphabet."""
    letters = np.array([chr(i).isalpha() for i in range(0x110000)])
    return np.where(letters, 1 + np.arange(0x110000) % 255, 0).astype(np.uint8)


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """The letter trigrams of a whole text, in pieces; none without a letter.

    Words are parted by one blank (class 0), which also opens and ends the
    text."""
    text, tail = (text or "").lower(), np.zeros(1, np.uint8)
    for i in range(0, len(text), CHUNK):
        points = np.frombuffer(text[i:i + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        end = np.zeros(int(i + CHUNK >= len(text)), np.uint8)
        codes = np.concatenate((tail, letter_classes()[points], end))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        tail = codes[-2:]
        if len(codes) > 2:
            codes = codes.astype(np.uint32)
            yield codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]


class KneserNey:
    """Interpolated Kneser-Ney probabilities from trigram counts.

    Counts lie in arrays beside their sorted codes. Level n has the n-grams,
    with how often they occur (trigrams) or after how many different letters
    (shorter ones), and the same summed by context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for n in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            contexts, start = np.unique(grams >> 8, return_index=True)
            self.levels.append((n, grams, counts, discount, contexts, np.add.reduceat(counts, start),
                                np.diff(np.append(start, len(grams)))))
            grams, counts = np.unique(grams & ((1 << 8 * (n - 1)) - 1), return_counts=True)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Of each trigram's last letter after its first two."""
        p = np.full(len(codes), 1 / 256)
        for n, grams, counts, discount, contexts, totals, kinds in reversed(self.levels):
            code = codes & ((1 << 8 * n) - 1)
            at, of = lookup(grams, code), lookup(contexts, code >> 8)
            seen = np.where(at >= 0, counts[at] - discount, 0)
            p = np.where(of >= 0, (seen + discount * kinds[of] * p) / totals[of], p)
        return p


def lookup(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Places of `codes` in the sorted `table`, -1 where absent."""
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return np.where(table[at] == codes, at, -1)


class Models:
    """All languages side by side; known trigrams have their costs ready."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.names = sorted(counts)
        self.models = [KneserNey(*counts[name]) for name in self.names]
        self.known = np.unique(np.concatenate([counts[name][0] for name in self.names]))
        self.costs = self.cost(self.known)
        self.usual = []  # mean and standard deviation of the cost of a letter in the language's own texts
        for k, name in enumerate(self.names):
            own, times = self.costs[lookup(self.known, counts[name][0]), k], counts[name][1]
            mean = np.average(own, weights=times)
            self.usual.append((mean, np.sqrt(np.average((own - mean) ** 2, weights=times))))

    def cost(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([-np.log(m.probability(codes)) for m in self.models], axis=1)

    def entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per letter under each language, and the number of letters."""
        total, n = np.zeros(len(self.names)), 0
        for codes in trigrams(text):
            at = lookup(self.known, codes)
            total += self.costs[at[at >= 0]].sum(axis=0)
            if len(new := codes[at < 0]):
                total += self.cost(new.astype(np.int64)).sum(axis=0)
            n += len(codes)
        return total / max(n, 1), n

    def identify(self, text: str | None, reject_sigmas: float) -> tuple[str | None, float, float | None, bool]:
        """(language, score, nats, fits) of a text."""
        nats, n = self.entropy(text)
        if not n:
            return None, 0.0, None, False
        best = int(np.argmin(nats))
        mean, deviation = self.usual[best]
        return (self.names[best], float(1 / np.exp(SHARPNESS * (nats[best] - nats)).sum()), float(nats[best]),
                bool(nats[best] <= mean + reject_sigmas * deviation / np.sqrt(min(n, STEADY_LETTERS))))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, count) of one task, each trigram once per language."""
    waiting: dict[str, list[np.ndarray]] = {}
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str) -> None:
        grams, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        old = sums.get(lang, (grams[:0], counts[:0]))
        keys, place = np.unique(np.concatenate((old[0], grams)), return_inverse=True)
        sums[lang] = keys, np.bincount(place, np.concatenate((old[1], counts)), len(keys)).astype(np.int64)

    for b in batches:
        for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
            for codes in trigrams(text.as_py()):
                waiting.setdefault(lang, []).append(codes)
                if len(waiting[lang]) >= 1000:
                    add(lang)
        for lang in list(waiting):
            add(lang)
    for lang, (grams, counts) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)), pa.array(counts)],
                                         ["lang", "gram", "count"])


def _identify(models, reject_sigmas: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [models.value.identify(t.as_py(), reject_sigmas) for t in b.column(1)]
            found = [pa.array([r[k] for r in rows], t)
                     for k, t in enumerate((pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([b.column(0), *found], ["doc_id", "language", "score", "nats", "fits"])
    return run


def languages(docs: DataFrame, known: DataFrame, reject_sigmas: float = REJECT_SIGMAS) -> DataFrame:
    """Language of every document: (doc_id, language, score, nats, fits), one row per row of `docs`.

    `known` holds text and lang; rows with a null there teach nothing. Trigrams
    are counted over all of its texts; the models are collected, of at most
    2**24 trigrams a language. `language` is null for a text without a letter,
    and for every text if nothing is known. `score` (0 to 1) compares the best
    language with the others, `nats` is its cross-entropy per letter. `fits` is
    false where that is above what the language's own texts cost, by more than
    `reject_sigmas` times the spread that a text of this length may have."""
    spark = docs.sparkSession
    taught = known.filter("lang is not null and text is not null").select("lang", "text")
    sums = (taught.mapInArrow(_count, "lang string, gram int, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")).orderBy("lang", "gram").toArrow())
    names, grams, counts = sums["lang"].to_numpy(), sums["gram"].to_numpy().astype(np.int64), sums["count"].to_numpy()
    if not len(names):
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("nats"), F.lit(False).alias("fits"))
    models = spark.sparkContext.broadcast(Models({n: (grams[names == n], counts[names == n]) for n in set(names)}))
    return docs.select("doc_id", "text").mapInArrow(
        _identify(models, reject_sigmas), "doc_id long, language string, score double, nats double, fits boolean")
