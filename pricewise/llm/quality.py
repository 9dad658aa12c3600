"""A quality classifier: support vectors on Naive Bayes features.

Texts are seen as sets of character n-grams. Each n-gram weighs as much as the
log ratio of its frequencies in good and in poor texts, and a linear hinge-loss
model is fitted to these weighted sets by dual coordinate descent. The fit
uses a bounded sample of the labelled rows; scoring covers every whole text."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.rows import without

BITS = 18
ORDERS = (1, 2, 3)
SAMPLE_ROWS = 12_000
PASSES = 12
COST = 10.0
SMOOTHING = 1.0
CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Sorted numbers, below 2**BITS, of the n-grams of bytes in a whole text.

    Number 0 stands for any run of three equal words, the one n-gram of words
    that says the same in every language."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    seen = np.zeros(1 << BITS, bool)
    for i in range(0, len(raw), CHUNK):
        part = raw[i:i + CHUNK + max(ORDERS) - 1].astype(np.uint32)
        for n in ORDERS:
            code = np.full(max(0, len(part) - n + 1), n, np.uint32)
            for k in range(n):
                code = (code << np.uint32(8)) | part[k:len(part) - n + 1 + k]
            seen[(code * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    words = (text or "").split()
    seen[0] = any(a == b == c for a, b, c in zip(words, words[1:], words[2:]))
    return np.flatnonzero(seen).astype(np.int32)


def log_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is in a good text than in a poor one, as a logarithm."""
    counts = np.full((2, 1 << BITS), SMOOTHING)
    for s, label in zip(sets, good.astype(int)):
        counts[label, s] += 1
    totals = np.array([(~good).sum(), good.sum()]) + 2 * SMOOTHING
    return np.log((counts[1] / totals[1]) / (counts[0] / totals[0])).astype(np.float32)


def fit_hinge(vectors: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, passes: int = PASSES,
              cost: float = COST, seed: int = 7) -> tuple[np.ndarray, float]:
    """(weights, bias) of the linear hinge-loss model of sparse unit vectors.

    One dual variable per vector, between 0 and `cost`, is set to its best
    value in turn, in a new order at each pass."""
    weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(vectors))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(vectors)):
            (at, values), sign = vectors[i], 1.0 if good[i] else -1.0
            slope = sign * (weights[at] @ values + bias) - 1
            best = min(cost, max(0.0, dual[i] - slope / 2))  # 2: the vector's squared length and the bias
            if best != dual[i]:
                weights[at] += (best - dual[i]) * sign * values
                bias += (best - dual[i]) * sign
                dual[i] = best
    return weights.astype(np.float32), bias


def unit(at: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[at]
    return values / max(1e-12, float(np.sqrt(values @ values)))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sets = [features(t.as_py()).tobytes() for t in b.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), b.column(1)], ["features", "good"])


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all rows, in an order that doesn't depend on how they arrive."""
    rows = sorted((s, g) for b in batches for s, g in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    if not rows:
        return
    sets, good = [np.frombuffer(s, np.int32) for s, _ in rows], np.array([g for _, g in rows])
    ratios = log_ratios(sets, good)
    weights, bias = fit_hinge([(s, unit(s, ratios)) for s in sets], good)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(ratios.tobytes(), 1)]),
                                      pa.array([zlib.compress(weights.tobytes(), 1)]), pa.array([bias])],
                                     ["ratios", "weights", "bias"])


def _score(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, weights, bias = model.value
        for b in batches:
            margins = np.array([weights[at] @ unit(at, ratios) + bias
                                for at in (features(t.as_py()) for t in b.column(1))], float)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(1 / (1 + np.exp(-margins)))], ["doc_id", "score"])
    return run


def scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document: (doc_id, score from 0 to 1), one row per row of `docs`.

    `labels` holds doc_id and quality (1 good, 0 poor). The model learns from
    at most `sample_rows` of them, chosen by the hash of doc_id, so the sample
    can be broadcast to the texts and fitted in one task. Rows with a null in
    either column, and labels without a document, teach nothing. Without any
    usable label every score is 0.5. Null texts score as empty ones, rows
    without a doc_id too are scored, and repeated rows get equal scores."""
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)")
              .select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
              .orderBy(F.xxhash64("_id"), "_id", "good").limit(sample_rows))
    taught = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "good")
    fitted = (taught.mapInArrow(_features, "features binary, good boolean").repartition(1)
              .mapInArrow(_fit, "ratios binary, weights binary, bias double").first())
    if fitted is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    arrays = [np.frombuffer(zlib.decompress(fitted[k]), np.float32) for k in (0, 1)]
    model = docs.sparkSession.sparkContext.broadcast((*arrays, fitted["bias"]))
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """`docs` without those that score under `least`; rows without a doc_id stay."""
    return without(docs, scores(docs.select("doc_id", "text"), labels, **options).filter(F.col("score") < least))
