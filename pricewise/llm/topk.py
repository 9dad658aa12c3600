"""Exact search for the highest inner products over an impact-ordered index.

The vectors of a block are indexed by impact: a component's size in powers of
two. Scores build up segment by segment, from the highest impact down, so each
segment adds less than the one before. What is left can change a score by no
more than the product of the remaining lengths. Once that proves which vectors
can still be among the best, only those are scored exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
VECTOR_BLOCK = 4096
QUERIES_AT_ONCE = 256
FEW = 4  # stop once no more than so many times k vectors are possible, on average


class ImpactIndex:
    """Posting segments of one block of vectors, highest impact first.

    Segment n holds the components from 2**n up to twice that, and `rest` is
    the length of what the later segments hold of each vector. `largest` is the
    size of the largest component of any query; sums that could outgrow the
    whole numbers of float32 are kept in float64."""

    def __init__(self, vectors: np.ndarray, largest: int) -> None:
        self.vectors, self.segments = vectors, []
        size = np.abs(vectors)
        kind = np.float32 if vectors.shape[1] * int(size.max(initial=0)) * largest < 1 << 23 else np.float64
        for level in range(int(size.max(initial=0)).bit_length() - 1, -1, -1):
            posting = np.where(size >> level == 1, vectors, 0).astype(kind)
            rest = np.sqrt(np.where(size < 1 << level, vectors, 0).astype(float) ** 2 @ np.ones(vectors.shape[1]))
            if posting.any():
                self.segments.append((posting.T.copy(), rest))

    def top(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(row of `queries`, id, score) of each query's k best, ties to smaller ids.

        `own` has the id that a query must not find."""
        scores = np.zeros((len(queries), len(self.vectors)), self.segments[0][0].dtype if self.segments else np.float32)
        scores[own[:, None] == ids] = -np.inf
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        k = min(k, len(ids))
        possible = np.ones(scores.shape, bool)
        for n, (posting, rest) in enumerate(self.segments, 1):
            scores += queries.astype(posting.dtype) @ posting
            if n < len(self.segments) and length.max() * rest.mean() > np.abs(scores[:, :64][np.isfinite(scores[:, :64])]).mean():
                continue  # what is left outweighs the scores, so nothing can be proved yet
            slack = (length[:, None] * rest + (rest > 0)).astype(scores.dtype)  # 1 covers rounding
            sure = np.partition(scores - slack, len(ids) - k, axis=1)[:, len(ids) - k, None]
            possible = scores + slack >= sure
            if possible.sum() <= FEW * k * len(queries):
                break
        row, at = np.nonzero(possible & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", queries[row], self.vectors[at])
        order = np.lexsort((ids[at], -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        return list(zip(row[rank < k].tolist(), ids[at[rank < k]].tolist(), exact[rank < k].tolist()))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    return ids, vectors.flatten().to_numpy().astype(np.int64).reshape(len(ids), -1)


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if queries.num_rows and vectors.num_rows:
            (own, wanted), (ids, rows) = _matrix(queries), _matrix(vectors)
            index = ImpactIndex(rows, int(np.abs(wanted).max()))
            for i in range(0, len(own), QUERIES_AT_ONCE):
                part = slice(i, i + QUERIES_AT_ONCE)
                found += [(int(own[i + r]), v, s) for r, v, s in index.top(wanted[part], own[part], ids, k)]
        return pa.table({name: pa.array([f[n] for f in found], pa.int64())
                         for n, name in enumerate(("query_id", "vec_id", "score"))})
    return run


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The `k` vectors with the highest inner product with each query.

    Both tables hold vec_id and `vector`, an array of whole numbers below 2**20
    in size. Returns (query_id, rank from 1, vec_id, score); equal scores rank by
    vec_id, and a query does not find its own vec_id. Queries meet only vectors
    of their length; null and empty vectors, and rows without a vec_id, take no
    part. Of rows that repeat a vec_id the smallest vector counts.

    Blocks of queries meet blocks of vectors, every pair in a task of its own,
    and only each block's k best go on."""
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        one = df.filter("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        n = max(1, -(-df.count() // size))
        return one.withColumn("size", F.size("vector")).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n

    (asked, nq), (held, nv) = blocks(queries, QUERY_BLOCK), blocks(vectors, VECTOR_BLOCK)
    asked = asked.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nv - 1)))).withColumnsRenamed({"own": "q", "other": "v"})
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))).withColumnsRenamed({"own": "v", "other": "q"})
    # Both sides number blocks by int: Spark sends equal numbers of different types to different partitions.
    best = (asked.groupBy("size", "q", "v").cogroup(held.groupBy("size", "q", "v"))
            .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
