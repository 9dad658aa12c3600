"""Placing documents on shards by a weighted tree of regions, racks and shards.

A document descends the tree. At every level each child draws a waiting time
from the document's id and the child's name, exponentially distributed with
the child's weight as its rate, and the shortest time wins. A child thus gets
documents in proportion to its weight, and a changed weight moves documents
only into or out of that child. Everything is a column expression; no row
needs to know another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict[str, "Tree | tuple[int, float]"]  # name -> subtree, or (shard number, weight) for a shard

#: Two regions of two racks of two shards, all of one weight.
EIGHT_SHARDS: Tree = {
    "region-a": {"rack-a1": {"shard-0": (0, 1.0), "shard-1": (1, 1.0)},
                 "rack-a2": {"shard-2": (2, 1.0), "shard-3": (3, 1.0)}},
    "region-b": {"rack-b1": {"shard-4": (4, 1.0), "shard-5": (5, 1.0)},
                 "rack-b2": {"shard-6": (6, 1.0), "shard-7": (7, 1.0)}},
}
NUMBERING_PARTS = 1024


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """`tree` with one more shard, in a region and rack of its own: no other
    subtree changes its weight, so rows only move to the new shard."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {f"shard-{shard}": (shard, weight)}}}


def weight_of(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(weight_of(child) for child in node.values())


def shard_of(key: Column, tree: Tree) -> Column:
    """Number of the shard where `key` belongs, from the key and the tree alone.

    Equal keys share a shard, null keys too. Children of weight 0 get nothing."""
    def waiting_time(name: str, weight: float) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11)  # 53 random bits
        return -F.log((draw + 0.5) / float(2 ** 53)) / weight

    def descend(node: Tree | tuple[int, float]) -> Column:
        if isinstance(node, tuple):
            return F.lit(node[0])
        children = [(name, child) for name, child in sorted(node.items()) if weight_of(child) > 0]
        if len(children) == 1:
            return descend(children[0][1])
        times = [F.struct(waiting_time(name, weight_of(child)), F.lit(i)) for i, (name, child) in enumerate(children)]
        first = F.least(*times)["col2"]
        chosen = F.when(first == 0, descend(children[0][1]))
        for i, (_, child) in enumerate(children[1:], 1):
            chosen = chosen.when(first == i, descend(child))
        return chosen

    return descend(tree)


def numbered(placed: DataFrame, order: list[str], parts: int = NUMBERING_PARTS) -> DataFrame:
    """`placed` with `slot`: a gapless number from 0 within each shard.

    A shard's rows are numbered in `parts` slices by the hash of the first
    order column, and each slice starts where the counts of those before it
    end. So no task holds a shard, and the counts that are broadcast are at
    most `parts` per shard. Rows that are equal in all of `order` may swap
    numbers in another run."""
    part = F.pmod(F.xxhash64(order[0]), F.lit(parts)).cast("int")
    before = Window.partitionBy("_shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(F.col("shard").alias("_shard"), part.alias("_slice")).count()
              .select("_shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_part").orderBy(*order)
    rows = placed.withColumn("_part", part).withColumn("_row", F.row_number().over(within))
    return (rows.join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_part") == F.col("_slice")))
            .withColumn("slot", F.col("_start") + F.col("_row") - 1)
            .drop("_part", "_row", "_shard", "_slice", "_start"))


def place(docs: DataFrame, tree: Tree = EIGHT_SHARDS) -> DataFrame:
    """`docs` with `shard`; only doc_id decides, and a column named shard is
    replaced. Texts, nulls in other columns and repeated rows do not matter."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), tree))
