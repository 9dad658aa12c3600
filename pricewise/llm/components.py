"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    `links` has two columns of one orderable type; their order, repeats,
    loops and links with a null do not matter. Nodes without a link to another
    node are not returned.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones (alternating star contraction), until
    the links form one star per component. The number of rounds grows with
    the logarithm of the graph, and a round moves at most one row per link. A
    node with very many links is pre-aggregated to its minimum and met in a
    plain join, which adaptive execution splits."""
    a, b = (F.col(c) for c in links.columns)
    edges = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .filter((a != b)).distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", "m")).distinct())
        edges = settled(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
