"""Promotions of one product at one customer that cannot all be on the shelf.

Days are never listed one by one. The days on which some price starts or has ended
cut a customer's calendar for a product into pieces in which the same prices run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHELF = ["customer", "product_group"]


def _stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with first and last day, `keys` alike, joined where they overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True)).cast("int")
    return (rows.withColumn("_apart", apart).withColumn("_n", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_n"))


def conflicting_prices(lines: DataFrame, tolerance: float) -> DataFrame:
    """Longest stretches of days on which prices more than `tolerance` apart run together.

    `lines` has customer, product_group, price and the first and last day of each
    promotion, none of them null. Returns per stretch its days, how many lines run on
    at least one of them, and their lowest and highest price.

    Equal promotions are counted together first, and a price that runs in several
    promotions is one, so a product promoted very often stays small."""
    same = lines.groupBy(*SHELF, "price", "first", "last").agg(F.count("*").alias("lines"))
    prices = _stretches(same.select(*SHELF, "price", "first", "last"), [*SHELF, "price"])
    cuts = (prices.select(*SHELF, F.explode(F.array("first", F.date_add("last", 1))).alias("day"))
            .groupBy(*SHELF).agg(F.array_sort(F.collect_set("day")).alias("cuts")))
    piece = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda i: F.struct(
        F.element_at("cuts", i).alias("first"), F.date_sub(F.element_at("cuts", i + 1), 1).alias("last")))

    def inside(pieces: Column) -> Column:
        return F.filter(pieces, lambda p: (p["first"] <= F.col("last")) & (p["last"] >= F.col("first")))

    running = prices.join(cuts.select(*SHELF, piece.alias("pieces")), SHELF).select(*SHELF, "price", F.explode(inside(F.col("pieces"))).alias("p"))
    apart = (running.groupBy(*SHELF, "p").agg((F.max("price") - F.min("price")).alias("gap")).filter(F.col("gap") > tolerance)
             .select(*SHELF, "p.first", "p.last"))
    found = (_stretches(apart, SHELF).groupBy(*SHELF).agg(F.collect_list(F.struct("first", "last")).alias("found")))
    return (same.join(found, SHELF).select(*SHELF, "price", "lines", F.explode(inside(F.col("found"))).alias("s"))
            .groupBy(*SHELF, F.col("s.first").alias("from_day"), F.col("s.last").alias("to_day"))
            .agg(F.sum("lines").alias("lines"), F.min("price").alias("lowest"), F.max("price").alias("highest")))
