"""Card keys that misspelt product groups were probably meant to match.

Of a key cut into one piece more than the edits allowed, at least one piece
stays whole in a text that close to it, and moves by no more places than there
are edits.  So groups meet keys in a plain join on pieces, and only pairs that
share one are measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import WHITE_SPACE


def compared_form(text: Column) -> Column:
    """Upper case, with each run of white space as one blank."""
    return F.regexp_replace(F.upper(text), f"[{WHITE_SPACE}]+", " ")


def suggest_keys(groups: DataFrame, keys: DataFrame, most: int = 2) -> DataFrame:
    """`groups` (product_group, lines) with the nearest key and its distance.

    `keys` holds the card's product_group.  ``suggestion`` is the key with the
    fewest edits, the first by code points among equals; null when none lies
    within `most` edits."""
    size, n = F.col("size"), F.col("n")
    start, end = (F.floor(size * (n + k) / (most + 1)).cast("int") for k in (0, 1))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(most)))
    shifts = F.explode(F.sequence(F.lit(-most), F.lit(most)))

    form = compared_form(F.col("product_group"))
    pieces = (keys.select(F.col("product_group").alias("key"), form.alias("key_form")).distinct()
              .withColumn("size", F.length("key_form")).withColumn("n", numbers)
              .withColumn("piece", F.substring("key_form", start + 1, end - start)))
    probes = (groups.withColumn("form", form).withColumn("longer", shifts)
              .withColumn("size", F.length("form") + F.col("longer")).withColumn("n", numbers)
              .withColumn("shift", shifts)
              .withColumn("piece", F.when(start + F.col("shift") >= 0,
                                          F.substring("form", start + F.col("shift") + 1, end - start))))
    distance = F.levenshtein("form", "key_form", most)
    near = F.when(distance >= 0, F.struct(distance.alias("distance"), F.col("key").alias("key")))
    return (probes.join(pieces, ["size", "n", "piece"], "left")
            .groupBy("product_group", "lines").agg(F.min(near).alias("best"))
            .select("product_group", "lines", F.col("best.key").alias("suggestion"), F.col("best.distance").alias("distance")))
