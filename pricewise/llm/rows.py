"""Filtering and repeating documents by doc_id, whatever their other columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, also those with a dot in their name."""
    return [docs["`" + c.replace("`", "``") + "`"] for c in docs.columns]


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """`docs` less the rows whose doc_id is in `gone`; rows without a doc_id stay."""
    ids = gone.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["gone"], "left_anti")


def repeated(docs: DataFrame, times: DataFrame) -> DataFrame:
    """`docs` with each row as often as `times`, (doc_id, copies), says; rows without a doc_id once."""
    times = times.select(F.col("doc_id").alias("id"), F.col("copies").alias("copies"))
    number = "n"
    while number in docs.columns:
        number += "n"
    copies = F.when(docs["doc_id"].isNull(), 1).otherwise(times["copies"])
    joined = docs.join(times, docs["doc_id"] == times["id"], "left")
    return joined.select(*columns_of(docs), F.explode(F.array_repeat(F.lit(1), copies)).alias(number)).drop(number)
