"""Data-quality checks on an audit result.  Each returns rows of
``(check, observed, passed)`` computed by one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.operators import verdicts as v

CHECK_COLUMNS = ["check", "observed", "passed"]

# Mechanics whose description should carry a price.
PRICED_MECHANICS = ["PO", "2F1", "LAKSUE"]


def check_card_coverage(detail: DataFrame, limit: float = 0.95) -> DataFrame:
    """Share of rows without a rate card must stay strictly under ``limit``."""
    share = (F.count_if(F.col("justification") == v.NO_RATE)
             / F.greatest(F.count(F.lit(1)), F.lit(1))).cast("double")
    return detail.agg(share.alias("observed")).select(
        F.lit("card_coverage").alias("check"), "observed", (F.col("observed") < limit).alias("passed"))


def check_bogo_unpriced(detail: DataFrame) -> DataFrame:
    """No BOGO row may carry a description price; no row when there is no BOGO."""
    bogo = detail.filter(F.col("promo_type") == "BOGO")
    return (bogo.agg(F.count(F.lit(1)).alias("_n"), F.count("promotion_price").alias("_priced"))
            .filter(F.col("_n") > 0)
            .select(F.lit("bogo_unpriced").alias("check"), F.col("_priced").cast("double").alias("observed"),
                    (F.col("_priced") == 0).alias("passed")))


def check_extraction_rate(detail: DataFrame, minimum: float = 0.8) -> DataFrame:
    """For each priced mechanic that occurs, over ``minimum`` of its rows
    must yield a description price."""
    return (detail.filter(F.col("promo_type").isin(*PRICED_MECHANICS))
            .groupBy("promo_type").agg((F.count("promotion_price") / F.count(F.lit(1))).alias("observed"))
            .select(F.concat(F.lit("extraction_"), F.col("promo_type")).alias("check"),
                    F.col("observed").cast("double"), (F.col("observed") > minimum).alias("passed")))


def check_scope(detail: DataFrame, sales_org: str) -> DataFrame:
    """Distinct sales organisations other than the configured one (null
    counts as other) must be none."""
    s = F.col("sales_org")
    other = F.count_distinct(F.when(s != sales_org, s)) + F.max(s.isNull().cast("int"))
    return (detail.agg(F.coalesce(other, F.lit(0)).cast("double").alias("observed"))
            .select(F.lit("scope").alias("check"), "observed", (F.col("observed") == 0).alias("passed")))


def check_readback(spark, path: str, written_rows: int, written_columns: list[str]) -> DataFrame:
    """The table at ``path`` reads back with every written column and the
    number of rows written, and is not empty."""
    back = spark.read.parquet(path)
    missing = [c for c in written_columns if c not in back.columns]
    n = F.count(F.lit(1))
    return back.agg(n.cast("double").alias("observed")).select(
        F.lit("readback").alias("check"), "observed",
        ((F.col("observed") == written_rows) & (F.col("observed") > 0) & F.lit(not missing)).alias("passed"))
