"""Audit outputs: run metadata, published report tables and the cumulative
results table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_TABLES = ("detail", "summary", "metadata")
PARTITIONS = ["profile", "quarter", "run_date"]
NO_QUARTER = "AllQ"
ALL_EXPORTS = "all"

RESULT_KEY = ["profile", "file_id", "row_no"]
RESULT_COLUMNS = ["profile", "file_id", "row_no", "justification", "rate_number", "final_rsp", "run_at"]


def run_metadata(lines: DataFrame, in_scope: Column, *, profile: str, generated_at: str,
                 category_filter: str, quarter_filter: str, export_source: str,
                 card_source: str, tolerance: float) -> DataFrame:
    """One row describing a run: the parameters as literals and two counts
    over the export's distinct source rows, computed in one aggregation."""
    return lines.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(F.coalesce(in_scope, F.lit(False))).cast("bigint").alias("rows_out")).select(
        F.lit(profile).alias("profile"),
        F.expr(f"TIMESTAMP '{generated_at}'").alias("generated_at"),
        F.lit(category_filter).alias("category_filter"),
        F.lit(quarter_filter).alias("quarter_filter"),
        F.lit(export_source).alias("export_source"),
        F.lit(card_source).alias("card_source"),
        F.lit(float(tolerance)).alias("tolerance"),
        "rows_in", "rows_out")


def publish_run(tables: dict[str, DataFrame], root: str, profile: str, quarter: str | None,
                run_date: str, export: str = ALL_EXPORTS) -> None:
    """Write a run's tables under ``root/<table>`` partitioned by profile,
    quarter, run date and the export that the run was for.  Only the partition of this run is overwritten, also by
    an empty table, so a same-day rerun replaces, never appends, and other days
    and profiles are untouched."""
    q = quarter if quarter else NO_QUARTER
    for name, df in tables.items():
        (df.drop(*PARTITIONS).write.mode("overwrite")
         .parquet(f"{root.rstrip('/')}/{name}/profile={profile}/quarter={q}/run_date={run_date}/export={export}"))


def partition_counts(spark, root: str, names=REPORT_TABLES) -> DataFrame:
    """Rows per published partition of each report table."""
    out = None
    for name in names:
        df = (spark.read.parquet(f"{root.rstrip('/')}/{name}")
              .groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("table_name", F.lit(name)))
        out = df if out is None else out.unionByName(df)
    return out.select("profile", "quarter", F.col("run_date").cast("date").alias("run_date"),
                      "table_name", "row_count")


def stamp_results(detail: DataFrame, profile: str, run_at: str) -> DataFrame:
    """Audit detail in the shape of the cumulative results table."""
    return detail.select(F.lit(profile).alias("profile"), "file_id", "row_no", "justification",
                         "rate_number", "final_rsp",
                         F.expr(f"TIMESTAMP '{run_at}'").alias("run_at"))


def merge_results(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of the new run take its rows; keys only in the existing table keep
    theirs.  One shuffle on the key for the anti-join; the result is the same
    however often the same new run is merged."""
    kept = existing.join(new.select(*RESULT_KEY), RESULT_KEY, "left_anti")
    return new.select(*RESULT_COLUMNS).unionByName(kept.select(*RESULT_COLUMNS))
