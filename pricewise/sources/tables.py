"""Access to the landed tables of a promotion audit.

The tables are Parquet folders or files named after the table under one base
path: ``workbook_files``, ``card_sheets``, ``card_cells``, ``promo_lines``,
``customer_groups`` and ``published_verdicts``.  Reads are lazy; Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("workbook_files", "card_sheets", "card_cells", "promo_lines", "customer_groups",
          "published_verdicts")

# Declared schemas of the landed tables.  Reading with them keeps types
# stable across files and spares Spark from inferring a schema.
SCHEMAS = {
    "workbook_files": ("file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, "
                       "size_bytes BIGINT, header ARRAY<STRING>"),
    "card_sheets": "file_id BIGINT, sheet_no INT, sheet_name STRING",
    "card_cells": ("file_id BIGINT, sheet_no INT, row_no BIGINT, col_no INT, cell_ref STRING, "
                   "cell_text STRING, cell_num DOUBLE"),
    "promo_lines": ("file_id BIGINT, row_no BIGINT, promo_id STRING, sales_org STRING, category STRING, "
                    "customer STRING, brand STRING, product_group STRING, instore_start TIMESTAMP_NTZ, "
                    "instore_end TIMESTAMP_NTZ, description STRING, rsp_promo STRING, wprm STRING, "
                    "rsp_ccbt DOUBLE, gap DOUBLE, promo_mechanic STRING, investment DOUBLE, "
                    "planned_units DOUBLE, actual_units DOUBLE, funding_type STRING, promo_status STRING, "
                    "store_cluster STRING, loaded_at TIMESTAMP_NTZ"),
    "customer_groups": "customer STRING, rc_group STRING, since DATE",
    "published_verdicts": ("profile STRING, quarter STRING, run_date DATE, file_id BIGINT, row_no BIGINT, "
                           "final_rsp DOUBLE, rate_number STRING, justification STRING"),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table: ``<base>/<name>.parquet`` if present, else ``<base>/<name>``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if "://" in base_dir and not base_dir.startswith("file:"):
        return path
    return path if os.path.exists(path.replace("file:", "")) else f"{base_dir.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Tables:
    """The landed tables under one base path."""

    spark: SparkSession
    base_dir: str

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(table_path(self.base_dir, name))

    @property
    def workbook_files(self) -> DataFrame:
        return self.read("workbook_files")

    @property
    def card_sheets(self) -> DataFrame:
        return self.read("card_sheets")

    @property
    def card_cells(self) -> DataFrame:
        return self.read("card_cells")

    @property
    def promo_lines(self) -> DataFrame:
        return self.read("promo_lines")

    @property
    def customer_groups(self) -> DataFrame:
        return self.read("customer_groups")

    @property
    def published_verdicts(self) -> DataFrame:
        return self.read("published_verdicts")
