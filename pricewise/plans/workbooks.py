"""The period audit straight from a folder of workbooks.

The folder is listed without reading contents; lock files and earlier audit
outputs are skipped by name; exports and rate cards are told apart by name
and decoded on the executors; export headers are validated as for landed
tables.  From there the same lazy audit plan runs as on Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.plans import audit as au
from pricewise.sources import catalog as cat
from pricewise.session import broadcast_if_small, work_dir
from pricewise.sources import xlsx

# Export header names and the landed column each one fills.
EXPORT_COLUMNS = {
    "Sales_Org": "sales_org", "CD_Category": "category", "Customer": "customer", "Brand": "brand",
    "PromoGroupProductDesc": "product_group", "Instore_Start": "instore_start",
    "Instore_End": "instore_end", "TPM_InvestmentDescription": "description",
    "RSP Promo": "rsp_promo", "WPRM": "wprm", "Promo_ID": "promo_id",
}
_TIMESTAMPS = ("instore_start", "instore_end")


@dataclass(frozen=True)
class FolderTables:
    """Landed-table view of a folder of workbooks, as lazy DataFrames."""

    workbook_files: DataFrame
    promo_lines: DataFrame
    card_sheets: DataFrame
    card_cells: DataFrame
    unreadable: DataFrame  # path and error of every workbook that gave no cells


def land_folder(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> FolderTables:
    """Decode a folder's exports and rate cards into landed-table frames.

    ``file_ids`` maps ``file_name`` to ``file_id``; without it a file's id is
    the 64-bit hash of its path.  The decoded rows and cells are written once under
    the session's work folder (``spark.checkpoint.dir``)."""
    listing = (spark.read.format("binaryFile").load(folder).select("path", "modificationTime", "length")
               .withColumn("file_name", F.element_at(F.split("path", "/"), -1))
               .filter(cat.is_input_file(F.col("file_name"))))
    if file_ids is not None:
        listing = listing.join(broadcast_if_small(file_ids.select("file_name", "file_id")), "file_name")
    else:
        listing = listing.withColumn("file_id", F.xxhash64("path"))
    # Decode every workbook once and land what it holds as Parquet: exports as
    # rows, rate cards as cells.  Every later step reads those tables instead of
    # decoding the files again, and the lineage back to the files is cut.
    def landed(role: str, decode) -> DataFrame:
        path = f"{staged}/{role}"
        files = xlsx.workbook_files(spark, folder, lambda n: cat.is_input_file(n) & (cat.file_role(n, "other") == role))
        decode(files).write.parquet(path)
        return spark.read.parquet(path)

    staged = work_dir(spark, "workbook-cells")
    named = listing.select("path", "file_id", "modificationTime")
    rows = landed("export", lambda files: xlsx.sheet_records(files, list(EXPORT_COLUMNS)))
    header = rows.filter(F.col("header").isNotNull()).select("path", "header")
    files = listing.join(header, "path", "left").select(
        "file_id", F.lit(folder).alias("folder"), "file_name",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"), "header")
    lines = rows.filter(F.col("header").isNull() & F.col("error").isNull()).join(named, "path").select(
        "file_id", "row_no",
        *[(F.col(h).try_cast("timestamp_ntz") if c in _TIMESTAMPS else F.col(h)).alias(c)
          for h, c in EXPORT_COLUMNS.items()],
        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"))

    cells = landed("card", xlsx.workbook_cells)
    others = landed("other", xlsx.workbook_cells)
    cards = cells.filter(F.col("error").isNull()).join(named, "path")
    sheets = cards.select("file_id", "sheet_no", "sheet_name").distinct()
    card_cells = cards.select("file_id", "sheet_no", "row_no", "col_no", "cell_ref", "cell_text", "cell_num")
    unreadable = reduce(DataFrame.union, [t.filter(F.col("error").isNotNull()).select("path", "error")
                                          for t in (rows, cells, others)]).join(named, "path", "left_semi")
    return FolderTables(files, lines, sheets, card_cells, unreadable)


def audit_folder(spark: SparkSession, folder: str, card_file: str, sheet_name: str, category: str,
                 file_ids: DataFrame | None = None, tolerance: float = au.TOLERANCE) -> DataFrame:
    """Period audit of every export in a folder against one named card sheet."""
    t = land_folder(spark, folder, file_ids)
    row = (t.workbook_files.filter(F.col("file_name") == card_file).select("file_id")
           .join(t.card_sheets.filter(F.col("sheet_name") == sheet_name), "file_id")
           .orderBy("sheet_no").first())
    if row is None:
        raise ValueError(f"no sheet {sheet_name!r} in {card_file!r}")
    card = au.choose_card_sheet(t, row.file_id, row.sheet_no)
    return au.audit_by_period(t, card, category, tolerance)
