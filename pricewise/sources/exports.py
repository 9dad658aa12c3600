"""Promotion exports: header checks, price alias, and clean landed lines.

An export's header decides whether its rows can be audited at all.  The
price column may be named ``RSP Promo`` or its alias ``WPRM``; the alias is
used only when ``RSP Promo`` itself is absent.  Rows are landed per source
row ``(file_id, row_no)`` and a source row may land more than once, so every
consumer works on distinct source rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.text import WHITE_SPACE, strip
from pricewise.session import broadcast_if_small
from pricewise.sources import xlsx

PRICE_COLUMN = "RSP Promo"
PRICE_ALIAS = "WPRM"

# Header names every export needs, in the order they are reported missing.
REQUIRED_COLUMNS = ["PromoGroupProductDesc", "Instore_Start", "Instore_End",
                    "TPM_InvestmentDescription", PRICE_COLUMN]
CATEGORY_COLUMN = "CD_Category"

# Header names an audit output leaves out (compared stripped and lower-cased),
# besides any name starting 'unnamed' or, as written, '__UNNAMED__'.
NOISE_COLUMNS = ["rsp ccbt", "gap", "promo mechanic"]

# Columns of a clean landed line.
LINE_COLUMNS = ["file_id", "row_no", "promo_id", "sales_org", "category", "customer", "brand",
                "product_group", "instore_start", "instore_end", "description",
                "listed_price", "loaded_at"]
CLEAN_LINES = ("file_id bigint, row_no bigint, promo_id string, sales_org string, category string, customer string, "
               "brand string, product_group string, instore_start timestamp_ntz, instore_end timestamp_ntz, "
               "description string, listed_price string, loaded_at timestamp_ntz")


def aliased_header(header: Column) -> Column:
    """Header with 'WPRM' renamed to 'RSP Promo' unless 'RSP Promo' is present."""
    return F.when(F.array_contains(header, PRICE_COLUMN), header).otherwise(
        F.transform(header, lambda h: F.when(h == PRICE_ALIAS, F.lit(PRICE_COLUMN)).otherwise(h)))


def missing_columns(header: Column, required: list[str]) -> Column:
    """Required names absent from ``header``, in the order given (case-sensitive)."""
    return F.filter(F.array(*[F.lit(r) for r in required]),
                    lambda r: ~F.array_contains(header, r))


def is_noise(name: Column) -> Column:
    """True for a header name an audit output leaves out."""
    low = F.lower(strip(name))
    return low.isin(*NOISE_COLUMNS) | low.startswith("unnamed") | name.startswith("__UNNAMED__")


def export_headers(workbook_files: DataFrame) -> DataFrame:
    """Per export with a header: aliased columns, missing names and validity.

    ``listed_from_rsp`` says where the listed price comes from: the
    ``RSP Promo`` column when the original header has it, else ``WPRM``."""
    h = F.col("header")
    cols = aliased_header(h)
    return (workbook_files.filter(h.isNotNull())
            .select("file_id", "file_name", h.alias("header"), cols.alias("columns"))
            .withColumn("renamed", ~F.array_contains(h, PRICE_COLUMN) & F.array_contains(h, PRICE_ALIAS))
            .withColumn("missing", missing_columns(F.col("columns"), REQUIRED_COLUMNS))
            .withColumn("missing_with_category",
                        missing_columns(F.col("columns"), REQUIRED_COLUMNS + [CATEGORY_COLUMN]))
            .withColumn("valid", F.size("missing") == 0)
            .withColumn("listed_from_rsp", F.array_contains(h, PRICE_COLUMN)))


def alias_columns(workbook_files: DataFrame) -> DataFrame:
    """Per export: the header after resolving the price alias."""
    return export_headers(workbook_files).select("file_id", "columns", "renamed")


def require_columns(workbook_files: DataFrame) -> DataFrame:
    """Per export: required names missing after aliasing, with and without category."""
    return export_headers(workbook_files).select(
        "file_id", "missing", "missing_with_category", "valid")


def drop_noise_columns(workbook_files: DataFrame) -> DataFrame:
    """Per export: header names an audit output drops, and those it keeps."""
    h = F.col("header")
    return (workbook_files.filter(h.isNotNull())
            .select("file_id", F.filter(h, is_noise).alias("dropped"),
                    F.filter(h, lambda n: ~is_noise(n)).alias("kept")))


def valid_exports(workbook_files: DataFrame) -> DataFrame:
    """Exports whose header passes the required-column check."""
    return export_headers(workbook_files).filter("valid").select("file_id", "listed_from_rsp")


def quarantined_exports(workbook_files: DataFrame, promo_lines: DataFrame) -> DataFrame:
    """Exports that fail the header check, with the missing names and the
    number of landed rows held back."""
    bad = export_headers(workbook_files).filter(~F.col("valid")).select(
        "file_id", "file_name", "missing")
    held = promo_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_held"))
    return broadcast_if_small(bad).join(held, "file_id", "left").fillna(0, ["rows_held"])


def clean_lines(promo_lines: DataFrame, workbook_files: DataFrame,
                columns: list[str] | None = None, where: Column | None = None,
                earliest_landing: bool = False, dedupe: bool = True) -> DataFrame:
    """Distinct source rows of valid exports, with ``listed_price`` resolved.

    ``where`` is applied to the landed rows before de-duplication; since the
    copies of a source row are identical, filtering first is equivalent and
    keeps the de-duplication shuffle small, and a filter on a raw column
    reaches the Parquet scan.  ``columns`` prunes what is shuffled.  With
    ``earliest_landing`` the kept copy is the first one landed; with
    ``dedupe=False`` the caller removes the copies itself, after projecting."""
    lines = promo_lines if where is None else promo_lines.filter(where)
    lines = lines.join(broadcast_if_small(valid_exports(workbook_files)), "file_id")
    lines = lines.withColumn(
        "listed_price", F.when(F.col("listed_from_rsp"), F.col("rsp_promo")).otherwise(F.col("wprm")))
    wanted = list(dict.fromkeys(["file_id", "row_no"] + (columns or LINE_COLUMNS)))
    if earliest_landing:
        rest = [c for c in wanted if c not in ("file_id", "row_no", "loaded_at")]
        first = F.min_by(F.struct(*rest), F.col("loaded_at"))
        return (lines.groupBy("file_id", "row_no")
                .agg(F.min("loaded_at").alias("loaded_at"), first.alias("_r"))
                .select(*[F.col(c) if c in ("file_id", "row_no", "loaded_at") else F.col(f"_r.{c}").alias(c)
                          for c in wanted]))
    if not dedupe:
        return lines.select(*wanted)
    # Copies of a source row are identical, so a distinct over the pruned
    # columns keeps one row per source row with a hash aggregate (partial on
    # the map side) instead of a sort-based first-value aggregate.
    return lines.select(*wanted).distinct()


def ingest_promo_exports(promo_lines: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Clean typed table of export rows: valid exports only, one row per
    source row (the first landing), price alias resolved, no business filter."""
    return clean_lines(promo_lines, workbook_files, LINE_COLUMNS, earliest_landing=True)


def write_clean_exports(clean: DataFrame, path: str) -> None:
    """Write clean lines partitioned by export.  Only the exports present in
    ``clean`` are replaced, so a rerun after a stop rewrites whole exports
    and never duplicates rows."""
    (clean.hint("rebalance", "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(path))


def read_clean_exports(spark: SparkSession, path: str) -> DataFrame:
    """The clean lines that ``write_clean_exports`` left at `path`."""
    return spark.read.schema(CLEAN_LINES).parquet(path).select(*LINE_COLUMNS)


def land_export_rows(files: DataFrame, sheet_name: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Land export workbooks with every column they have, also those no schema names.

    `files` is a ``binaryFile`` frame.  Writes the rows of the named sheet under
    `path`, without noise columns and columns with a blank name, and returns them as
    (path, row_no, fields), with the workbooks that gave none and why (path, error)."""
    def kept(name: str) -> bool:  # as is_noise, but once per header instead of once per cell
        low = name.strip(WHITE_SPACE).lower()
        return low not in ("", *NOISE_COLUMNS) and not low.startswith("unnamed") and not name.startswith("__UNNAMED__")

    xlsx.export_rows(files, sheet_name, kept).write.parquet(path)
    rows = files.sparkSession.read.parquet(path)
    return (rows.filter(F.col("error").isNull()).select("path", "row_no", "fields"),
            rows.filter(F.col("error").isNotNull()).select("path", "error"))
