"""Workbook catalogue: which files in the shared folders are exports, which
are rate cards, which sheets they hold and which quarter each sheet names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.text import QUARTER_STRICT, quarter_from_name, strip

# File names of earlier audit outputs, which must never be read as inputs.
OUTPUT_PREFIXES = ("TPM_FW_Compliance_Output", "FW_Compliance_")

SPREADSHEET = r"(?i)\.(xlsx|xlsb|xls)$"
LOCK_PREFIX = "~$"
CARD_MARKER = "fw rate card"
EXPORT_MARKER = "tpm"

# Words that ask for the sheet of the latest quarter.
NEWEST_CHOICES = ("latest", "current", "default")


def is_spreadsheet(name: Column) -> Column:
    return name.rlike(SPREADSHEET)


def is_input_file(name: Column, output_prefixes=OUTPUT_PREFIXES) -> Column:
    """A spreadsheet that is neither a lock file nor an earlier audit output."""
    cond = is_spreadsheet(name) & ~name.startswith(LOCK_PREFIX)
    for p in output_prefixes:
        cond = cond & ~name.startswith(p)
    return cond


def is_card_workbook(name: Column) -> Column:
    return F.lower(name).contains(CARD_MARKER)


def file_role(name: Column, other=None) -> Column:
    low = F.lower(name)
    return (F.when(low.contains(EXPORT_MARKER), F.lit("export"))
            .when(low.contains(CARD_MARKER), F.lit("card")).otherwise(F.lit(other)))


def _recency(df: DataFrame) -> DataFrame:
    """Number files from the newest on: those of later hours, plus the place within the hour.

    Only the hours, one row each, are ranked in one task."""
    hour = F.date_trunc("hour", "modified_at")
    later = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (df.groupBy(hour.alias("at")).agg(F.count(F.lit(1)).alias("files"))
             .select("at", F.coalesce(F.sum("files").over(later), F.lit(0)).alias("newer")))
    within = Window.partitionBy("hour").orderBy(F.desc("modified_at"), F.asc("file_id"))
    return (df.withColumn("hour", hour).withColumn("place", F.row_number().over(within))
            .join(hours, F.col("hour").eqNullSafe(F.col("at")))
            .select(*df.columns, (F.col("newer") + F.col("place")).cast("bigint").alias("recency")))


def workbook_discovery(workbook_files: DataFrame, folder: str,
                       output_prefixes=OUTPUT_PREFIXES) -> DataFrame:
    """Spreadsheets of one folder, without lock files and earlier outputs,
    tagged export or card, newest first."""
    name = F.col("file_name")
    files = workbook_files.filter((F.col("folder") == folder) & is_input_file(name, output_prefixes))
    return _recency(files.select("file_id", "file_name", file_role(name).alias("role"),
                                 "modified_at"))


def catalog_workbooks(workbook_files: DataFrame, card_sheets: DataFrame,
                      output_prefixes=OUTPUT_PREFIXES) -> DataFrame:
    """Every sheet of every usable workbook with its file role and quarters."""
    name = F.col("file_name")
    files = _recency(workbook_files.filter(is_input_file(name, output_prefixes))
                     .select("file_id", "file_name", file_role(name, "other").alias("role"),
                             "modified_at"))
    sheets = card_sheets.dropDuplicates(["file_id", "sheet_no"])
    return (files.join(sheets, "file_id")
            .select("file_id", "file_name", "role", "modified_at", "recency", "sheet_no",
                    "sheet_name",
                    quarter_from_name(F.col("sheet_name")).alias("quarter_loose"),
                    quarter_from_name(F.col("sheet_name"), strict=True).alias("quarter_strict")))


def sheet_catalog(card_sheets: DataFrame) -> DataFrame:
    """Sheets in workbook order with the strict quarter their names carry."""
    return (card_sheets.dropDuplicates(["file_id", "sheet_no"])
            .select("file_id", "sheet_no", "sheet_name",
                    quarter_from_name(F.col("sheet_name"), strict=True).alias("quarter")))


def quarter_from_names(card_sheets: DataFrame) -> DataFrame:
    """Each distinct sheet name with its loose and strict quarter."""
    return (card_sheets.select("sheet_name").distinct()
            .select("sheet_name", quarter_from_name(F.col("sheet_name")).alias("loose"),
                    quarter_from_name(F.col("sheet_name"), strict=True).alias("strict")))


def latest_card(workbook_files: DataFrame, card_sheets: DataFrame) -> DataFrame:
    """In every rate-card workbook, the sheet naming the latest quarter
    (strict reading); ties go to the lowest sheet number."""
    cards = workbook_files.filter(is_card_workbook(F.col("file_name"))).select("file_id")
    sheets = (sheet_catalog(card_sheets).join(cards, "file_id")
              .filter(F.col("quarter").isNotNull())
              .withColumn("_y", F.regexp_extract("sheet_name", QUARTER_STRICT, 2).cast("int"))
              .withColumn("_q", F.regexp_extract("sheet_name", QUARTER_STRICT, 1).cast("int")))
    w = Window.partitionBy("file_id").orderBy(F.desc("_y"), F.desc("_q"), F.asc("sheet_no"))
    return (sheets.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
            .select("file_id", "sheet_no", "sheet_name", "quarter"))


def choose_sheets(workbook_files: DataFrame, card_sheets: DataFrame, choices: Sequence[str]) -> DataFrame:
    """Which sheet of every rate-card workbook each choice of a user means.

    A choice is ``latest`` (also ``current`` or ``default``), a sheet number, a
    whole sheet name or, where no name equals it, a part of one.  Case and outer
    white space do not matter.  The sheet is given only where ``matches`` is 1,
    so that an unclear choice is asked again instead of guessed."""
    cards = workbook_files.filter(is_card_workbook(F.col("file_name"))).select("file_id").distinct()
    newest = latest_card(workbook_files, card_sheets).select("file_id", F.col("sheet_no").alias("_newest"))
    sheets = (card_sheets.dropDuplicates(["file_id", "sheet_no"]).join(cards, "file_id")
              .join(newest, "file_id", "left"))
    name = F.lower(strip(F.col("sheet_name")))

    def reading(choice: str) -> Column:
        wanted, part = choice.strip(), F.lit(False)
        if wanted.lower() in NEWEST_CHOICES:
            whole = F.col("sheet_no") == F.col("_newest")
        elif re.fullmatch("[0-9]+", wanted):
            whole = F.col("sheet_no") == F.lit(wanted).try_cast("int")
        else:
            whole, part = name == F.lower(F.lit(wanted)), name.contains(F.lower(F.lit(wanted)))
        return F.struct(F.lit(choice).alias("choice"), whole.alias("whole"), part.alias("part"))

    read = sheets.select("file_id", F.struct("sheet_no", "sheet_name").alias("sheet"),
                         F.explode(F.array(*map(reading, choices))).alias("r")).select("file_id", "sheet", "r.*")
    found = read.groupBy("file_id", "choice").agg(
        F.count_if("whole").alias("wholes"), F.count_if("part").alias("parts"),
        F.min(F.when(F.col("whole"), F.col("sheet"))).alias("by_whole"),
        F.min(F.when(F.col("part"), F.col("sheet"))).alias("by_part"))
    matches = F.when(F.col("wholes") > 0, F.col("wholes")).otherwise(F.col("parts"))
    sheet = F.when(matches == 1, F.coalesce("by_whole", "by_part"))
    return found.select("file_id", "choice", matches.alias("matches"), sheet["sheet_no"].alias("sheet_no"),
                        sheet["sheet_name"].alias("sheet_name"))
