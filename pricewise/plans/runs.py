"""End-to-end runs that land tables and publish an audit.

``land_exports`` and ``land_rate_cards`` write the clean inputs once, so later
audits start from Parquet; ``run_audit`` builds a profile's detail, summary
and metadata, publishes them partitioned by profile, quarter and run date,
and checks that the detail reads back whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.text import quarter_from_name
from pricewise.operators import checks as ck
from pricewise.operators import ratecard as rc
from pricewise.operators import summary as sm
from pricewise.plans import audit as au
from pricewise.plans import reports as rp
from pricewise.sources import catalog as cat
from pricewise.sources import exports as ex
from pricewise.sources.tables import Tables

CARD_CELLS = ("sheet_name string, quarter string, row_no bigint, col_no int, cell_text string, cell_num double, "
              "file_id bigint, sheet_no int")
PROFILES = ("by_period", "by_mechanic", "single_rate", "manual")


def land_exports(tables: Tables, out_dir: str) -> None:
    """Write the clean export lines partitioned by export (a rerun replaces
    whole exports, never duplicating rows) and the quarantined exports."""
    clean = ex.ingest_promo_exports(tables.promo_lines, tables.workbook_files)
    ex.write_clean_exports(clean, f"{out_dir}/promo_lines_clean")
    (ex.quarantined_exports(tables.workbook_files, tables.promo_lines)
     .write.mode("overwrite").parquet(f"{out_dir}/quarantined_exports"))


def land_rate_cards(tables: Tables, out_dir: str, as_of: str) -> None:
    """Write the cells of every usable rate-card sheet partitioned by card,
    and the unusable sheets with the reason."""
    name = F.col("file_name")
    files = tables.workbook_files.filter(cat.is_card_workbook(name) & cat.is_spreadsheet(name)
                                         & ~name.startswith(cat.LOCK_PREFIX)).select("file_id")
    sheets = tables.card_sheets.dropDuplicates(rc.SHEET).join(files, "file_id")
    usable = rc.header_rows(tables.card_cells).filter(F.col("windowed").isNotNull()).select(*rc.SHEET)
    good = sheets.join(usable, rc.SHEET).withColumn("quarter", quarter_from_name(F.col("sheet_name")))
    (tables.card_cells.join(good, rc.SHEET)
     .select(*rc.SHEET, "sheet_name", "quarter", "row_no", "col_no", "cell_text", "cell_num")
     .hint("rebalance", *rc.SHEET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id", "sheet_no").parquet(f"{out_dir}/card_cells_clean"))
    checks = rc.card_usability(tables.card_cells, tables.card_sheets, as_of)
    (sheets.join(checks, rc.SHEET).filter(~F.col("passed"))
     .write.mode("overwrite").parquet(f"{out_dir}/rejected_card_sheets"))


@dataclass(frozen=True)
class RunResult:
    root: str
    profile: str
    quarter: str
    run_date: str
    detail_rows: int
    export: str = rp.ALL_EXPORTS

    def path(self, table: str) -> str:
        """Where the run's partition of a report table lies."""
        return (f"{self.root}/{table}/profile={self.profile}/quarter={self.quarter}/run_date={self.run_date}"
                f"/export={self.export}")


def audit_detail(tables: Tables, profile: str, card: au.CardSheet, *, category: str,
                 sales_org: str, as_of: str, tolerance: float) -> DataFrame:
    """A profile's detail, without the noise columns an output leaves out."""
    if profile == "by_period":
        d = au.audit_by_period(tables, card, category, tolerance)
    elif profile == "by_mechanic":
        d = au.audit_by_mechanic(tables, card, category, tolerance)
    elif profile == "single_rate":
        d = au.audit_single_rate(tables, card, as_of, sales_org, tolerance)
    elif profile == "manual":
        d = au.audit_manual(tables, card, category)
    else:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    noise = [c for c in d.columns if c.startswith("_") or c in ("rates", "rates_by_period", "pg_key")]
    return d.drop(*noise)


def run_audit(spark: SparkSession, tables: Tables, profile: str, card: au.CardSheet, root: str,
              run_date: str, *, category: str, sales_org: str = au.DEFAULT_SALES_ORG,
              as_of: str | None = None, tolerance: float = au.TOLERANCE,
              export_id: int | None = None) -> RunResult:
    """Validate, audit, publish detail, summary and metadata, read back.

    With ``export_id`` the run audits that one export and fails, listing the
    missing names, when its header lacks a required column."""
    as_of = as_of or f"{run_date} 00:00:00"
    if export_id is not None:
        head = (ex.require_columns(tables.workbook_files)
                .filter(F.col("file_id") == export_id).first())
        if head is None or not head.valid:
            missing = [] if head is None else list(head.missing)
            raise ValueError(f"export {export_id} lacks required columns: {missing or 'no header'}")
    detail = audit_detail(tables, profile, card, category=category, sales_org=sales_org,
                          as_of=as_of[:10], tolerance=tolerance)
    if export_id is not None:
        detail = detail.filter(F.col("file_id") == export_id)
    export = rp.ALL_EXPORTS if export_id is None else str(export_id)
    written = Observation("detail")
    rp.publish_run({"detail": detail.observe(written, F.count(F.lit(1)).alias("rows"))}, root, profile,
                   card.quarter_loose, run_date, export)
    run = RunResult(root, profile, card.quarter_loose or rp.NO_QUARTER, run_date, written.get["rows"], export)
    check = ck.check_readback(spark, run.path("detail"), run.detail_rows,
                              [c for c in detail.columns if c not in rp.PARTITIONS]).first()
    if not check.passed and run.detail_rows > 0:
        raise RuntimeError(f"detail at {run.path('detail')} did not read back whole")
    back = spark.read.parquet(run.path("detail"))
    summary = sm.compliance_percent_summary(back) if profile == "single_rate" else sm.compliance_summary(back)
    lines = ex.clean_lines(tables.promo_lines, tables.workbook_files, ["category", "sales_org", "instore_start"],
                           None if export_id is None else F.col("file_id") == export_id)
    if profile == "single_rate":  # keeps all categories, and flags other quarters instead of dropping them
        scope, category, quarter = au.sales_org_scope(sales_org), "", ""
    else:
        quarter = card.quarter_loose or ""
        scope = au.all_of(au.category_scope(category), au.quarter_scope(card.quarter_loose))
    meta = rp.run_metadata(lines, scope, profile=profile, generated_at=as_of,
                           category_filter=category, quarter_filter=quarter,
                           export_source="" if export_id is None else str(export_id),
                           card_source=f"{card.file_name} / {card.sheet_name}", tolerance=tolerance)
    rp.publish_run({"summary": summary, "metadata": meta}, root, profile, card.quarter_loose, run_date, export)
    return run


def write_by(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write ``df`` to a new folder, partitioned by `keys`, and return what reads back.

    Rows are first brought together by key, so a partition gets few files; adaptive
    execution still splits a very large one."""
    df.hint("rebalance", *keys).write.partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_whole(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return what reads back, after checking
    that no row and no column was lost."""
    written = Observation("written")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    back = df.sparkSession.read.parquet(path)
    if back.columns != df.columns or back.count() != written.get["rows"]:
        raise RuntimeError(f"the table at {path} did not read back whole")
    return back


def publish_single_rate(spark: SparkSession, tables: Tables, card: au.CardSheet, root: str, run_date: str, *,
                        category: str, sales_org: str = au.DEFAULT_SALES_ORG) -> DataFrame:
    """Publish the single-rate audit of all exports, its percent summary and its
    self-checks, and report what became of every export's rows."""
    run = run_audit(spark, tables, "single_rate", card, root, run_date, category=category, sales_org=sales_org)
    detail = spark.read.parquet(run.path("detail"))
    checks = [ck.check_card_coverage(detail), ck.check_bogo_unpriced(detail), ck.check_extraction_rate(detail),
              ck.check_scope(detail, sales_org)]
    rp.publish_run({"checks": reduce(DataFrame.unionByName, checks)}, root, "single_rate", run.quarter, run_date)
    kept = F.count_if(F.coalesce(au.sales_org_scope(sales_org), F.lit(False)))
    rows = (ex.clean_lines(tables.promo_lines, tables.workbook_files, ["sales_org"]).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("rows_in"), kept.alias("rows_kept")))
    verdicts = detail.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_out"),
        *[F.count_if(F.col("justification") == label).alias(name) for name, label in sm.FIVE_WAY_COUNTS])
    names = [name for name, _ in sm.FIVE_WAY_COUNTS]
    return (rows.join(verdicts, "file_id", "left").fillna(0, ["rows_out", *names])
            .select("file_id", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"),
                    "rows_out", F.lit(card.sheet_name).alias("sheet_used"),
                    F.lit(au.card_quarter_of(card, run_date)).alias("quarter_used"), *names))
