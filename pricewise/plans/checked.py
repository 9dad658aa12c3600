"""Audit runs that are published as a whole, and only if their checks pass.

A run is staged first: its detail is written where nobody reads and then checked.
Publishing adds summary and metadata and makes the three readable together. Until
then, and for good if a check fails or the run breaks off, readers find the run
that was published before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import checks as ck
from pricewise.operators import summary as sm
from pricewise.plans import audit as au
from pricewise.plans import reports as rp
from pricewise.plans.manifest import Manifest
from pricewise.sources import exports as ex
from pricewise.sources.tables import Tables

DETAIL = ["file_id", "row_no", "customer", "brand", "promo_type", "final_rsp", "duration_days", "period",
          "quarter_year", "rate_number", "justification"]


@dataclass(frozen=True)
class StagedRun:
    """A run whose detail is written and checked, but not readable yet.

    `failed` names the first check that failed: ``card`` (no header with a key
    column), ``rows`` (no lines in scope) or ``coverage`` (95% of the lines or more
    have no rate card). The checks after it were not made."""

    quarter: str
    run_date: str
    category: str
    card: au.CardSheet | None
    folder: str
    lines: int = 0
    failed: str | None = None


def run_key(quarter: str, category: str) -> str:
    return f"by_period/{category}/{quarter}"


def stage_run(spark: SparkSession, root: str, tables: Tables, card: au.CardSheet | None, quarter: str,
              run_date: str, category: str, tolerance: float = au.TOLERANCE) -> StagedRun:
    """Write and check the period audit of a quarter against `card`, its sheet."""
    run = StagedRun(quarter, run_date, category, card, Manifest(spark, root).new_folder())
    if card is None or not card.windowed_header:  # the header is known by the name of the key column
        return StagedRun(**{**vars(run), "failed": "card"})
    au.audit_by_period(tables, card, category, tolerance).select(*DETAIL).write.parquet(f"{run.folder}/detail")
    detail = spark.read.parquet(f"{run.folder}/detail")
    lines = detail.count()
    failed = "rows" if not lines else None if ck.check_card_coverage(detail).first().passed else "coverage"
    return StagedRun(**{**vars(run), "lines": lines, "failed": failed})


def publish(spark: SparkSession, root: str, tables: Tables, run: StagedRun, tolerance: float = au.TOLERANCE) -> None:
    """Add summary and metadata to a staged run and make all three readable at once."""
    if run.failed:
        raise ValueError(f"the run of {run.run_date} for {run.quarter} is held: check {run.failed!r} failed")
    detail = spark.read.parquet(f"{run.folder}/detail")
    sm.compliance_summary(detail).write.parquet(f"{run.folder}/summary")
    lines = ex.clean_lines(tables.promo_lines, tables.workbook_files, ["category", "instore_start"])
    rp.run_metadata(lines, au.all_of(au.category_scope(run.category), au.quarter_scope(run.quarter)), profile="by_period",
                    generated_at=f"{run.run_date} 00:00:00", category_filter=run.category, quarter_filter=run.quarter,
                    export_source="", card_source=f"{run.card.file_name} / {run.card.sheet_name}",
                    tolerance=tolerance).write.parquet(f"{run.folder}/metadata")
    Manifest(spark, root).publish(run_key(run.quarter, run.category), run.run_date, run.folder, {"detail": run.lines})


def published(spark: SparkSession, root: str, quarter: str, category: str) -> tuple[str | None, int]:
    """Date and number of lines of the run that readers find for a quarter; (None, 0) if there is none."""
    run = Manifest(spark, root).run(run_key(quarter, category))
    return (None, 0) if run is None else (run.version, run.counts["detail"])


def read_published(spark: SparkSession, root: str, table: str, quarter: str, category: str) -> DataFrame | None:
    """``detail``, ``summary`` or ``metadata`` of the readable run of a quarter."""
    run = Manifest(spark, root).run(run_key(quarter, category))
    return None if run is None else spark.read.parquet(f"{run.folder}/{table}")
