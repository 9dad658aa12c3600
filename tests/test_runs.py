"""Landing and publishing runs write whole, replaceable tables, and a run
over one export refuses an export that lacks required columns."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from pricewise import jobs
from pricewise.plans import audit as au
from pricewise.plans import reports as rp
from pricewise.plans import runs
from pricewise.sources.tables import Tables


def test_land_exports_twice_keeps_each_source_row_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="land-")
    runs.land_exports(t, out)
    runs.land_exports(t, out)
    landed = spark.read.parquet(f"{out}/promo_lines_clean")
    assert landed.count() == landed.select("file_id", "row_no").distinct().count()
    assert landed.count() == jobs.ingest_promo_exports(spark, base).count()


def test_land_rate_cards_keeps_only_usable_sheets(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="cards-")
    runs.land_rate_cards(t, out, "2026-07-01")
    cells = spark.read.parquet(f"{out}/card_cells_clean")
    assert cells.count() == jobs.ingest_rate_cards(spark, base).count()
    rejected = spark.read.parquet(f"{out}/rejected_card_sheets")
    assert rejected.filter(F.col("passed")).count() == 0


def test_rerun_on_the_same_day_replaces(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    root = tempfile.mkdtemp(prefix="reports-")
    for day in ("2026-07-01", "2026-07-01", "2026-07-02"):
        result = runs.run_audit(spark, t, "by_period", card, root, day, category=jobs.CATEGORY)
    counts = {(r.table_name, r.run_date.isoformat()): r.row_count
              for r in rp.partition_counts(spark, root).collect()}
    assert counts[("detail", "2026-07-01")] == counts[("detail", "2026-07-02")] == result.detail_rows > 0
    assert counts[("metadata", "2026-07-01")] == 1


def test_single_export_run_rejects_an_invalid_export(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    t = Tables(spark, base)
    bad = jobs.quarantined_exports(spark, base).first()
    if bad is None:
        pytest.skip("every export of this table set is valid")
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    try:
        runs.run_audit(spark, t, "by_period", card, tempfile.mkdtemp(), "2026-07-01",
                       category=jobs.CATEGORY, export_id=bad.file_id)
    except ValueError as e:
        assert all(name in str(e) for name in bad.missing)
    else:
        raise AssertionError("an export without Instore_End was audited")


@pytest.mark.parametrize("profile", runs.PROFILES)
def test_every_profile_publishes_and_an_empty_rerun_empties(spark, data_dir, profile):
    t = Tables(spark, f"{data_dir}/sf0.001")
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    root = tempfile.mkdtemp(prefix="reports-")

    def published(table):
        return spark.read.parquet(f"{root}/{table}")

    done = runs.run_audit(spark, t, profile, card, root, "2026-07-01", category=jobs.CATEGORY)
    assert published("detail").count() == done.detail_rows > 0
    lines = published("detail").select("file_id", "row_no").distinct().count()
    assert published("metadata").first().rows_out == lines
    empty = {"category": "no such category", "sales_org": "none"}
    assert runs.run_audit(spark, t, profile, card, root, "2026-07-01", **empty).detail_rows == 0
    assert published("detail").count() == 0 and published("metadata").first().rows_out == 0
