"""Deliveries are landed and judged once, and runs become readable as a whole.
The landed tables are small and made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricewise.plans import audit as au
from pricewise.plans import checked, refresh
from pricewise.plans.manifest import Manifest
from pricewise.sources.tables import SCHEMAS

HEADER = ["PromoGroupProductDesc", "Instore_Start", "Instore_End", "TPM_InvestmentDescription", "RSP Promo", "CD_Category"]
CARD = au.CardSheet(9, 1, "FW Rate Card.xlsx", "Q3 2026", "Q3 2026", "Q3_2026", 10, 100, "Q3_2026")


@pytest.fixture(scope="module")
def tables(spark):
    """Two valid exports and one without 'Instore_End', and a card that allows 59 for SOAP."""
    day = dt.datetime(2026, 7, 3)
    files = [(i, "in", f"TPM {i}.xlsx", day, 1, HEADER if i < 3 else HEADER[:2]) for i in (1, 2, 3)]
    cells = [(9, 1, 4, 2, "B4", "Promo Group", None), (9, 1, 5, 2, "B5", "SOAP", None), (9, 1, 5, 12, "L5", "59", 59.0)]

    def line(file_id, row_no, group="SOAP", price="59", category="HOME CARE", days=0, start=day):
        row = dict(file_id=file_id, row_no=row_no, category=category, customer=f"C{row_no % 2}", brand="B", product_group=group,
                   instore_start=start, instore_end=start and start + dt.timedelta(days=6), description="X_PO59", rsp_promo=price,
                   loaded_at=day + dt.timedelta(days=days))
        return tuple(row.get(c.split()[0]) for c in SCHEMAS["promo_lines"].split(", "))

    first = [line(1, 2), line(1, 2, days=1), line(1, 3, price="80"), line(3, 2), line(1, 4, category="FOOD")]
    second = [line(1, 2, days=40), line(2, 2, "OTHER"), line(2, 3, price="n/a"), line(2, 4, start=None), line(3, 2), line(3, 3)]
    frames = {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in {
        "workbook_files": files, "card_cells": cells, "card_sheets": [(9, 1, "Q3 2026")], "promo_lines": first + second}.items()}
    return SimpleNamespace(**frames, deliveries=[spark.createDataFrame(d, SCHEMAS["promo_lines"]) for d in (first, second)])


def test_results_equal_one_audit_of_all(spark, tables):
    root = tempfile.mkdtemp(prefix="refresh-")
    for n in (0, 1, 0, 1):  # landing a delivery again changes nothing
        refresh.land_delivery(spark, root, f"d{n}", tables.deliveries[n], tables, CARD, "HOME CARE")
    assert [tuple(r) for r in refresh.delivery_report(spark, root).orderBy("name").collect()] == [
        ("d0", 5, 3, 0, 1, 3, 1, 1, 0, 0), ("d1", 6, 3, 1, 2, 6, 1, 1, 2, 1)]
    whole = au.audit_by_period(tables, CARD, "HOME CARE", quarter_filter=False)
    want = {(r.file_id, r.row_no, r.justification) for r in whole.collect()}
    assert {(r.file_id, r.row_no, r.justification) for r in refresh.audit_results(spark, root).collect()} == want
    assert refresh.audit_results(spark, root).count() == len(want) == 5


def test_a_stopped_delivery_is_landed_again_without_repeats(spark, tables, monkeypatch):
    root = tempfile.mkdtemp(prefix="refresh-")
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt
        m.setattr(Manifest, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.land_delivery(spark, root, "d0", tables.deliveries[0], tables, CARD, "HOME CARE")
    assert refresh.audit_results(spark, root).count() == 0
    refresh.land_delivery(spark, root, "d0", tables.deliveries[0], tables, CARD, "HOME CARE")
    assert refresh.audit_results(spark, root).count() == 2


def test_only_whole_and_checked_runs_are_readable(spark, tables):
    root = tempfile.mkdtemp(prefix="checked-")

    def stage(day, **changes):
        given = SimpleNamespace(**{**vars(tables), **changes})
        return checked.stage_run(spark, root, given, CARD, "Q3 2026", day, "HOME CARE")

    first = stage("2026-07-01")
    assert checked.published(spark, root, "Q3 2026", "HOME CARE") == (None, 0)  # its detail is written, but not readable
    assert checked.read_published(spark, root, "detail", "Q3 2026", "HOME CARE") is None
    checked.publish(spark, root, tables, first)
    held = stage("2026-07-02", card_cells=tables.card_cells.filter("col_no = 2"))
    assert held.failed == "coverage"
    with pytest.raises(ValueError, match="coverage"):
        checked.publish(spark, root, tables, held)
    assert stage("2026-07-03", promo_lines=tables.promo_lines.limit(0)).failed == "rows"
    assert checked.stage_run(spark, root, tables, None, "Q3 2026", "2026-07-04", "HOME CARE").failed == "card"
    assert checked.published(spark, root, "Q3 2026", "HOME CARE") == ("2026-07-01", 4)
    read = {n: checked.read_published(spark, root, n, "Q3 2026", "HOME CARE") for n in ("detail", "summary", "metadata")}
    assert read["summary"].agg(F.sum("total")).first()[0] == read["detail"].count() == read["metadata"].first().rows_out == 4
    checked.publish(spark, root, tables, stage("2026-07-05"))
    assert checked.published(spark, root, "Q3 2026", "HOME CARE")[0] == "2026-07-05"
