"""A small audit on which the four rule profiles disagree, worked out by
hand.  The card, export and lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pricewise.plans import audit as au
from pricewise.sources.tables import Tables

CARD_ID, EXPORT_ID = 1, 2
HEADER = ["Sales_Org", "CD_Category", "Customer", "Brand", "PromoGroupProductDesc", "Instore_Start",
          "Instore_End", "TPM_InvestmentDescription", "RSP Promo"]
CARD = {  # row: {column: text}; B is the key, K and L weekly rates
    8: {2: "Promo Group (PPG)", 11: "WK1", 12: "WK2"},
    9: {2: "P1", 11: "59", 12: "59/65"},
    10: {2: "P2", 11: "BOGO", 12: "BOGO"},
    11: {2: "P3", 11: "80", 12: "80"},
    12: {2: "P3", 11: "90", 12: "90"},
    13: {2: "P4"},
}
JULY, APRIL = (dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 8)), (dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 8))
LINES = [  # line, key, description, listed price, dates
    (1, "P1", "X_PO59", "59.5", JULY), (2, "P1", "X_PO70", "65", JULY), (3, "P1", "X_PO59", None, JULY),
    (4, "P1", "X_PO59", "0", JULY), (5, "P1", "X_BOGO", None, JULY), (6, "P2", "X_PO59", "59", JULY),
    (7, "P3", "X_PO80", "80", JULY), (8, "P4", "X_PO59", "59", JULY), (9, "P9", "X_PO59", "59", JULY),
    (10, "P1", "X_PO59", "59", APRIL),
]
C, N, R, M, Q = "Comply", "Not Comply", "NO rate card available", "Missing Final_Rsp", "⚠ Quarter mismatch"
EXPECTED = {
    "by_period": {1: C, 2: C, 3: M, 4: N, 5: M, 6: N, 7: C, 8: R, 9: R},
    "by_mechanic": {1: C, 2: N, 3: C, 4: C, 5: R, 6: R, 7: N, 8: R, 9: R},
    "manual": {1: N, 2: C, 3: C, 4: C, 5: M, 6: N, 7: C, 8: N, 9: R},
}
SINGLE = sorted([(1, C), (2, "NOT Comply"), (3, C), (4, C), (5, M), (6, R), (7, C), (7, "NOT Comply"),
                 (8, R), (9, R), (10, Q)])


@pytest.fixture(scope="module")
def tables(spark):
    base = tempfile.mkdtemp(prefix="golden-")
    spark.createDataFrame(
        [(EXPORT_ID, "/x/", "TPM_export.xlsx", dt.datetime(2026, 7, 9), 1, HEADER),
         (CARD_ID, "/x/", "FW rate card test.xlsx", dt.datetime(2026, 7, 1), 1, None)],
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, size_bytes bigint, "
        "header array<string>").write.parquet(f"{base}/workbook_files.parquet")
    spark.createDataFrame([(CARD_ID, 1, "Rate Card Q3, 2026"), (CARD_ID, 2, "Rate Card Q4, 2026")],
                          "file_id bigint, sheet_no int, sheet_name string") \
        .write.parquet(f"{base}/card_sheets.parquet")
    cells = [(CARD_ID, 1, r, c, f"{chr(64 + c)}{r}", t, None) for r, cols in CARD.items() for c, t in cols.items()]
    # a second sheet whose header sits on row 30, below the 29-row window
    cells += [(CARD_ID, 2, 30, 2, "B30", "Promo Group", None), (CARD_ID, 2, 30, 11, "K30", "WK1", None),
              (CARD_ID, 2, 31, 2, "B31", "P1", None), (CARD_ID, 2, 31, 11, "K31", "59", None)]
    spark.createDataFrame(cells, "file_id bigint, sheet_no int, row_no bigint, col_no int, cell_ref string, "
                                 "cell_text string, cell_num double").write.parquet(f"{base}/card_cells.parquet")
    lines = [(EXPORT_ID, n + 1, "4100", "CAT", "Shop", "Brand", k, s, e, d, p, None, dt.datetime(2026, 7, 9))
             for n, k, d, p, (s, e) in LINES]
    spark.createDataFrame(lines, "file_id bigint, row_no bigint, sales_org string, category string, customer string, "
                                 "brand string, product_group string, instore_start timestamp_ntz, "
                                 "instore_end timestamp_ntz, description string, rsp_promo string, wprm string, "
                                 "loaded_at timestamp_ntz").write.parquet(f"{base}/promo_lines.parquet")
    return Tables(spark, base)


def _verdicts(df):
    return {r.row_no - 1: r.justification for r in df.select("row_no", "justification").collect()}


def test_period_mechanic_and_manual_profiles(tables):
    card = au.choose_card_sheet(tables, CARD_ID, 1)
    assert card.quarter_loose == "Q3 2026"
    assert _verdicts(au.audit_by_period(tables, card, "CAT")) == EXPECTED["by_period"]
    assert _verdicts(au.audit_by_mechanic(tables, card, "CAT")) == EXPECTED["by_mechanic"]
    assert _verdicts(au.audit_manual(tables, card, "CAT")) == EXPECTED["manual"]


def test_single_rate_profile_multiplies_and_flags(tables):
    card = au.choose_card_sheet(tables, CARD_ID, 1)
    got = au.audit_single_rate(tables, card, "2026-07-01", "4100").select("row_no", "justification").collect()
    assert sorted((r.row_no - 1, r.justification) for r in got) == SINGLE


def test_profiles_disagree_where_expected(tables):
    card = au.choose_card_sheet(tables, CARD_ID, 1)
    rows = {r.row_no - 1 for r in au.profile_disagreement(tables, card, "CAT", "2026-07-01").collect()}
    assert rows == {1, 2, 3, 4, 5, 6, 7, 8, 10}


def test_header_below_the_window_serves_only_the_single_rate_rules(tables):
    card = au.choose_card_sheet(tables, CARD_ID, 2)
    assert not card.windowed_header and card.stated_quarter == "Q4_2026"
    with pytest.raises(ValueError, match="rows and columns 1-29"):
        au.audit_by_period(tables, card, "CAT")
    got = au.audit_single_rate(tables, card, "2026-07-01", "4100").filter("row_no = 2").first()
    assert (got.fw_rate_number, got.justification) == (59.0, Q)
