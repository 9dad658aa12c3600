"""Small reports against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pricewise.operators.suggestions import suggest_keys
from pricewise.operators.summary import investment_by_verdict, verdict_changes
from pricewise.plans import reports as rp
from pricewise.sources.catalog import choose_sheets


def test_suggested_keys(spark):
    keys = spark.createDataFrame([("Soap Bar",), ("SOAP CAR",), ("ผงซักฟอก",), ("A",), ("Soap Bar",)], "product_group string")
    wanted = {"soap  bar": ("Soap Bar", 0), "SOAP DAR": ("SOAP CAR", 1), "Soap": (None, None), "ผซักฟอกก": ("ผงซักฟอก", 2),
              "xSOAP BARx": ("Soap Bar", 2), "OAP BA": ("Soap Bar", 2), "BC": ("A", 2), "Sopa Brr": (None, None)}
    groups = spark.createDataFrame([(g, 7) for g in wanted], "product_group string, lines long")
    got = {r.product_group: (r.suggestion, r.distance) for r in suggest_keys(groups, keys).collect()}
    assert got == wanted
    assert {r.suggestion for r in suggest_keys(groups, keys.limit(0)).collect()} == {None}


def test_chosen_sheets(spark):
    files = spark.createDataFrame([(1, "FW Rate Card.xlsx"), (2, "tpm.xlsx"), (3, "fw rate card old.xlsx")], "file_id long, file_name string")
    sheets = spark.createDataFrame([(1, 1, "Q1 2026"), (1, 2, " Notes "), (1, 3, "Notes on Q1"), (2, 1, "Q1 2026"), (3, 1, "Notes")],
                                   "file_id long, sheet_no int, sheet_name string")
    got = {(r.file_id, r.choice): (r.matches, r.sheet_no)
           for r in choose_sheets(files, sheets, [" Latest", "03", "notes", "q1", "99999999999"]).collect()}
    assert got == {(1, " Latest"): (1, 1), (1, "03"): (1, 3), (1, "notes"): (1, 2), (1, "q1"): (2, None), (1, "99999999999"): (0, None),
                   (3, " Latest"): (0, None), (3, "03"): (0, None), (3, "notes"): (1, 1), (3, "q1"): (0, None), (3, "99999999999"): (0, None)}


def test_verdict_changes_skip_lines_missing_from_the_run_before(spark):
    day = [dt.date(2026, 1, d) for d in (1, 5, 9)]
    rows = [("p", "AllQ", day[0], 1, 1, 5.0, "5", "Comply"), ("p", "AllQ", day[1], 1, 1, None, "6", "Not Comply"),
            ("p", "AllQ", day[1], 1, 1, None, "6", "Not Comply"), ("p", "AllQ", day[2], 1, 1, 9.0, None, "Not Comply"),
            ("p", "AllQ", day[0], 1, 2, 5.0, "5", "Comply"), ("p", "AllQ", day[2], 1, 2, 5.0, "5", "Not Comply")]
    published = spark.createDataFrame(rows, "profile string, quarter string, run_date date, file_id long, row_no long, "
                                            "final_rsp double, rate_number string, justification string")
    assert [tuple(r) for r in verdict_changes(published).collect()] == [
        ("p", "AllQ", day[1], 1, 1, day[0], "Comply", "Not Comply", 5.0, None, "5", "6")]


def test_investment_counts_missing_amounts_as_nothing(spark):
    rows = [(None, "Q1 2026", "Comply", 10.5), (None, "Q1 2026", "Not Comply", -0.5), (None, "Q1 2026", "Missing Final_Rsp", float("nan")),
            ("a", None, "Not Comply", None)]
    detail = spark.createDataFrame(rows, "customer string, quarter_year string, justification string, investment double")
    assert {tuple(r) for r in investment_by_verdict(detail).collect()} == {
        (None, "Q1 2026", 10.5, -0.5, 0.0, 10.0, -0.05), ("a", None, 0.0, 0.0, 0.0, 0.0, None)}


def test_merge_keeps_lines_that_only_the_old_run_has(spark):
    def results(*rows):
        return spark.createDataFrame([("p", 1, n, verdict, None, None, None) for n, verdict in rows],
                                     "profile string, file_id long, row_no long, justification string, rate_number string, "
                                     "final_rsp double, run_at timestamp")
    merged = rp.merge_results(results((1, "Comply"), (2, "Comply")), results((2, "Not Comply"), (3, "Comply")))
    assert {(r.row_no, r.justification) for r in merged.collect()} == {(1, "Comply"), (2, "Not Comply"), (3, "Comply")}
