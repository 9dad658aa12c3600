"""Dates as people write them; all texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from pricewise.sources import dates

CASES = {
    "one text past 12 settles it": ([("1/2/2026", "13/2/2026"), ("TBC", None)], "day_first", [("2026-02-01", "2026-02-13"), (None, None)]),
    "both readings give one date": ([("5/5/2026", "")], "day_first", [("2026-05-05", None)]),
    "both readings fit, with other dates": ([("1/2/2026", "3/4/2026")], "doubtful", [(None, None)]),
    "one text for each form": ([("13/1/2026", "1/13/2026")], "doubtful", [(None, None)]),
    "month first": ([("2/13/2026", "1/2/2026")], "month_first", [("2026-02-13", "2026-01-02")]),
    "days of a spreadsheet": ([("46204", "46205.5"), ("2026-07-01", "0")], "serial", [("2026-07-01", "2026-07-02"), (None, None)]),
    "year first": ([(" 2026-7-1 ", "2026-02-30")], "iso", [("2026-07-01", None)]),
    "nothing to read": ([("TBC", ""), ("31/2/2026", "1/1/1899"), ("99999999", None)], None, [(None, None)] * 3),
}


@pytest.fixture(scope="module")
def read(spark):
    """All cases at once; one sender has no name."""
    rows = [(None if name == "year first" else name, n, *texts) for name, (lines, _, _) in CASES.items() for n, texts in enumerate(lines)]
    df = spark.createDataFrame(rows, "sender string, n int, a string, b string")
    return {(r.sender, r.n): r for r in dates.read_dates(df, ["sender"], ["a", "b"]).collect()}


@pytest.mark.parametrize("name", CASES)
def test_each_sender_is_read_in_one_form(read, name):
    _, form, want = CASES[name]
    for n, pair in enumerate(want):
        r = read[None if name == "year first" else name, n]
        assert (r.form, r.a, r.b) == (form, *(d and dt.date.fromisoformat(d) for d in pair))


def test_forms_that_are_known_are_not_decided_again(spark):
    lines = spark.createDataFrame([("a", "1/7/2026"), ("b", "2026-07-01")], "sender string, day string")
    forms = spark.createDataFrame([("a", "month_first"), ("b", "iso")], "sender string, form string")
    got = dates.read_dates(lines, ["sender"], ["day"], forms).orderBy("sender").collect()
    assert [(r.day.isoformat(), r.form) for r in got] == [("2026-01-07", "month_first"), ("2026-07-01", "iso")]
