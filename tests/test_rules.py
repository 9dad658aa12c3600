"""Hand-worked cases of the per-line and per-cell rules.  All inputs are
made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewise.functions import cells as fc
from pricewise.functions import text as ft

DESCRIPTIONS = [
    # description, type, decimal price, marker price
    ("X_PO59", "PO", 59.0, 59.0),
    ("x_po 59.75", "PO", 59.75, 59.0),
    ("X_2F1_PO99", "2F1", 99.0, 99.0),
    ("X_2F1 PO99", "2F1", 99.0, None),
    ("X_PO10 2F1 PO99", "2F1", 99.0, 10.0),
    ("2F1 AT PO 45", "2F1", 45.0, None),
    ("2F1 ลดPO45", "2F1", None, None),
    ("X_BOGO_PO59", "BOGO", None, None),
    ("X_LAKSUE35", "LAKSUE", 35.0, 35.0),
    ("laksue_35", "LAKSUE", 35.0, None),
    ("X_POSTER", "PO", None, None),
    ("PO59", None, None, None),
    ("XPO59", None, None, None),
    (None, None, None, None),
]


def test_description_rules(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DESCRIPTIONS], "d string")
    t = ft.promo_type(F.col("d"))
    got = df.select("d", t.alias("t"), ft.description_price(F.col("d"), t).alias("p"),
                    ft.marker_price(F.col("d"), t).alias("m")).collect()
    assert [(r.d, r.t, r.p, r.m) for r in got] == DESCRIPTIONS


CELLS = [
    # text, period tokens (formatted), mechanic numbers, single rate
    ("59", "59", [59.0], 59.0),
    ("59.15", "59.1", [59.15], 59.15),
    ("59.25", "59.2", [59.25], 59.25),
    ("59/65, 59", "59/65/59", [59.0, 65.0, 59.0], 59.0),
    ("59 / 2F1", "59/2F1", [59.0, 2.0], 59.0),
    ("2F", "2F", [2.0], 2.0),
    ("bogo/59", "BOGO/59", [59.0], None),
    ("20 %", "20", [20.0], 20.0),
    ("1,299", "1/299", [1.0, 299.0], 1.0),
    ("-5", "-5", [5.0], 5.0),
    ("59 each", "59 EACH", [59.0], 59.0),
    ("N/A", "N/A", [], None),
    ("nan", None, [], None),
    ("/", None, [], None),
]


def test_cell_rules(spark):
    df = spark.createDataFrame([(c,) for c, *_ in CELLS], "c string")
    num = F.lit(None).cast("double")
    got = df.select("c", fc.format_rates(fc.cell_tokens(F.col("c"), num)).alias("a"),
                    fc.cell_numbers(F.col("c")).alias("b"),
                    fc.cell_first_number(F.col("c"), num).alias("r")).collect()
    assert [(r.c, r.a, list(r.b), r.r) for r in got] == [(c, a, b, r) for c, a, b, r in CELLS]


def test_numeric_cell_is_one_number(spark):
    df = spark.createDataFrame([("-5", -5.0)], "t string, n double")
    r = df.select(fc.cell_tokens(F.col("t"), F.col("n")).alias("k"),
                  fc.cell_first_number(F.col("t"), F.col("n")).alias("c")).first()
    assert [tuple(x) for x in r.k] == [(-5.0, None)] and r.c == -5.0


SHEETS = [
    ("Rate Card Q3, 2026 adjust", "Q3 2026", "Q3_2026"),
    ("q3_2026", None, "Q3_2026"),
    ("Q3 final 2026", "Q3 2026", None),
    ("Q3 1999", "Q3 1999", None),
    ("Q7 2026", "Q7 2026", None),
    ("2026 Q3", None, None),
]


def test_sheet_name_quarters(spark):
    df = spark.createDataFrame([(s,) for s, *_ in SHEETS], "s string")
    got = df.select("s", ft.quarter_from_name(F.col("s")).alias("l"),
                    ft.quarter_from_name(F.col("s"), strict=True).alias("t")).collect()
    assert [(r.s, r.l, r.t) for r in got] == SHEETS


@pytest.mark.parametrize("days,period", [(-2, "Weekly"), (0, "Weekly"), (10, "Weekly"), (11, "Bi-weekly"),
                                         (17, "Bi-weekly"), (18, "Tri-weekly"), (25, "Tri-weekly"),
                                         (26, "Monthly"), (365, "Monthly"), (None, None)])
def test_nearest_period(spark, days, period):
    df = spark.createDataFrame([(days,)], "d bigint")
    assert df.select(ft.nearest_period(F.col("d")).alias("p")).first().p == period


def test_duration_ignores_time_but_elapsed_counts_it(spark):
    s, e = dt.datetime(2026, 7, 1, 18), dt.datetime(2026, 7, 12, 6)
    df = spark.createDataFrame([(s, e), (dt.datetime(2026, 7, 1, 1), dt.datetime(2026, 7, 1, 0))],
                               "s timestamp_ntz, e timestamp_ntz")
    got = df.select(ft.duration_days(F.col("s"), F.col("e")).alias("d"),
                    ft.elapsed_days(F.col("s"), F.col("e")).alias("x")).collect()
    assert [(r.d, r.x) for r in got] == [(11, 10), (0, -1)]


def test_tolerance_is_inclusive_and_in_doubles(spark):
    rows = [(59.0, 58.5), (59.0, 59.5), (59.0, 59.51), (15.6, 16.1), (59.0, None)]
    df = spark.createDataFrame(rows, "r double, p double")
    tokens = F.array(F.struct(F.col("r").alias("num"), F.lit(None).cast("string").alias("text")))
    got = [r.m for r in df.select(fc.has_match(tokens, F.col("p"), 0.5).alias("m")).collect()]
    assert got == [True, True, False, False, False]


def test_listed_price_is_plain_decimal_only(spark):
    vals = ["59", " 54 ", "54.00", "0", "-5", "n/a", "", "-", "TBC", "1,299", "2F", "99d", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(ft.ascii_decimal(F.col("v")).alias("x")).collect()]
    assert got == [59.0, 54.0, 54.0, 0.0, -5.0, None, None, None, None, None, None, None, None]


def test_numeric_cells_are_rounded_and_nan_is_empty(spark):
    df = spark.createDataFrame([(59.25, "59.25"), (59.15, "59.15"), (float("nan"), "x"), (-1234.56, ""), (None, "59.25/a")],
                               "n double, t string")
    tokens = fc.cell_tokens(F.col("t"), F.col("n"))
    rows = df.select(tokens.alias("k"), fc.format_rates(tokens).alias("r")).collect()
    assert [[tuple(x) for x in r.k] for r in rows] == [
        [(59.2, None)], [(59.1, None)], [], [(-1234.6, None)], [(59.2, None), (None, "A")]]
    assert [r.r for r in rows] == ["59.2", "59.1", None, "-1234.6", "59.2/A"]


def test_corner_ends_with_the_used_area(spark):
    from pricewise.operators import ratecard as rc
    cells = [(1, 1, 1, "Q3"), (1, 2, 1, "2026"),  # one column in use: nothing stands between the two
             (2, 1, 1, "Q3"), (2, 2, 1, "2026"), (2, 40, 2, "x"),
             (3, 20, 3, "Q1 2025")]
    df = spark.createDataFrame([(1, *c) for c in cells], "file_id long, sheet_no int, row_no long, col_no int, cell_text string")
    sheets = spark.createDataFrame([(1, n, "Card") for n in (1, 2, 3, 4)], "file_id long, sheet_no int, sheet_name string")
    got = {r.sheet_no: (r.quarter, r.source) for r in rc.card_quarter(sheets, df, "2024-12-31").collect()}
    assert got == {1: ("Q3_2026", "cells"), 2: ("Q4_2024", "as_of"), 3: ("Q4_2024", "as_of"), 4: ("Q4_2024", "as_of")}
    assert {r.sheet_no: r.corner for r in rc.corner_text(df).collect()}[1] == "Q3 2026"


def test_gaps_of_text_rates_are_counted_apart(spark):
    from pricewise.operators import summary as sm
    rows = [("Weekly", 59.0, [(60.0, None), (50.0, None)], "Not Comply"), ("Weekly", 59.0, [(None, "BOGO")], "Not Comply"),
            ("Monthly", 10.0, [(None, "2F1")], "Not Comply"), ("Monthly", 10.0, [(10.0, None)], "Comply")]
    df = spark.createDataFrame(rows, "period string, final_rsp double, rates array<struct<num:double,text:string>>, justification string")
    got = {r.period: (r.n, r.no_gap, r.q50) for r in sm.price_gap_quantiles(df).collect()}
    assert got == {"Weekly": (1, 1, -1.0), "Monthly": (0, 1, None)}
