"""Properties of the audit that hold for any input, and plan checks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewise import jobs
from pricewise.functions import cells as fc
from pricewise.operators import summary as sm
from pricewise.plans import audit as au
from pricewise.plans import runs
from pricewise.sources.tables import Tables

SET = "sf0.01"


def _detail(spark, data_dir, tolerance=0.5):
    t = Tables(spark, f"{data_dir}/{SET}")
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    return au.audit_by_period(t, card, jobs.CATEGORY, tolerance)


def test_wider_tolerance_never_loses_a_comply(spark, data_dir):
    narrow = _detail(spark, data_dir, 0.5).filter(F.col("justification") == "Comply").select("file_id", "row_no")
    wide = _detail(spark, data_dir, 2.0).filter(F.col("justification") == "Comply").select("file_id", "row_no")
    assert narrow.subtract(wide).count() == 0


def test_period_audit_keeps_one_row_per_line_and_counts_add_up(spark, data_dir):
    detail = _detail(spark, data_dir)
    n = detail.count()
    assert n == detail.select("file_id", "row_no").distinct().count()
    summary = sm.compliance_summary(detail)
    totals = summary.agg(F.sum("total"), F.sum(F.col("comply") + F.col("not_comply") + F.col("no_rate_card")
                                             + F.col("missing_price"))).first()
    assert totals[0] == totals[1] == n


def test_repartitioning_the_input_changes_nothing(spark, data_dir):
    base = f"{data_dir}/{SET}"
    t = Tables(spark, base)

    class Shuffled(Tables):
        @property
        def promo_lines(self):
            return super().promo_lines.repartition(7, "customer")

    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    a = au.audit_by_period(t, card, jobs.CATEGORY).select("file_id", "row_no", "justification", "rate_number")
    b = au.audit_by_period(Shuffled(spark, base), card, jobs.CATEGORY).select(
        "file_id", "row_no", "justification", "rate_number")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=25, deadline=None)
@given(price=st.floats(min_value=0, max_value=500, allow_nan=False),
       rates=st.lists(st.floats(min_value=0, max_value=500, allow_nan=False), max_size=5),
       tol=st.floats(min_value=0, max_value=5))
def test_match_is_any_rate_within_tolerance(spark, price, rates, tol):
    df = spark.createDataFrame([(price, rates)], "p double, r array<double>")
    got = df.select(fc.has_number_match(F.col("r"), F.col("p"), tol).alias("m")).first().m
    assert got == any(abs(r - price) <= tol for r in rates)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_plans_run_without_python_or_cartesian_products(spark, data_dir):
    base = f"{data_dir}/{SET}"
    for name in ("audit_by_period", "audit_by_mechanic", "audit_single_rate", "audit_manual",
                 "profile_disagreement", "compliance_summary"):
        plan = _plan(getattr(jobs, name)(spark, base))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, f"{name} plan has {bad}"


def test_scope_filters_reach_the_scan(spark, data_dir, monkeypatch):
    written, audit_detail = [], runs.audit_detail
    monkeypatch.setattr(runs, "audit_detail", lambda *a, **k: written.append(audit_detail(*a, **k)) or written[-1])
    jobs.audit_by_period(spark, f"{data_dir}/{SET}")
    plan = _plan(written[0])  # the job returns what it read back, so look at what it wrote
    scans = [part for part in plan.split("FileScan")[1:] if "promo_lines" in part.split("ReadSchema")[0]]
    assert scans and all("PushedFilters: [" in part and "GreaterThanOrEqual(instore_start" in part
                         for part in scans)
