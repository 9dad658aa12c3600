"""The two sketch-based queries stay within their stated error of exact
brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewise import jobs
from pricewise.functions.text import strip
from pricewise.operators import summary as sm
from pricewise.plans import audit as au
from pricewise.sources.tables import Tables


def test_distinct_product_groups_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    got = {r.customer: (r.lines, r.groups) for r in jobs.approx_product_groups_per_customer(spark, base).collect()}
    lines = Tables(spark, base).promo_lines.dropDuplicates(["file_id", "row_no"])
    exact = {r.customer: (r.lines, r.groups) for r in lines.groupBy("customer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(strip(F.col("product_group"))).alias("groups")).collect()}
    assert set(got) == set(exact)
    for customer, (n, groups) in exact.items():
        assert got[customer][0] == n
        assert abs(got[customer][1] - groups) <= max(1, 0.05 * groups)


def test_gap_quartiles_within_one_percent_of_rank(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    t = Tables(spark, base)
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    detail = au.audit_by_period(t, card, jobs.CATEGORY)
    got = {r.period: r for r in sm.price_gap_quantiles(detail).collect()}
    gaps = (detail.filter(F.col("justification") == "Not Comply")
            .select("period", sm.nearest_rate_gap(F.col("rates"), F.col("final_rsp")).alias("gap"))
            .collect())
    by_period: dict = {}
    for r in gaps:
        by_period.setdefault(r.period, []).append(r.gap)
    assert set(got) == set(by_period)
    for period, all_values in by_period.items():
        values = [x for x in all_values if x is not None]
        assert got[period].no_gap == len(all_values) - len(values)
        values.sort()
        n = len(values)
        assert got[period].n == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = getattr(got[period], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
