"""Summaries of an audit detail and of landed lines.

All are exact aggregations with map-side partial aggregation, except the two
sketches (``approx_product_groups_per_customer`` and ``price_gap_quantiles``),
which bound their error instead of shuffling every distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.text import strip
from pricewise.operators import verdicts as v
from pricewise.session import broadcast_if_small

SUMMARY_KEYS = ["customer", "brand", "period"]

# Count columns of the four-verdict summary, in output order.
FOUR_WAY_COUNTS = [("comply", v.COMPLY), ("not_comply", v.NOT_COMPLY),
                   ("no_rate_card", v.NO_RATE), ("missing_price", v.MISSING_PRICE)]

# Count columns of the five-verdict single-rate summary, in output order.
FIVE_WAY_COUNTS = [("comply", v.COMPLY), ("not_comply", v.NOT_COMPLY_SINGLE),
                   ("quarter_mismatch", v.QUARTER_MISMATCH), ("no_rate_card", v.NO_RATE),
                   ("missing_price", v.MISSING_PRICE)]


def _counts(pairs) -> list[Column]:
    return [F.count_if(F.col("justification") == label).cast("bigint").alias(name)
            for name, label in pairs]


def compliance_summary(detail: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Verdict counts per key group (nulls are groups), with total and
    compliance rate, largest groups first.  One shuffle: ``count_if`` per
    verdict instead of a pivot."""
    total = sum((F.col(n) for n, _ in FOUR_WAY_COUNTS), F.lit(0)).cast("bigint")
    return (detail.groupBy(*keys).agg(*_counts(FOUR_WAY_COUNTS))
            .withColumn("total", total)
            .withColumn("compliance_rate", F.col("comply") / F.when(F.col("total") == 0, 1)
                        .otherwise(F.col("total")))
            .orderBy(F.desc("total"), *keys))


def compliance_percent_summary(detail: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Five-verdict counts per group of the single-rate detail; rows with a
    null customer or brand are left out; comply percent to one decimal,
    halves to even."""
    total = sum((F.col(n) for n, _ in FIVE_WAY_COUNTS), F.lit(0)).cast("bigint")
    kept = detail.filter(F.col("customer").isNotNull() & F.col("brand").isNotNull())
    return (kept.groupBy(*keys).agg(*_counts(FIVE_WAY_COUNTS))
            .withColumn("total", total)
            .withColumn("comply_pct", F.rint(F.col("comply") * 1000 / F.col("total")) / 10)
            .orderBy(F.desc("total"), *keys))


def verdict_counts(detail: DataFrame) -> DataFrame:
    """Detail rows per verdict that occurs, by verdict label."""
    return (detail.groupBy("justification").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("justification"))


def verdict_breakdown(detail: DataFrame) -> DataFrame:
    """Per verdict: count, share of all rows, size relative to the largest.
    The window runs over the handful of verdict rows, not over the detail."""
    counts = detail.groupBy("justification").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    return (counts.withColumn("share", F.col("count") / F.sum("count").over(w))
            .withColumn("relative", F.col("count") / F.max("count").over(w))
            .orderBy(F.desc("count"), "justification"))


def verdict_drilldown(detail: DataFrame, verdicts=(), customers=(), brands=()) -> DataFrame:
    """Detail rows whose verdict, customer and brand are in the given sets;
    an empty set applies no filter and null never matches a set."""
    out = detail
    for name, values in (("justification", verdicts), ("customer", customers), ("brand", brands)):
        if values:
            out = out.filter(F.col(name).isin(*values))
    return out


def filter_funnel(lines: DataFrame, category: str, sales_org: str, quarter_range) -> DataFrame:
    """Lines before and after each scope filter, in one aggregation."""
    in_cat = F.coalesce(strip(F.col("category")) == category, F.lit(False))
    lo, hi = quarter_range
    s = F.col("instore_start")
    in_q = F.coalesce((s >= F.expr(f"TIMESTAMP_NTZ '{lo} 00:00:00'")) &
                      (s < F.expr(f"TIMESTAMP_NTZ '{hi} 00:00:00'")), F.lit(False)) \
        if lo is not None else F.lit(False)
    in_org = F.coalesce(strip(F.col("sales_org")) == sales_org, F.lit(False))
    return lines.agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(in_cat).cast("bigint").alias("after_category"),
                     F.count_if(in_cat & in_q).cast("bigint").alias("after_quarter"),
                     F.count_if(in_org).cast("bigint").alias("after_sales_org"))


def nearest_rate_gap(rates: Column, price: Column) -> Column:
    """Price minus the nearest numeric rate, the lower rate on ties."""
    nums = F.filter(F.transform(rates, lambda t: t["num"]), lambda x: x.isNotNull())
    best = F.array_min(F.transform(nums, lambda r: F.struct(F.abs(r - price).alias("d"), r.alias("r"))))
    return price - best["r"]


def price_gap_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per period of how far 'Not Comply' prices sit from
    the nearest allowed rate: n lines have such a gap, and no_gap lines have
    none, because their rates are all text.  ``percentile_approx`` keeps a
    bounded sketch per group (rank error 1/accuracy) instead of sorting every gap."""
    gaps = (detail.filter(F.col("justification") == v.NOT_COMPLY)
            .select("period", nearest_rate_gap(F.col("rates"), F.col("final_rsp")).alias("gap")))
    q = F.percentile_approx("gap", [0.25, 0.5, 0.75], accuracy)
    return (gaps.groupBy("period").agg(F.count("gap").alias("n"), F.count_if(F.col("gap").isNull()).alias("no_gap"), q.alias("_q"))
            .select("period", "n", "no_gap", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_product_groups_per_customer(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per customer: exact line count and a HyperLogLog++ estimate of the
    distinct stripped product groups (relative standard deviation ``rsd``)."""
    pg = strip(F.col("product_group"))
    return lines.groupBy("customer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(pg, rsd).cast("bigint").alias("groups"))


def customer_group_compliance(detail_with_groups: DataFrame) -> DataFrame:
    """Comply count, total and rate per customer group and period."""
    return (detail_with_groups.groupBy("rc_group", "period").agg(
        F.count_if(F.col("justification") == v.COMPLY).cast("bigint").alias("comply"),
        F.count(F.lit(1)).alias("total"))
        .withColumn("rate", F.col("comply") / F.col("total")))


def _previous_quarter(label: Column) -> Column:
    q = F.substring(label, 2, 1).cast("int")
    y = F.substring(label, 4, 4).cast("int")
    return F.when(q == 1, F.concat(F.lit("Q4 "), (y - 1).cast("string"))).otherwise(
        F.concat(F.lit("Q"), (q - 1).cast("string"), F.lit(" "), y.cast("string")))


def compliance_trend_by_quarter(detail: DataFrame) -> DataFrame:
    """Comply rate per customer and quarter, and its change from the
    customer's previous calendar quarter (null when that quarter has no row)."""
    per = (detail.groupBy("customer", "quarter_year").agg(
        F.count_if(F.col("justification") == v.COMPLY).cast("bigint").alias("comply"),
        F.count(F.lit(1)).alias("total"))
        .withColumn("rate", F.col("comply") / F.col("total")))
    prev = per.select(F.col("customer").alias("_c"), F.col("quarter_year").alias("_q"),
                      F.col("rate").alias("_prev_rate"))
    j = per.join(prev, F.col("customer").eqNullSafe(F.col("_c"))
                 & (_previous_quarter(F.col("quarter_year")) == F.col("_q")), "left")
    return j.select("customer", "quarter_year", "comply", "total", "rate",
                    (F.col("rate") - F.col("_prev_rate")).alias("change"))


def repeated_landings(promo_lines: DataFrame) -> DataFrame:
    """Per export: landed rows, distinct source rows, source rows landed more
    than once and the extra copies.  Two aggregations, the first partial."""
    per_row = promo_lines.groupBy("file_id", "row_no").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated"))
        .withColumn("extra", F.col("rows") - F.col("source_rows")))


def late_landings(promo_lines: DataFrame, lag_days: float = 2.0) -> DataFrame:
    """Source rows that landed more than ``lag_days`` after their export's
    first row, with the lag in whole hours."""
    rows = promo_lines.groupBy("file_id", "row_no").agg(F.min("loaded_at").alias("loaded_at"))
    first = promo_lines.groupBy("file_id").agg(F.min("loaded_at").alias("_first"))
    lag = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("loaded_at"))
    return (rows.join(broadcast_if_small(first), "file_id")
            .filter(lag > F.lit(int(lag_days * 86_400_000_000)))
            .select("file_id", "row_no", "loaded_at",
                    F.floor(lag / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours")))


def investment_by_verdict(detail: DataFrame) -> DataFrame:
    """Investment per customer and quarter in promotions priced on the card, off
    the card, or not judged; missing amounts add nothing.  Sums are rounded to
    six decimals, so they do not depend on the order of the lines."""
    verdict, amount = F.col("justification"), F.nanvl("investment", F.lit(None).cast("double"))

    def invested(where: Column) -> Column:
        return F.coalesce(F.round(F.sum(F.when(where, amount)), 6), F.lit(0.0))

    total = F.col("on_card") + F.col("off_card") + F.col("not_judged")
    return (detail.groupBy("customer", "quarter_year").agg(
        invested(verdict == v.COMPLY).alias("on_card"),
        invested(verdict == v.NOT_COMPLY).alias("off_card"),
        invested(~verdict.isin(v.COMPLY, v.NOT_COMPLY)).alias("not_judged"))
        .withColumn("total", total)
        .withColumn("off_card_share", F.when(F.col("total") != 0, F.col("off_card") / F.col("total"))))


def verdict_changes(published: DataFrame) -> DataFrame:
    """Lines whose verdict differs from the run before, with both prices and rates.

    The run before is the latest earlier one of the same profile and quarter.
    The verdicts are dealt once, by line; a line missing from that run gives no
    row, even if an older run has it."""
    run, line = ["profile", "quarter"], ["profile", "quarter", "file_id", "row_no"]
    runs = (published.select(*run, "run_date").distinct()
            .withColumn("previous_run", F.lag("run_date").over(Window.partitionBy(*run).orderBy("run_date"))))
    then = F.lag(F.struct("run_date", "justification", "final_rsp", "rate_number")).over(
        Window.partitionBy(*line).orderBy("run_date"))
    lines = (published.repartition(*line).dropDuplicates([*line, "run_date"]).withColumn("then", then)
             .filter(F.col("then.justification") != F.col("justification")))
    return (lines.join(broadcast_if_small(runs), [*run, "run_date"])
            .filter(F.col("then.run_date") == F.col("previous_run"))
            .select("profile", "quarter", "run_date", "file_id", "row_no", "previous_run",
                    F.col("then.justification").alias("verdict_before"), F.col("justification").alias("verdict_after"),
                    F.col("then.final_rsp").alias("price_before"), F.col("final_rsp").alias("price_after"),
                    F.col("then.rate_number").alias("rates_before"), F.col("rate_number").alias("rates_after")))
