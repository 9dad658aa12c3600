"""Per-line audit features of promotion lines, as native column expressions.

A promotion line carries a free-text investment description, a listed price
as text, and start and end timestamps.  From them every profile derives a
mechanic, one or more candidate prices, a length in days, a standard period
and the calendar quarter of the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import (
    ascii_decimal, description_price, duration_days, elapsed_days, marker_price,
    nearest_period, positive_or, promo_type, quarter_label, strip,
)


def with_features(lines: DataFrame) -> DataFrame:
    """Add every derived feature to lines having ``description``,
    ``listed_price``, ``instore_start``, ``instore_end`` and ``product_group``.

    Columns added: ``promo_type``, ``desc_price`` (decimal price in the
    description), ``marker_price`` (whole number after a marker), ``listed``
    (listed price if a plain decimal), the three price policies
    ``listed_only``, ``description_first`` and ``positive_first``,
    ``duration_days``, ``elapsed_days``, ``period``, ``period_elapsed``
    ('' when unknown), ``quarter`` ('Q3 2026'), ``quarter_us`` ('Q3_2026'),
    ``start_date``, ``end_date`` and the stripped key ``pg_key``."""
    d, s, e = F.col("description"), F.col("instore_start"), F.col("instore_end")
    # Three projections, one per dependency level, so the plan is analysed
    # three times rather than once per column.
    base = lines.withColumns({
        "promo_type": promo_type(d),
        "listed": ascii_decimal(F.col("listed_price")),
        "duration_days": duration_days(s, e),
        "elapsed_days": elapsed_days(s, e),
        "quarter": quarter_label(s),
        "quarter_us": quarter_label(s, "_"),
        "start_date": F.to_date(s),
        "end_date": F.to_date(e),
        "pg_key": strip(F.col("product_group")),
    })
    derived = base.withColumns({
        "desc_price": description_price(d, F.col("promo_type")),
        "marker_price": marker_price(d, F.col("promo_type")),
        "listed_only": F.col("listed"),
        "period": nearest_period(F.col("duration_days")),
        "period_elapsed": F.coalesce(nearest_period(F.col("elapsed_days")), F.lit("")),
    })
    return derived.withColumns({
        "description_first": F.coalesce(F.col("desc_price"), F.col("listed")),
        "positive_first": positive_or(F.col("listed"), F.col("marker_price")),
    })


FEATURE_COLUMNS = ["file_id", "row_no", "promo_type", "desc_price", "marker_price", "listed",
                   "description_first", "positive_first", "duration_days", "elapsed_days",
                   "period", "period_elapsed", "quarter"]


def promo_features(lines: DataFrame) -> DataFrame:
    """The feature table: one row per line with every derived feature."""
    return with_features(lines).select(*FEATURE_COLUMNS)


def feature_counts(featured: DataFrame) -> DataFrame:
    """Lines per mechanic and per period, null being its own value.  Both
    features are counted in one pass by unpivoting before grouping."""
    pairs = F.explode(F.array(
        F.struct(F.lit("promo_type").alias("feature"), F.col("promo_type").alias("value")),
        F.struct(F.lit("period").alias("feature"), F.col("period").alias("value"))))
    return (featured.select(pairs.alias("p")).select("p.feature", "p.value")
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("lines")))
