"""Verdict rules.  The first matching rule wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict labels exactly as audit outputs print them.
COMPLY = "Comply"
NOT_COMPLY = "Not Comply"
NOT_COMPLY_SINGLE = "NOT Comply"
NO_RATE = "NO rate card available"
MISSING_PRICE = "Missing Final_Rsp"
QUARTER_MISMATCH = "⚠ Quarter mismatch"

# Short names of the verdicts, used as summary column names.
SHORT_NAMES = {
    COMPLY: "comply",
    NOT_COMPLY: "not_comply",
    NOT_COMPLY_SINGLE: "not_comply",
    NO_RATE: "no_rate",
    MISSING_PRICE: "missing",
    QUARTER_MISMATCH: "mismatch",
}


def four_way(has_rates: Column, price: Column, matched: Column) -> Column:
    """Period and mechanic rules: no rates, missing price, comply, not comply."""
    return (F.when(~has_rates, F.lit(NO_RATE))
            .when(price.isNull(), F.lit(MISSING_PRICE))
            .when(matched, F.lit(COMPLY))
            .otherwise(F.lit(NOT_COMPLY)))


def five_way(rate: Column, price: Column, line_quarter: Column, card_quarter: Column,
             tolerance: float) -> Column:
    """Single-rate rules: no rate, missing price, quarter mismatch, comply,
    else 'NOT Comply'."""
    return (F.when(rate.isNull(), F.lit(NO_RATE))
            .when(price.isNull(), F.lit(MISSING_PRICE))
            .when(line_quarter.isNotNull() & card_quarter.isNotNull() & (line_quarter != card_quarter),
                  F.lit(QUARTER_MISMATCH))
            .when(F.abs(price - rate) <= tolerance, F.lit(COMPLY))
            .otherwise(F.lit(NOT_COMPLY_SINGLE)))


def manual(key_present: Column, price: Column, has_tokens: Column, contains: Column) -> Column:
    """Written procedure: key absent, missing price, key without rates is not
    compliant, list contains the price, else not compliant."""
    return (F.when(~key_present, F.lit(NO_RATE))
            .when(price.isNull(), F.lit(MISSING_PRICE))
            .when(~has_tokens, F.lit(NOT_COMPLY))
            .when(contains, F.lit(COMPLY))
            .otherwise(F.lit(NOT_COMPLY)))


def short_name(label: Column) -> Column:
    out = None
    for full, short in SHORT_NAMES.items():
        out = F.when(label == full, F.lit(short)) if out is None else out.when(label == full, F.lit(short))
    return out
