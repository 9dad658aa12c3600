"""Built-in Spark column expressions for the audit rules."""

from pricewise.functions.cells import (
    cell_first_number, cell_numbers, cell_tokens, format_numbers, format_rates,
    has_match, has_number_match, number_text, round_one_decimal,
)
from pricewise.functions.text import (
    PERIODS, ascii_decimal, column_ordinal, description_price, duration_days,
    elapsed_days, marker_price, nearest_period, positive_or, promo_type,
    quarter_bounds, quarter_from_name, quarter_label, row_ordinal, strip,
)

__all__ = [
    "PERIODS", "ascii_decimal", "cell_first_number", "cell_numbers", "cell_tokens",
    "column_ordinal", "description_price", "duration_days", "elapsed_days",
    "format_numbers", "format_rates", "has_match", "has_number_match", "marker_price",
    "nearest_period", "number_text", "positive_or", "promo_type", "quarter_bounds",
    "quarter_from_name", "quarter_label", "round_one_decimal", "row_ordinal", "strip",
]
