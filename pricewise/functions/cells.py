"""Column expressions that read rate-card cells.

A rate cell holds one or more allowed prices written by hand: ``59``,
``59/65``, ``59 / 2F1``, ``59.5, 79``, ``69%``, ``BOGO``, ``N/A``.  The three
rule profiles read such a cell differently, so each reading is its own
expression over ``cell_text`` and ``cell_num``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.text import NUMBER, extract_number, strip

# Pieces of a cell are separated by a slash or a comma.
_SEPARATORS = "[/,]"

# A piece that is an ASCII decimal, optionally followed by percent signs.
_DECIMAL_PIECE = r"(?U)^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*%*$"

TOKEN_TYPE = "array<struct<num:double,text:string>>"


def round_one_decimal(x: Column) -> Column:
    """Round a double to one decimal the way a correctly rounded decimal
    printer does: on the double's exact binary value, ties to even.  So 59.15
    (stored just below 59.15) gives 59.1 and 59.25 gives 59.2, where ``round``
    and ``bround`` would both give 59.2."""
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")


def _pieces(text: Column) -> Column:
    """Non-empty stripped pieces of a cell, in order."""
    return F.filter(F.transform(F.split(text, _SEPARATORS), lambda p: strip(p)),
                    lambda p: p != "")


def cell_tokens(cell_text: Column, cell_num: Column) -> Column:
    """Ordered number and text tokens of a cell under the period rules.

    A numeric cell is one number, rounded to one decimal; NaN is empty.  Text is split on '/' and ','; a piece that
    is a decimal (with an optional trailing '%') becomes a number rounded to
    one decimal, any other piece is upper-cased text.  'nan' is empty."""
    def token(p: Column) -> Column:
        value = F.regexp_extract(p, _DECIMAL_PIECE, 1)
        is_num = p.rlike(_DECIMAL_PIECE)
        return F.struct(
            F.when(is_num, round_one_decimal(value.try_cast("double"))).alias("num"),
            F.when(~is_num, F.upper(p)).alias("text"))

    from_text = F.when(F.lower(strip(cell_text)) == "nan",
                       F.array().cast(TOKEN_TYPE)).otherwise(
        F.transform(_pieces(cell_text), token).cast(TOKEN_TYPE))
    rounded = F.when(F.abs(cell_num) == float("inf"), cell_num).otherwise(round_one_decimal(cell_num))
    from_num = F.array(F.struct(rounded, F.lit(None).cast("string"))).cast(TOKEN_TYPE)
    return F.when(F.isnan(cell_num), F.array().cast(TOKEN_TYPE)).when(cell_num.isNotNull(), from_num).otherwise(
        F.coalesce(from_text, F.array().cast(TOKEN_TYPE)))


def cell_numbers(cell_text: Column) -> Column:
    """Ordered unsigned numbers of a cell under the mechanic rules: the first
    number inside each '/'- or ','-separated piece, unrounded; pieces without
    digits vanish and signs are ignored."""
    nums = F.transform(F.split(cell_text, _SEPARATORS), lambda p: extract_number(p, NUMBER))
    return F.coalesce(F.filter(nums, lambda x: x.isNotNull()), F.array().cast("array<double>"))


def cell_first_number(cell_text: Column, cell_num: Column) -> Column:
    """One rate per cell under the single-rate rules: a numeric cell as it is;
    text mentioning BOGO gives null; other text its first unsigned number."""
    return F.when(cell_num.isNotNull(), cell_num).when(
        ~F.upper(cell_text).contains("BOGO"), extract_number(cell_text, NUMBER))


def number_text(x: Column) -> Column:
    """A double in shortest decimal form without a trailing '.0'."""
    return F.regexp_replace(x.cast("string"), r"\.0$", "")


def format_rates(tokens: Column) -> Column:
    """Token list as slash-joined text ('59/65/59', '59/2F1'); empty is null."""
    parts = F.transform(tokens, lambda t: F.coalesce(t["text"], number_text(t["num"])))
    return F.nullif(F.array_join(parts, "/"), F.lit(""))


def format_numbers(numbers: Column) -> Column:
    """Number list as slash-joined text; empty is null."""
    return F.nullif(F.array_join(F.transform(numbers, number_text), "/"), F.lit(""))


def has_match(tokens: Column, price: Column, tolerance: float) -> Column:
    """True when some number token lies within ``tolerance`` of ``price``
    (inclusive, in doubles); text tokens are skipped; never null."""
    hit = F.exists(tokens, lambda t: F.coalesce(F.abs(t["num"] - price) <= tolerance, F.lit(False)))
    return F.coalesce(hit & price.isNotNull(), F.lit(False))


def has_number_match(numbers: Column, price: Column, tolerance: float) -> Column:
    """As ``has_match`` for a plain list of numbers."""
    hit = F.exists(numbers, lambda r: F.coalesce(F.abs(r - price) <= tolerance, F.lit(False)))
    return F.coalesce(hit & price.isNotNull(), F.lit(False))
