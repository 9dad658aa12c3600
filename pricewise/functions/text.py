"""Column expressions for promotion text, prices, dates, periods and quarters.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so the rules run inside whole-stage code generation on
the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tabs and line breaks, the
# space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces.  ``strip`` removes these at both ends, where
# ``trim`` would remove only the ASCII space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# A plain ASCII decimal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Anything else ('2F', '99d', '1,299',
# 'n/a') is not a price, even though ``try_cast`` would accept some of them.
ASCII_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An unsigned number inside free text: digits with an optional fraction.
NUMBER = r"([0-9]+(?:\.[0-9]+)?)"

# Mechanic keywords in priority order, with the label each one gives.
MECHANIC_KEYWORDS = [("BOGO", "BOGO"), ("2F1", "2F1"), ("LAKSUE", "LAKSUE"), ("_PO", "PO")]

# Price patterns on the upper-cased description, tried in this order.
LAKSUE_PRICE = r"(?U)LAKSUE\s*_?\s*" + NUMBER
PO_PRICES = [
    r"(?U)2F1\s*_?\s*PO\s*" + NUMBER,
    r"(?U)_PO\s*" + NUMBER,
    r"(?U)(?:^|[^\p{L}\p{N}_])PO\s*" + NUMBER,
]

# Whole-number markers of the single-rate rules: '_LAKSUE' or '_PO', at most
# one space, then digits; case does not matter.
LAKSUE_MARKER = r"(?i)_LAKSUE ?([0-9]+)"
PO_MARKER = r"(?i)_PO ?([0-9]+)"

# Quarter named in a sheet name.  The loose rule is case-sensitive and takes
# any digit and any gap before a four-digit year.  The strict rule ignores case:
# Q and a digit from 1 to 4, white space allowed between them, then a year from
# 2000 to 2099, with nothing but white space, commas, underscores and hyphens before it.
QUARTER_LOOSE = r"Q\s*([0-9]).*?([0-9]{4})"
QUARTER_STRICT = r"(?i)q\s*([1234])[-_,\s]*(20[0-9][0-9])"

# Standard promotion periods and the largest day count each one takes: the
# nearest of 7, 14, 21 and 30 days.
PERIODS = ["Weekly", "Bi-weekly", "Tri-weekly", "Monthly"]
_PERIOD_UPPER_BOUNDS = [(10, "Weekly"), (17, "Bi-weekly"), (25, "Tri-weekly")]

_DAY_MICROS = 86_400_000_000


def strip(c: Column) -> Column:
    """Text with Unicode white space removed at both ends."""
    return F.btrim(c.cast("string"), F.lit(WHITE_SPACE))


def ascii_decimal(c: Column) -> Column:
    """Stripped text as a double when it is a plain ASCII decimal, else null."""
    s = strip(c)
    return F.when(s.rlike(ASCII_DECIMAL), s.try_cast("double"))


def extract_number(c: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` as a double; null when there is no match."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit("")).try_cast("double")


def promo_type(description: Column) -> Column:
    """Mechanic from the first keyword the upper-cased description contains."""
    u = F.upper(description)
    out = None
    for keyword, label in MECHANIC_KEYWORDS:
        cond = u.contains(keyword)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def description_price(description: Column, mechanic: Column) -> Column:
    """Decimal price written in the description, by mechanic-specific patterns."""
    u = F.upper(description)
    po = F.coalesce(*[extract_number(u, p) for p in PO_PRICES])
    return (F.when(mechanic == "LAKSUE", extract_number(u, LAKSUE_PRICE))
            .when(mechanic.isin("PO", "2F1"), po))


def marker_price(description: Column, mechanic: Column) -> Column:
    """Whole-number price after the '_LAKSUE' or '_PO' marker."""
    return (F.when(mechanic == "LAKSUE", extract_number(description, LAKSUE_MARKER))
            .when(mechanic.isin("PO", "2F1"), extract_number(description, PO_MARKER)))


def positive_or(listed: Column, fallback: Column) -> Column:
    """The listed price when above zero, else ``fallback``."""
    return F.when(listed > 0, listed).otherwise(fallback)


def duration_days(start: Column, end: Column) -> Column:
    """End date minus start date, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed days, floored, so the time of day counts."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("bigint")


def nearest_period(days: Column) -> Column:
    """Nearest standard period of a day count; null stays null."""
    out = None
    for bound, label in _PERIOD_UPPER_BOUNDS:
        cond = days <= bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(days.isNotNull(), F.lit("Monthly"))


def quarter_label(ts: Column, sep: str = " ") -> Column:
    """Calendar quarter and year of a date or timestamp, as 'Q3 2026'."""
    return F.concat(F.lit("Q"), F.quarter(ts).cast("string"), F.lit(sep),
                    F.lpad(F.year(ts).cast("string"), 4, "0"))


def quarter_from_name(name: Column, strict: bool = False) -> Column:
    """Quarter a sheet name names: 'Q3 2026' (loose) or 'Q3_2026' (strict)."""
    pattern, sep = (QUARTER_STRICT, "_") if strict else (QUARTER_LOOSE, " ")
    return F.when(name.rlike(pattern), F.concat(
        F.lit("Q"), F.regexp_extract(name, pattern, 1), F.lit(sep),
        F.regexp_extract(name, pattern, 2)))


def quarter_bounds(label: str) -> tuple[str, str]:
    """First day of a 'Q<n> <yyyy>' quarter and first day of the next one."""
    q, y = int(label[1]), int(label[-4:])
    if not 1 <= q <= 4:
        raise ValueError(f"not a calendar quarter: {label!r}")
    start = f"{y:04d}-{3 * q - 2:02d}-01"
    end = f"{y + 1:04d}-01-01" if q == 4 else f"{y:04d}-{3 * q + 1:02d}-01"
    return start, end


def column_ordinal(cell_ref: Column) -> Column:
    """Column letters of an address such as 'AJ12' as a 1-based number."""
    letters = F.regexp_extract_all(cell_ref, F.lit("^([A-Z]+)"), 1)
    chars = F.split(F.element_at(letters, 1), "")
    return F.aggregate(chars, F.lit(0), lambda n, x: n * 26 + F.ascii(x) - 64).cast("int")


def row_ordinal(cell_ref: Column) -> Column:
    """Row digits of an address such as 'AJ12'."""
    return F.regexp_extract(cell_ref, "([0-9]+)$", 1).cast("bigint")
