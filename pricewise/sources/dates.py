"""Dates as people write them.

`01/07/2026` is the first of July to one sender and the seventh of January to
another. Which it is shows only in all that a sender wrote, so every sender's form
is decided from all their dates together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import strip
from pricewise.session import broadcast_if_small

# Spreadsheets count days from here; the last one they know is the end of 9999.
DAY_ZERO = "1899-12-30"
LAST_DAY = 2_958_465
DOUBTFUL = "doubtful"


def _pattern(shape: str, order: str):
    return lambda text: F.when(text.rlike(shape), F.try_to_date(text, order))


def _serial(text: Column) -> Column:
    days = F.when(text.rlike(r"^[0-9]{1,7}(\.[0-9]*)?$"), F.regexp_extract(text, "^[0-9]+", 0).cast("int"))
    return F.when(days.between(1, LAST_DAY), F.date_add(F.lit(DAY_ZERO).cast("date"), days))


# How each form reads a text: a date from 1900 on, or null where the text is not of that form.
FORMS = {
    "iso": _pattern(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    "day_first": _pattern(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    "month_first": _pattern(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    "serial": _serial,
}


def _readings(text: Column) -> Column:
    def since_1900(date: Column) -> Column:
        return F.when(F.year(date) >= 1900, date)
    return F.struct(*[since_1900(read(strip(text))).alias(form) for form, read in FORMS.items()])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def sender_forms(lines: DataFrame, sender: Sequence[str], dates: Sequence[str]) -> DataFrame:
    """Per sender: `form`, the one in which most of their texts are dates.

    All columns in `dates` count together. Where several forms fit equally many
    texts, but read different dates, the form is ``doubtful``; where they read the
    same ones, it is the first of them. It is null if no text is a date in any form.
    One aggregation that keeps a few counts per sender."""
    read = lines.select(*sender, F.explode(F.array(*[_readings(F.col(d)) for d in dates])).alias("r"))
    fits = {f: F.count(F.col("r")[f]) for f in FORMS}
    differ = {(a, b): F.count_if(~_same(F.col("r")[a], F.col("r")[b])) for a, b in combinations(FORMS, 2)}
    counts = read.groupBy(*sender).agg(*[c.alias(f) for f, c in fits.items()], *[c.alias(f"{a}/{b}") for (a, b), c in differ.items()])
    most = F.greatest(*[F.col(f) for f in FORMS])
    unclear = reduce(Column.__or__, [(F.col(a) == most) & (F.col(b) == most) & (F.col(f"`{a}/{b}`") > 0) for a, b in differ])
    first = F.coalesce(*[F.when(F.col(f) == most, F.lit(f)) for f in FORMS])
    return counts.select(*sender, F.when(most > 0, F.when(unclear, F.lit(DOUBTFUL)).otherwise(first)).alias("form"))


def read_dates(lines: DataFrame, sender: Sequence[str], dates: Sequence[str], forms: DataFrame | None = None) -> DataFrame:
    """`lines` with the text columns `dates` as dates, and `form`, the form of their sender.

    `forms` is what ``sender_forms`` gave for these lines, if it is known already.

    Texts that are no date in that form are null, as are all dates of a doubtful
    sender. Null is a value like any other in the columns that name the sender."""
    forms = (forms or sender_forms(lines, sender, dates)).withColumnsRenamed({s: f"_{s}" for s in sender})
    of_sender = reduce(Column.__and__, [_same(F.col(s), F.col(f"_{s}")) for s in sender])
    joined = lines.join(broadcast_if_small(forms), of_sender, "left").drop(*[f"_{s}" for s in sender])

    def chosen(text: Column) -> Column:
        r = _readings(text)
        return F.coalesce(*[F.when(F.col("form") == f, r[f]) for f in FORMS])
    return joined.withColumns({d: chosen(F.col(d)) for d in dates})
