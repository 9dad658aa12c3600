"""Rate-card reshaping: from a long table of sheet cells to allowed prices.

A rate card is a spreadsheet grid kept as one row per non-blank cell
(``file_id, sheet_no, row_no, col_no, cell_text, cell_num``).  Each sheet has
title rows above a header row, found by a cell containing 'promo group'; the
rows below it carry one product-group key each and rate cells in fixed or
header-named columns.  Every function here works on any number of sheets at
once, keyed by ``(file_id, sheet_no)``, so one job can normalise a whole
folder of cards.  Nothing is collected: rows are grouped per sheet row or per
key, and the only lists built are the allowed rates of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.cells import cell_first_number, cell_numbers, cell_tokens
from pricewise.functions.text import PERIODS, quarter_from_name, quarter_label, strip

SHEET = ["file_id", "sheet_no"]
HEADER_KEYWORD = "promo group"
# The period and mechanic rules look for the header in rows and columns 1-29.
HEADER_WINDOW = 29
# The single-rate rules read the quarter from the top-left 15 x 15 cells.
CORNER = 15


def _letters_to_col(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


# Rate columns of the period rules, per period, in the order rates are listed.
PERIOD_LAYOUT = {
    "Weekly": ["AJ", "L", "V", "X"],
    "Bi-weekly": ["J", "N"],
    "Tri-weekly": ["J", "N"],
    "Monthly": ["H", "AA"],
}

# Rate columns of the mechanic rules, per mechanic and period.
MECHANIC_LAYOUT = {
    ("PO", "Weekly"): ["K", "Y", "S", "AA"],
    ("PO", "Bi-weekly"): ["I", "S"],
    ("PO", "Tri-weekly"): ["I", "S"],
    ("PO", "Monthly"): ["G", "S"],
    ("LAKSUE", "Weekly"): ["Q"],
    ("LAKSUE", "Bi-weekly"): ["Q"],
    ("LAKSUE", "Tri-weekly"): ["Q"],
    ("LAKSUE", "Monthly"): ["Q"],
}

# The written procedure keys the card on column B.
MANUAL_KEY_COLUMN = "B"


def _layout_map(entries: dict) -> tuple[Column, list[int]]:
    """A literal map from column number to the (mechanic, period, rank) slots
    it feeds, so the layout is applied by expression instead of a join."""
    by_col: dict[int, list] = {}
    for (mechanic, period), letters in entries.items():
        for rank, letter in enumerate(letters):
            by_col.setdefault(_letters_to_col(letter), []).append((mechanic, period, rank))
    kv = []
    for col_no, slots in sorted(by_col.items()):
        kv.append(F.lit(col_no))
        kv.append(F.array(*[F.struct(F.lit(m).cast("string").alias("promo_type"),
                                     F.lit(p).alias("period"), F.lit(r).alias("col_rank"))
                            for m, p, r in slots]))
    return F.create_map(*kv), sorted(by_col)


def _period_slots() -> tuple[Column, list[int]]:
    return _layout_map({(None, p): cols for p, cols in PERIOD_LAYOUT.items()})


def header_rows(cells: DataFrame) -> DataFrame:
    """Per sheet: the first row with a 'promo group' cell within rows and
    columns 1-29 (``windowed``), and anywhere on the sheet (``anywhere``)."""
    hit = F.lower(F.col("cell_text")).contains(HEADER_KEYWORD)
    in_window = F.col("row_no").between(1, HEADER_WINDOW) & F.col("col_no").between(1, HEADER_WINDOW)
    return cells.groupBy(*SHEET).agg(
        F.min(F.when(hit & in_window, F.col("row_no"))).alias("windowed"),
        F.min(F.when(hit, F.col("row_no"))).alias("anywhere"))


def locate_columns(cells: DataFrame, header: str = "windowed") -> DataFrame:
    """Per sheet with a header row, the key, period and rate columns named in it.

    ``key_last`` and ``period_last`` follow the period rules (last match of a
    'promo group' or 'ppg' header, last 'period' header); ``key_first``,
    ``monthly``, ``bwtri`` and ``wk`` the first header containing the word."""
    h = (header_rows(cells).filter(F.col(header).isNotNull())
         .select(*SHEET, F.col(header).alias("header_row")))
    low = F.lower(strip(F.col("cell_text")))

    def first(word: str) -> Column:
        return F.min(F.when(low.contains(word), F.col("col_no")))

    found = (cells.join(h, SHEET).filter(F.col("row_no") == F.col("header_row"))
             .groupBy(*SHEET, "header_row").agg(
                 F.max(F.when(low.contains(HEADER_KEYWORD) | (low == "ppg"), F.col("col_no"))).alias("key_last"),
                 F.max(F.when(low == "period", F.col("col_no"))).alias("period_last"),
                 first(HEADER_KEYWORD).alias("key_first"),
                 first("monthly").alias("monthly"),
                 first("bw/tri").alias("bwtri"),
                 first("wk").alias("wk")))
    return found


def keyed_rows(cells: DataFrame, located: DataFrame, key: str,
               period: str | None = None) -> DataFrame:
    """Rows below each sheet's header whose key cell is non-blank once stripped.

    ``key`` and ``period`` name columns of ``located`` holding the key and
    period column numbers.  Rows without a key cell (continuation rows) are
    left out, never filled from above.  ``strict`` is false for the keys
    'nan' and 'note'."""
    loc = located.select(*SHEET, "header_row", F.col(key).alias("_key_col"),
                         (F.col(period) if period else F.lit(None).cast("int")).alias("_period_col"))
    loc = loc.filter(F.col("_key_col").isNotNull())
    below = cells.join(loc, SHEET).filter(F.col("row_no") > F.col("header_row"))
    below = below.filter((F.col("col_no") == F.col("_key_col")) | (F.col("col_no") == F.col("_period_col")))
    is_key = F.col("col_no") == F.col("_key_col")
    is_period = F.col("col_no") == F.col("_period_col")
    rows = below.groupBy(*SHEET, "row_no").agg(
        F.max(F.when(is_key, F.col("cell_text"))).alias("_key_text"),
        F.max(F.when(is_period, F.col("cell_text"))).alias("period_text"),
        F.max(F.when(is_period, F.col("cell_num"))).alias("period_num"))
    pg = strip(F.col("_key_text"))
    return (rows.withColumn("product_group", pg).filter(F.col("product_group") != "")
            .withColumn("strict", ~F.lower(F.col("product_group")).isin("nan", "note"))
            .drop("_key_text"))


def card_rows(cells: DataFrame) -> DataFrame:
    """Keyed data rows of each sheet (first 'promo group' column as key)."""
    return keyed_rows(cells, locate_columns(cells), "key_first").select(
        *SHEET, "row_no", "product_group", "strict")


def row_feeds(period_text: Column, period_num: Column, period: Column) -> Column:
    """Whether a card row may feed ``period``: a blank or numeric-zero period
    cell feeds every period, any other text only the period of that name."""
    scope = strip(period_text)
    return F.when(scope.isNull() | (scope == "") | (period_num == 0), F.lit(True)).otherwise(
        scope == period)


def scope_row_period(cells: DataFrame) -> DataFrame:
    """For each keyed row of a sheet with a Period column, which periods it feeds."""
    located = locate_columns(cells).filter(F.col("period_last").isNotNull())
    rows = keyed_rows(cells, located, "key_first", "period_last")
    return (rows.withColumn("period", F.explode(F.array(*[F.lit(p) for p in PERIODS])))
            .select(*SHEET, "row_no", "period",
                    row_feeds(F.col("period_text"), F.col("period_num"), F.col("period")).alias("feeds")))


def last_row_wins(cells: DataFrame) -> DataFrame:
    """For every key of a sheet, its bottom row (even with blank rates) and
    how many rows carry it."""
    return (card_rows(cells).groupBy(*SHEET, "product_group")
            .agg(F.max("row_no").alias("row_no"), F.count(F.lit(1)).alias("rows")))


def card_key_counts(cells: DataFrame) -> DataFrame:
    """Per sheet with a header: keyed rows, distinct keys, keys on several rows."""
    per_key = card_rows(cells).groupBy(*SHEET, "product_group").agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.groupBy(*SHEET).agg(
        F.sum("n").cast("bigint").alias("keyed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"))
    sheets = header_rows(cells).filter(F.col("windowed").isNotNull()).select(*SHEET)
    return sheets.join(counts, SHEET, "left").fillna(0, ["keyed_rows", "distinct_keys", "repeated_keys"])


def _period_tokens(cells: DataFrame) -> DataFrame:
    """Tokens of every cell in a period-layout column, one row per token and
    period slot, with the position needed to keep the listed order."""
    slots, cols = _period_slots()
    return (cells.filter(F.col("col_no").isin(cols))
            .select(*SHEET, "row_no", F.explode(slots[F.col("col_no")]).alias("slot"),
                    cell_tokens(F.col("cell_text"), F.col("cell_num")).alias("_tokens"))
            .select(*SHEET, "row_no", F.col("slot.period").alias("period"),
                    F.col("slot.col_rank").alias("col_rank"),
                    F.posexplode("_tokens").alias("pos", "token")))


def _ordered(items: Column, field: str) -> Column:
    """Sort collected structs by their leading ordering fields and keep one field."""
    return F.transform(F.sort_array(items), lambda x: x[field])


def rate_index_by_period(cells: DataFrame) -> DataFrame:
    """Allowed rate tokens per sheet, product group and period (period rules).

    The key is the last 'promo group'/'ppg' header column; a row whose Period
    cell names a period feeds only that period.  Rates run in sheet-row, then
    layout-column, then in-cell order; repeated keys accumulate."""
    located = locate_columns(cells)
    rows = keyed_rows(cells, located, "key_last", "period_last")
    tokens = _period_tokens(cells)
    joined = rows.join(tokens, [*SHEET, "row_no"]).filter(
        row_feeds(F.col("period_text"), F.col("period_num"), F.col("period")))
    return (joined.groupBy(*SHEET, "product_group", "period")
            .agg(_ordered(F.collect_list(F.struct("row_no", "col_rank", "pos", "token")), "token")
                 .alias("rates")))


def manual_index(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Card as the written procedure reads it: keys from column B below the
    header, and per key and period the tokens of the period layout over all
    of the key's rows (no Period-column scope).  Returns (keys, index)."""
    located = locate_columns(cells).withColumn("_b", F.lit(_letters_to_col(MANUAL_KEY_COLUMN)))
    rows = keyed_rows(cells, located, "_b")
    keys = rows.select(*SHEET, "product_group").distinct()
    tokens = _period_tokens(cells)
    index = (rows.join(tokens, [*SHEET, "row_no"])
             .groupBy(*SHEET, "product_group", "period")
             .agg(_ordered(F.collect_list(F.struct("row_no", "col_rank", "pos", "token")), "token")
                  .alias("rates")))
    return keys, index


def rate_index_by_mechanic(cells: DataFrame) -> DataFrame:
    """Numeric rate lists per sheet, product group, mechanic and period
    (mechanic rules).  Only the bottom row of a repeated key counts."""
    located = locate_columns(cells)
    rows = keyed_rows(cells, located, "key_first")
    winners = rows.groupBy(*SHEET, "product_group").agg(F.max("row_no").alias("row_no"))
    slots, cols = _layout_map(MECHANIC_LAYOUT)
    nums = (cells.filter(F.col("col_no").isin(cols))
            .select(*SHEET, "row_no", F.explode(slots[F.col("col_no")]).alias("slot"),
                    cell_numbers(F.col("cell_text")).alias("_nums"))
            .select(*SHEET, "row_no", "slot.promo_type", "slot.period", "slot.col_rank",
                    F.posexplode("_nums").alias("pos", "rate")))
    return (winners.join(nums, [*SHEET, "row_no"])
            .groupBy(*SHEET, "product_group", "promo_type", "period")
            .agg(_ordered(F.collect_list(F.struct("col_rank", "pos", "rate")), "rate").alias("rates")))


def corner_text(cells: DataFrame) -> DataFrame:
    """Per sheet, the cells of its top-left corner joined row by row with single
    spaces, a blank cell written 'nan'.  The corner has 15 rows and columns, but
    ends at the last row and column that the sheet uses anywhere."""
    row, col = F.col("row_no"), F.col("col_no")
    inside = row.between(1, CORNER) & col.between(1, CORNER)
    at = ((row - 1) * CORNER + col - 1).cast("int")
    grid = cells.groupBy(*SHEET).agg(
        F.map_from_entries(F.collect_list(F.when(inside, F.struct(at, F.col("cell_text"))))).alias("_text"),
        *[F.greatest(F.lit(0), F.least(F.lit(CORNER), F.max(c))).cast("int").alias(n) for c, n in ((row, "_rows"), (col, "_cols"))])
    blank = F.lit("nan")
    texts = F.transform(F.slice(F.sequence(F.lit(0), F.lit(CORNER - 1)), 1, F.col("_rows")), lambda r: F.transform(
        F.slice(F.sequence(F.lit(0), F.lit(CORNER - 1)), 1, F.col("_cols")),
        lambda c: F.coalesce(F.col("_text")[r * CORNER + c], blank)))
    return grid.select(*SHEET, F.array_join(F.flatten(texts), " ").alias("corner"))


def card_quarter(card_sheets: DataFrame, cells: DataFrame, as_of: str) -> DataFrame:
    """Quarter of each sheet under the single-rate rules: the strict quarter in
    the sheet name, else in the corner text, else the quarter of ``as_of``."""
    corner = corner_text(cells)
    sheets = card_sheets.dropDuplicates(SHEET).join(corner, SHEET, "left")
    by_name = quarter_from_name(F.col("sheet_name"), strict=True)
    by_cells = quarter_from_name(F.coalesce(F.col("corner"), F.lit("")), strict=True)
    fallback = quarter_label(F.to_date(F.lit(as_of)), "_")
    return sheets.select(
        *SHEET,
        F.coalesce(by_name, by_cells, fallback).alias("quarter"),
        F.when(by_name.isNotNull(), F.lit("name")).when(by_cells.isNotNull(), F.lit("cells"))
        .otherwise(F.lit("as_of")).alias("source"))


def rate_lookup_by_header(cells: DataFrame, card_sheets: DataFrame, as_of: str) -> DataFrame:
    """Single-rate records per sheet row and located column (single-rate rules).

    Columns are the first headers containing 'Promo Group', 'Monthly',
    'BW/TRI' and 'WK' on the first header row anywhere on the sheet; BW/TRI
    rates serve both Bi-weekly and Tri-weekly.  Repeated keys repeat records."""
    located = locate_columns(cells, header="anywhere")
    rows = keyed_rows(cells, located, "key_first").filter("strict")
    loc = located.select(*SHEET, "monthly", "bwtri", "wk")
    c = F.col("col_no")

    def when_col(name: str, periods: list[str]) -> Column:
        return F.when(c == F.col(name), F.array(*[F.lit(p) for p in periods])).otherwise(
            F.array().cast("array<string>"))

    periods = F.concat(when_col("monthly", ["Monthly"]),
                       when_col("bwtri", ["Bi-weekly", "Tri-weekly"]),
                       when_col("wk", ["Weekly"]))
    rated = (cells.join(loc, SHEET)
             .filter((c == F.col("monthly")) | (c == F.col("bwtri")) | (c == F.col("wk")))
             .select(*SHEET, "row_no", periods.alias("_periods"),
                     cell_first_number(F.col("cell_text"), F.col("cell_num")).alias("rate"))
             .filter(F.col("rate").isNotNull()))
    quarter = card_quarter(card_sheets, cells, as_of).select(*SHEET, F.col("quarter").alias("card_quarter"))
    return (rows.join(rated, [*SHEET, "row_no"])
            .select(*SHEET, "product_group", F.explode("_periods").alias("period"), "rate", "row_no")
            .join(quarter, SHEET, "left")
            .select(*SHEET, "product_group", "period", "rate", "card_quarter", "row_no"))


def card_usability(cells: DataFrame, card_sheets: DataFrame, as_of: str) -> DataFrame:
    """Per sheet: header found, key column found, count of usable single rates."""
    headers = header_rows(cells).select(*SHEET, F.col("windowed").isNotNull().alias("has_header"))
    keys = locate_columns(cells).select(*SHEET, F.col("key_first").isNotNull().alias("has_key"))
    rates = (rate_lookup_by_header(cells, card_sheets, as_of).groupBy(*SHEET)
             .agg(F.count(F.lit(1)).alias("usable_rates")))
    out = (card_sheets.select(*SHEET).dropDuplicates(SHEET)
           .join(headers, SHEET, "left").join(keys, SHEET, "left").join(rates, SHEET, "left"))
    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    has_key = F.coalesce(F.col("has_key"), F.lit(False))
    usable = F.when(has_header & has_key, F.coalesce(F.col("usable_rates"), F.lit(0))).otherwise(0)
    return out.select(*SHEET, has_header.alias("has_header"), has_key.alias("has_key"),
                      usable.cast("bigint").alias("usable_rates"),
                      (has_header & has_key & (usable > 0)).alias("passed"))
