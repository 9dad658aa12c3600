"""The audit pipelines: promotion lines judged against one rate-card sheet.

Four rule profiles share the same operators:

* ``by_period``   - listed price, fixed period columns, any rate within tolerance;
* ``by_mechanic`` - description price first, columns per mechanic and period,
                    bottom row of a repeated key wins;
* ``single_rate`` - one sales organisation, rate columns found by header text,
                    one output row per matching rate, other quarters flagged;
* ``manual``      - the written procedure: key presence first, then whether
                    the rate list contains the price exactly.

Every plan is lazy.  Filters on raw columns are applied before the source
rows are de-duplicated, so the category and quarter range reach the Parquet
scan.  The card side is reshaped per key, checked for size and broadcast, so
the promotion lines are never shuffled for the lookup; a card too large for a
broadcast falls back to a shuffled join, where adaptive execution splits the
hot product group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.cells import format_numbers, format_rates, has_match, has_number_match
from pricewise.functions.text import (
    QUARTER_LOOSE, quarter_bounds, quarter_from_name, quarter_label, strip,
)
from pricewise.operators import ratecard as rc
from pricewise.operators import verdicts as v
from pricewise.operators.features import with_features
from pricewise.session import BROADCAST_MAX_ROWS, broadcast_if_small
from pricewise.sources.catalog import is_card_workbook, is_input_file
from pricewise.sources.exports import clean_lines
from pricewise.sources.tables import Tables

TOLERANCE = 0.5
DEFAULT_SALES_ORG = "4100"

AUDIT_LINE_COLUMNS = ["file_id", "row_no", "sales_org", "category", "customer", "brand",
                      "product_group", "instore_start", "instore_end", "description",
                      "listed_price"]


# Landed columns that no rule reads.
PASSED_THROUGH = ["promo_id", "investment", "planned_units", "actual_units", "funding_type",
                  "promo_status", "store_cluster"]
# What an export gets back: its own columns, then the audit's findings.
ANNOTATED_COLUMNS = ["file_id", "row_no", "promo_id", "sales_org", "category", "customer", "brand",
                     "product_group", "instore_start", "instore_end", "description", "rsp_promo",
                     "wprm", "investment", "planned_units", "actual_units", "funding_type",
                     "promo_status", "store_cluster"]
PERIOD_FINDINGS = ["promo_type", "final_rsp", "duration_days", "period", "quarter_year",
                   "rate_number", "justification"]

# A lookup built from one card sheet has at most this many rows per cell of
# the sheet (a keyed row feeds at most four periods under two mechanics).
LOOKUP_ROWS_PER_CELL = 8
# Largest total cell text of a sheet whose lookups are broadcast.
BROADCAST_MAX_TEXT_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class CardSheet:
    """One rate-card sheet chosen for an audit, with the size of its cells
    and the quarter its name or top-left corner states (single-rate rules)."""

    file_id: int
    sheet_no: int
    file_name: str
    sheet_name: str
    quarter_loose: str | None
    quarter_strict: str | None
    cell_count: int = 0
    text_bytes: int = 0
    stated_quarter: str | None = None
    windowed_header: bool = True

    def require_windowed_header(self) -> None:
        """The period, mechanic and manual rules look for the header in rows
        and columns 1-29 only; fail clearly when this sheet has none there."""
        if not self.windowed_header:
            raise ValueError(f"sheet {self.sheet_name!r} has no 'promo group' header in rows and "
                             "columns 1-29")

    def cells(self, tables: Tables) -> DataFrame:
        """The sheet's cells; the two equalities reach the Parquet scan."""
        return tables.card_cells.filter(
            (F.col("file_id") == F.lit(self.file_id)) & (F.col("sheet_no") == F.lit(self.sheet_no)))

    def sheets(self, tables: Tables) -> DataFrame:
        return tables.card_sheets.filter(
            (F.col("file_id") == F.lit(self.file_id)) & (F.col("sheet_no") == F.lit(self.sheet_no)))

    def broadcast(self, lookup: DataFrame) -> DataFrame:
        """Hint a broadcast of a lookup built from this sheet when the sheet's
        measured size bounds it: rows by ``LOOKUP_ROWS_PER_CELL`` per cell,
        bytes by the sheet's cell text.  A larger card is joined by shuffle."""
        small = (self.cell_count * LOOKUP_ROWS_PER_CELL <= BROADCAST_MAX_ROWS
                 and self.text_bytes <= BROADCAST_MAX_TEXT_BYTES)
        return F.broadcast(lookup) if small else lookup


def card_sheet_candidates(tables: Tables) -> DataFrame:
    """Sheets of rate-card workbooks whose header can be found anywhere, with
    their quarters and cell sizes; sheets with the header in rows and columns
    1-29 first, then the latest loose quarter.  One aggregation
    over the cells gives the header rows and sizes together."""
    files = tables.workbook_files.filter(
        is_input_file(F.col("file_name")) & is_card_workbook(F.col("file_name"))
    ).select("file_id", "file_name")
    cells = tables.card_cells
    stats = (rc.header_rows(cells).filter(F.col("anywhere").isNotNull())
             .select(*rc.SHEET, F.col("windowed").isNotNull().alias("windowed_header"))
             .join(cells.groupBy(*rc.SHEET).agg(
                 F.count(F.lit(1)).alias("cell_count"),
                 F.coalesce(F.sum(F.length("cell_text")), F.lit(0)).alias("text_bytes")), rc.SHEET)
             .join(rc.corner_text(cells), rc.SHEET, "left"))
    name = F.col("sheet_name")
    stated = F.coalesce(quarter_from_name(name, strict=True),
                        quarter_from_name(F.coalesce(F.col("corner"), F.lit("")), strict=True))
    return (tables.card_sheets.dropDuplicates(rc.SHEET).join(files, "file_id").join(stats, rc.SHEET)
            .select("file_id", "sheet_no", "file_name", "sheet_name",
                    quarter_from_name(name).alias("quarter_loose"),
                    quarter_from_name(name, strict=True).alias("quarter_strict"),
                    "cell_count", "text_bytes", stated.alias("stated_quarter"), "windowed_header",
                    F.regexp_extract(name, QUARTER_LOOSE, 2).alias("_y"),
                    F.regexp_extract(name, QUARTER_LOOSE, 1).alias("_q"))
            .orderBy(F.desc("windowed_header"), F.col("quarter_loose").isNull(), F.desc("_y"),
                     F.desc("_q"), F.desc("file_id"), F.asc("sheet_no")))


def choose_card_sheet(tables: Tables, file_id: int | None = None,
                      sheet_no: int | None = None, category: str | None = None) -> CardSheet:
    """The sheet to audit against: the given one, else a usable card sheet.

    With ``category`` the sheet whose quarter holds the most lines of that
    category wins (one partial aggregation over two columns of the lines,
    at most one row per quarter); otherwise, and on ties, the latest
    quarter.  Only the chosen catalogue row reaches the driver."""
    cands = card_sheet_candidates(tables)
    if file_id is not None:
        cands = cands.filter(F.col("file_id") == file_id)
    if sheet_no is not None:
        cands = cands.filter(F.col("sheet_no") == sheet_no)
    if category is not None:
        per_quarter = (tables.promo_lines.filter(category_scope(category))
                       .groupBy(quarter_label(F.col("instore_start")).alias("quarter_loose"))
                       .agg(F.count(F.lit(1)).alias("_lines")))
        cands = (cands.join(per_quarter, "quarter_loose", "left")
                 .orderBy(F.desc("windowed_header"), F.desc_nulls_last("_lines"),
                          F.col("quarter_loose").isNull(), F.desc("_y"),
                          F.desc("_q"), F.desc("file_id"), F.asc("sheet_no")))
    row = cands.first()
    if row is None:
        raise ValueError("no rate-card sheet with a findable header")
    return CardSheet(row.file_id, row.sheet_no, row.file_name, row.sheet_name,
                     row.quarter_loose, row.quarter_strict, int(row.cell_count),
                     int(row.text_bytes), row.stated_quarter, bool(row.windowed_header))


def next_card_sheet(tables: Tables, card: CardSheet) -> CardSheet:
    """The usable sheet of the same workbook for the next later quarter, else for the
    one before, else `card` itself.  Of sheets for one quarter the first counts."""
    quarter = F.concat("_y", "_q").cast("int")
    now = F.lit(int(card.quarter_loose[-4:] + card.quarter_loose[1]) if card.quarter_loose else None).cast("int")
    row = (card_sheet_candidates(tables)
           .filter((F.col("file_id") == card.file_id) & F.col("windowed_header") & F.col("quarter_loose").isNotNull() & (quarter != now))
           .orderBy(quarter < now, F.abs(quarter - now), "sheet_no").first())
    return card if row is None else choose_card_sheet(tables, row.file_id, row.sheet_no)


def category_scope(category: str) -> Column:
    """Stripped category equals the configured one (case-sensitive)."""
    return strip(F.col("category")) == category


def sales_org_scope(sales_org: str) -> Column:
    return strip(F.col("sales_org")) == sales_org


def quarter_scope(quarter: str | None) -> Column | None:
    """Lines starting within a 'Q<n> <yyyy>' quarter, as a range on the raw
    start timestamp so that it reaches the scan.  None applies no filter; a
    quarter outside 1-4 keeps nothing."""
    if quarter is None:
        return None
    try:
        lo, hi = quarter_bounds(quarter)
    except ValueError:
        return F.lit(False)
    s = F.col("instore_start")
    return (s >= F.expr(f"TIMESTAMP_NTZ '{lo} 00:00:00'")) & (s < F.expr(f"TIMESTAMP_NTZ '{hi} 00:00:00'"))


def all_of(*conds: Column | None) -> Column | None:
    """Conjunction of the given conditions, skipping absent ones."""
    out = None
    for c in conds:
        if c is not None:
            out = c if out is None else out & c
    return out


def audit_lines(tables: Tables, where: Column | None, carried: Sequence[str] = ()) -> DataFrame:
    """Distinct in-scope source rows of valid exports with all features, and
    the ``carried`` columns as they landed.

    Copies are removed first, on the pruned raw columns, so the regular
    expressions of the features run once per source row in the parallel
    stage after the shuffle."""
    return with_features(clean_lines(tables.promo_lines, tables.workbook_files,
                                     [*AUDIT_LINE_COLUMNS, *carried], where))


def period_lookup(cells: DataFrame) -> DataFrame:
    """Period index keyed for the line join: (pg_key, period) -> rates."""
    return rc.rate_index_by_period(cells).select(
        F.col("product_group").alias("pg_key"), "period", "rates")


def mechanic_lookup(cells: DataFrame) -> DataFrame:
    return rc.rate_index_by_mechanic(cells).select(
        F.col("product_group").alias("pg_key"), "promo_type", "period", "rates")


def manual_lookup(cells: DataFrame) -> DataFrame:
    """Column-B keys with, per key, a map from period to its rate tokens.
    Every key has a row, so a join also tells whether the key is present."""
    keys, index = rc.manual_index(cells)
    entry = F.when(F.col("period").isNotNull(), F.struct("period", "rates"))
    return (keys.join(index, [*rc.SHEET, "product_group"], "left")
            .groupBy(F.col("product_group").alias("pg_key"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias("rates_by_period")))


def single_rate_lookup(cells: DataFrame, sheets: DataFrame, as_of: str) -> DataFrame:
    return rc.rate_lookup_by_header(cells, sheets, as_of).select(
        F.col("product_group").alias("pg_key"), F.col("period").alias("period_elapsed"), "rate")


def card_quarter_of(card: CardSheet, as_of: str) -> str:
    """Quarter of the chosen sheet under the single-rate rules: the one its
    name or corner states, else the calendar quarter of ``as_of``."""
    if card.stated_quarter:
        return card.stated_quarter
    year, month = int(as_of[:4]), int(as_of[5:7])
    return f"Q{(month - 1) // 3 + 1}_{year}"


def judge_by_period(lines: DataFrame, lookup: DataFrame, tolerance: float) -> DataFrame:
    """Attach the period index and the four-way verdict to featured lines.
    ``lookup`` carries its own broadcast hint where its size is bounded."""
    j = lines.join(lookup, ["pg_key", "period"], "left")
    final = F.col("listed")
    rate_number = format_rates(F.col("rates"))
    return (j.withColumn("final_rsp", final)
            .withColumn("rate_number", rate_number)
            .withColumn("justification", v.four_way(
                rate_number.isNotNull(), final, has_match(F.col("rates"), final, tolerance))))


def audit_by_period(tables: Tables, card: CardSheet, category: str,
                    tolerance: float = TOLERANCE, quarter_filter: bool = True,
                    carried: Sequence[str] = ()) -> DataFrame:
    """Period rules: listed price against the fixed period columns of one sheet."""
    card.require_windowed_header()
    where = all_of(category_scope(category),
                 quarter_scope(card.quarter_loose) if quarter_filter else None)
    lines = audit_lines(tables, where, carried)
    return judge_by_period(lines, card.broadcast(period_lookup(card.cells(tables))), tolerance).withColumnRenamed(
        "quarter", "quarter_year")


def audit_by_mechanic(tables: Tables, card: CardSheet, category: str,
                      tolerance: float = TOLERANCE, quarter_filter: bool = True) -> DataFrame:
    """Mechanic rules: description price first, rates per mechanic and period."""
    card.require_windowed_header()
    where = all_of(category_scope(category),
                 quarter_scope(card.quarter_loose) if quarter_filter else None)
    lines = audit_lines(tables, where)
    j = lines.join(card.broadcast(mechanic_lookup(card.cells(tables))),
                   ["pg_key", "promo_type", "period"], "left")
    final = F.col("description_first")
    rate_number = format_numbers(F.col("rates"))
    return (j.withColumn("price_from_desc", F.col("desc_price"))
            .withColumn("final_rsp", final)
            .withColumn("rate_number", rate_number)
            .withColumn("justification", v.four_way(
                rate_number.isNotNull(), final, has_number_match(F.col("rates"), final, tolerance)))
            .withColumnRenamed("quarter", "quarter_year"))


def audit_single_rate(tables: Tables, card: CardSheet, as_of: str,
                      sales_org: str | None = DEFAULT_SALES_ORG,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """Single-rate rules: every line of one sales organisation joined to all
    rate records of its key and period; lines of other quarters are kept and
    flagged.  ``sales_org=None`` applies no scope."""
    lines = audit_lines(tables, sales_org_scope(sales_org) if sales_org is not None else None)
    quarter = card_quarter_of(card, as_of)
    lookup = single_rate_lookup(card.cells(tables), card.sheets(tables), as_of)
    j = lines.join(card.broadcast(lookup), ["pg_key", "period_elapsed"], "left")
    final = F.col("positive_first")
    return (j.withColumn("promo_type", F.coalesce(F.col("promo_type"), F.lit("")))
            .withColumn("promotion_price", F.col("marker_price"))
            .withColumn("daterange_days", F.col("elapsed_days"))
            .withColumn("final_rsp", final)
            .withColumn("quarter_year", F.col("quarter_us"))
            .withColumn("fw_rate_number", F.col("rate"))
            .withColumn("rate_card_source", F.lit(quarter))
            .withColumn("sales_org", strip(F.col("sales_org")))
            .withColumn("justification", v.five_way(
                F.col("rate"), final, F.col("quarter_us"), F.lit(quarter), tolerance))
            .drop("period", "quarter").withColumnRenamed("period_elapsed", "period"))


def judge_manual(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    j = lines.join(lookup, "pg_key", "left")
    tokens = F.when(F.col("period").isNotNull(), F.col("rates_by_period")[F.col("period")])
    final = F.col("_manual_price")
    contains = F.coalesce(F.exists(tokens, lambda t: F.coalesce(t["num"] == final, F.lit(False))),
                          F.lit(False))
    has_tokens = F.coalesce(F.size(tokens) > 0, F.lit(False))
    return (j.withColumn("rate_number", format_rates(tokens))
            .withColumn("justification", v.manual(
                F.col("rates_by_period").isNotNull(), final, has_tokens, contains)))


def audit_manual(tables: Tables, card: CardSheet, category: str,
                 quarter_filter: bool = True) -> DataFrame:
    """Written procedure: column-B key presence, then exact containment of
    the positive listed price (else the description price)."""
    card.require_windowed_header()
    where = all_of(category_scope(category),
                 quarter_scope(card.quarter_loose) if quarter_filter else None)
    lines = audit_lines(tables, where).withColumn(
        "_manual_price", F.when(F.col("listed") > 0, F.col("listed")).otherwise(F.col("desc_price")))
    return (judge_manual(lines, card.broadcast(manual_lookup(card.cells(tables))))
            .withColumn("final_rsp", F.col("_manual_price"))
            .withColumnRenamed("quarter", "quarter_year"))


def audit_all_quarters(tables: Tables, workbook_id: int, category: str,
                       tolerance: float = TOLERANCE, carried: Sequence[str] = ()) -> DataFrame:
    """Period rules, each line against the lowest-numbered sheet of one
    workbook whose loose quarter equals the quarter the line starts in."""
    cells = tables.card_cells.filter(F.col("file_id") == F.lit(workbook_id))
    sheets = (tables.card_sheets.filter(F.col("file_id") == F.lit(workbook_id))
              .select("sheet_no", quarter_from_name(F.col("sheet_name")).alias("quarter"))
              .filter(F.col("quarter").isNotNull())
              .groupBy("quarter").agg(F.min("sheet_no").alias("card_sheet")))
    index = rc.rate_index_by_period(cells).select(
        F.col("sheet_no").alias("card_sheet"), F.col("product_group").alias("pg_key"), "period", "rates")
    lines = audit_lines(tables, category_scope(category), carried)
    j = (lines.join(broadcast_if_small(sheets), "quarter", "left")
         .join(broadcast_if_small(index), ["card_sheet", "pg_key", "period"], "left"))
    final = F.col("listed")
    rate_number = format_rates(F.col("rates"))
    verdict = F.when(F.col("card_sheet").isNull(), F.lit(v.NO_RATE)).otherwise(v.four_way(
        rate_number.isNotNull(), final, has_match(F.col("rates"), final, tolerance)))
    return (j.withColumn("final_rsp", final).withColumn("rate_number", rate_number)
            .withColumn("justification", verdict).withColumnRenamed("quarter", "quarter_year"))


def card_revision_impact(tables: Tables, card: CardSheet, revised: CardSheet, category: str,
                         tolerance: float = TOLERANCE) -> DataFrame:
    """Per customer, how the verdicts of the period audit would change with a revised
    sheet: lines and investment for each pair of verdicts, unchanged ones included.
    Both sheets judge the same lines, in one pass over them."""
    card.require_windowed_header()
    revised.require_windowed_header()
    judged = audit_lines(tables, all_of(category_scope(category), quarter_scope(card.quarter_loose)), ["investment"])
    for sheet, verdict in ((card, "verdict_before"), (revised, "verdict_after")):
        judged = (judge_by_period(judged, sheet.broadcast(period_lookup(sheet.cells(tables))), tolerance)
                  .withColumnRenamed("justification", verdict).drop("rates", "rate_number", "final_rsp"))
    invested = F.sum(F.when(~F.isnan("investment"), F.col("investment")))
    return judged.groupBy("customer", "verdict_before", "verdict_after").agg(
        F.count("*").alias("lines"), F.coalesce(invested, F.lit(0.0)).alias("investment"))


def annotated_exports(tables: Tables, card: CardSheet, category: str,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """The audited lines as they landed, without the noise columns, and the
    findings of the period audit beside them.  ``rsp_promo`` holds the price
    after the alias; where it came from ``wprm``, that column is null."""
    detail = audit_by_period(tables, card, category, tolerance,
                             carried=[*PASSED_THROUGH, "wprm", "listed_from_rsp"])
    return (detail.withColumn("rsp_promo", F.col("listed_price"))
            .withColumn("wprm", F.when(F.col("listed_from_rsp"), F.col("wprm")))
            .select(*ANNOTATED_COLUMNS, *PERIOD_FINDINGS))


def profile_disagreement(tables: Tables, card: CardSheet, category: str, as_of: str,
                         tolerance: float = TOLERANCE) -> DataFrame:
    """All four profiles on the same lines and sheet, in one pass over the
    lines: four broadcast lookups side by side, no quarter or sales-org
    filter, category scope for the three category profiles.  Lines where two
    known verdicts differ are kept."""
    card.require_windowed_header()
    cells = card.cells(tables)
    lines = audit_lines(tables, None).withColumn("_in_cat", F.coalesce(category_scope(category), F.lit(False)))
    # period rules
    a = lines.join(card.broadcast(period_lookup(cells).withColumnRenamed("rates", "rates_a")),
                   ["pg_key", "period"], "left")
    ra = format_rates(F.col("rates_a"))
    a = a.withColumn("_a", v.four_way(ra.isNotNull(), F.col("listed"),
                                      has_match(F.col("rates_a"), F.col("listed"), tolerance)))
    # mechanic rules
    b = a.join(card.broadcast(mechanic_lookup(cells).withColumnRenamed("rates", "rates_b")),
               ["pg_key", "promo_type", "period"], "left")
    rb = format_numbers(F.col("rates_b"))
    b = b.withColumn("_b", v.four_way(rb.isNotNull(), F.col("description_first"),
                                      has_number_match(F.col("rates_b"), F.col("description_first"), tolerance)))
    # single-rate rules: the first verdict by label of a line's joined rows is
    # 'Comply' when any of its rates is within tolerance, so the records are
    # gathered per key and period instead of multiplying the lines.
    quarter = card_quarter_of(card, as_of)
    rates_c = (single_rate_lookup(cells, card.sheets(tables), as_of)
               .groupBy("pg_key", "period_elapsed").agg(F.collect_list("rate").alias("rates_c")))
    c = b.join(card.broadcast(rates_c), ["pg_key", "period_elapsed"], "left")
    price_c = F.col("positive_first")
    c = c.withColumn("_c", F.when(F.col("rates_c").isNull(), F.lit(v.NO_RATE))
                     .when(price_c.isNull(), F.lit(v.MISSING_PRICE))
                     .when(F.col("quarter_us").isNotNull() & (F.col("quarter_us") != F.lit(quarter)),
                           F.lit(v.QUARTER_MISMATCH))
                     .when(has_number_match(F.col("rates_c"), price_c, tolerance), F.lit(v.COMPLY))
                     .otherwise(F.lit(v.NOT_COMPLY_SINGLE)))
    # written procedure
    d = c.withColumn("_manual_price", F.when(F.col("listed") > 0, F.col("listed")).otherwise(F.col("desc_price")))
    d = judge_manual(d.drop("rate_number", "justification"), card.broadcast(manual_lookup(cells)))
    in_cat = F.col("_in_cat")
    out = d.select(
        "file_id", "row_no",
        F.when(in_cat, v.short_name(F.col("_a"))).alias("by_period"),
        F.when(in_cat, v.short_name(F.col("_b"))).alias("by_mechanic"),
        v.short_name(F.col("_c")).alias("single_rate"),
        F.when(in_cat, v.short_name(F.col("justification"))).alias("manual"))
    known = F.filter(F.array("by_period", "by_mechanic", "single_rate", "manual"), lambda x: x.isNotNull())
    return out.filter(F.size(F.array_distinct(known)) > 1)
