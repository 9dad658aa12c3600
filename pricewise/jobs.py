"""Ready-to-run jobs over the landed tables under one base path.

Each function takes ``(spark, base_dir)`` and returns a DataFrame.  Audits and
ingestion write their tables first and return what reads back.  Run parameters
default to choices derived from the data: the category ``HOME CARE``, the sales
organisation ``4100``, the usable rate-card sheet naming the latest quarter, the
newest valid export.  The library functions they call take every parameter
explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import cells as fc
from pricewise.functions import text as ft
from pricewise.operators import checks as ck
from pricewise.operators import conflicts
from pricewise.operators import features as fe
from pricewise.operators import ratecard as rc
from pricewise.operators import suggestions as sg
from pricewise.operators import summary as sm
from pricewise.operators import verdicts as v
from pricewise.plans import audit as au
from pricewise.plans import reports as rp
from pricewise.plans import runs
from pricewise.session import broadcast_if_small, work_dir
from pricewise.sources import catalog as cat
from pricewise.sources import exports as ex
from pricewise.sources.tables import Tables

CATEGORY = "HOME CARE"
SALES_ORG = au.DEFAULT_SALES_ORG
TOLERANCE = au.TOLERANCE
AS_OF = "2026-07-01 00:00:00"
AS_OF_DATE = AS_OF[:10]
LATE_LAG_DAYS = 2.0
DRILLDOWN_VERDICTS = (v.NOT_COMPLY, v.NO_RATE)

SHEET = rc.SHEET


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _distinct_landed(t: Tables, cols: list[str]) -> DataFrame:
    """Distinct source rows of every landed export, valid or not."""
    return t.promo_lines.select("file_id", "row_no", *cols).dropDuplicates(["file_id", "row_no"])


def _valid_lines(t: Tables, cols=None, where=None) -> DataFrame:
    return ex.clean_lines(t.promo_lines, t.workbook_files, cols or au.AUDIT_LINE_COLUMNS, where)


_CHOSEN: dict[tuple[int, str], au.CardSheet] = {}


def _card(t: Tables) -> au.CardSheet:
    """The default sheet: the usable card sheet covering most lines of the
    category.  Chosen once per session and base path, since the landed
    tables of a run do not change while it runs."""
    key = (id(t.spark), t.base_dir)
    if key not in _CHOSEN:
        _CHOSEN[key] = au.choose_card_sheet(t, category=CATEGORY)
    return _CHOSEN[key]


def _card_workbook_sheets(t: Tables) -> DataFrame:
    files = t.workbook_files.filter(cat.is_card_workbook(F.col("file_name"))).select("file_id")
    return t.card_sheets.dropDuplicates(SHEET).join(files, "file_id")


# ---------------------------------------------------------------- cells

def cell_tokens(spark, base_dir):
    """Every rate cell as ordered number and text tokens (period rules)."""
    return _t(spark, base_dir).card_cells.select(
        *SHEET, "row_no", "col_no", fc.cell_tokens(F.col("cell_text"), F.col("cell_num")).alias("tokens"))


def cell_numbers(spark, base_dir):
    """Every rate cell as the ordered unsigned numbers it holds (mechanic rules)."""
    return _t(spark, base_dir).card_cells.select(
        *SHEET, "row_no", "col_no", fc.cell_numbers(F.col("cell_text")).alias("numbers"))


def cell_first_number(spark, base_dir):
    """Every rate cell as one rate: its value, else the first number unless it says BOGO."""
    return _t(spark, base_dir).card_cells.select(
        *SHEET, "row_no", "col_no", fc.cell_first_number(F.col("cell_text"), F.col("cell_num")).alias("rate"))


def format_rates(spark, base_dir):
    """Every rate cell's tokens printed as the slash-joined text audit outputs show."""
    return _t(spark, base_dir).card_cells.select(
        *SHEET, "row_no", "col_no",
        fc.format_rates(fc.cell_tokens(F.col("cell_text"), F.col("cell_num"))).alias("rate_text"))


def column_ordinal(spark, base_dir):
    """Column number and row number decoded from every cell address."""
    return _t(spark, base_dir).card_cells.select(
        *SHEET, "cell_ref", ft.column_ordinal(F.col("cell_ref")).alias("col"),
        ft.row_ordinal(F.col("cell_ref")).alias("row")).dropDuplicates([*SHEET, "cell_ref"])


# ---------------------------------------------------------------- card shape

def detect_header_row(spark, base_dir):
    """Header row of every sheet, within rows and columns 1-29 and anywhere."""
    return rc.header_rows(_t(spark, base_dir).card_cells)


def locate_columns(spark, base_dir):
    """Key, period and rate columns of every sheet, as each rule profile finds them."""
    return rc.locate_columns(_t(spark, base_dir).card_cells)


def card_rows(spark, base_dir):
    """Keyed data rows below the header of every sheet."""
    return rc.card_rows(_t(spark, base_dir).card_cells)


def scope_row_period(spark, base_dir):
    """Which standard periods each keyed card row may feed, from its Period cell."""
    return rc.scope_row_period(_t(spark, base_dir).card_cells)


def last_row_wins(spark, base_dir):
    """Bottom row of every product-group key on a sheet, with how many rows carry it."""
    return rc.last_row_wins(_t(spark, base_dir).card_cells).select(
        *SHEET, "product_group", "row_no", "rows")


def card_key_counts(spark, base_dir):
    """Keyed rows, distinct keys and repeated keys of every sheet with a header."""
    return rc.card_key_counts(_t(spark, base_dir).card_cells)


def card_quarter(spark, base_dir):
    """Quarter of every rate-card sheet from its name, its corner text or the run date."""
    t = _t(spark, base_dir)
    return rc.card_quarter(_card_workbook_sheets(t), t.card_cells, AS_OF_DATE)


def check_card_usable(spark, base_dir):
    """Whether every rate-card sheet has a header, a key column and usable rates."""
    t = _t(spark, base_dir)
    keep = _card_workbook_sheets(t).select(*SHEET)
    return rc.card_usability(t.card_cells, t.card_sheets, AS_OF_DATE).join(keep, SHEET)


def _require_card(t: Tables, card: au.CardSheet) -> None:
    """Fail early when the chosen sheet has no header or key column."""
    loc = rc.locate_columns(card.cells(t)).first()
    if loc is None or loc.key_last is None:
        raise ValueError(f"sheet {card.sheet_name!r} has no findable header or key column")


def build_rate_index_by_period(spark, base_dir):
    """Write the allowed rate tokens per product group and period of the default sheet."""
    t = _t(spark, base_dir)
    card = _card(t)
    _require_card(t, card)
    return runs.write_whole(rc.rate_index_by_period(card.cells(t)).select("product_group", "period", "rates"),
                            work_dir(spark, "rate-index") + "/by_period")


def build_rate_index_by_mechanic(spark, base_dir):
    """Numeric rates per product group, mechanic and period of the default sheet."""
    t = _t(spark, base_dir)
    card = _card(t)
    _require_card(t, card)
    return rc.rate_index_by_mechanic(card.cells(t)).select("product_group", "promo_type", "period", "rates")


def build_rate_lookup_by_header(spark, base_dir):
    """Single-rate records of the default sheet, columns found by header text."""
    t = _t(spark, base_dir)
    card = _card(t)
    out = rc.rate_lookup_by_header(card.cells(t), card.sheets(t), AS_OF_DATE).select(
        "product_group", "period", "rate", "card_quarter", "row_no")
    if out.limit(1).count() == 0:
        raise ValueError(f"sheet {card.sheet_name!r} has no usable single rate")
    return out


def card_change_between_quarters(spark, base_dir):
    """Product groups whose allowed rates changed from one quarter sheet to the next."""
    t = _t(spark, base_dir)
    name = F.col("sheet_name")
    sheets = (_card_workbook_sheets(t)
              .select(*SHEET, ft.quarter_from_name(name).alias("quarter"),
                      F.regexp_extract(name, ft.QUARTER_LOOSE, 2).cast("int").alias("_y"),
                      F.regexp_extract(name, ft.QUARTER_LOOSE, 1).cast("int").alias("_q"))
              .filter(F.col("quarter").isNotNull()))
    from pyspark.sql import Window
    w = Window.partitionBy("file_id").orderBy("_y", "_q", "sheet_no")
    sheets = sheets.withColumn("rank", F.row_number().over(w)).select(*SHEET, "quarter", "rank")
    sets = (rc.rate_index_by_period(t.card_cells).join(sheets, SHEET)
            .select("file_id", "rank", "product_group", "period",
                    F.array_sort(F.array_distinct(F.filter(F.transform("rates", lambda x: x["num"]),
                                                           lambda x: x.isNotNull()))).alias("nums")))
    cur = sets.withColumnRenamed("nums", "after")
    prev = sets.withColumn("rank", F.col("rank") + 1).withColumnRenamed("nums", "before")
    pairs = cur.join(prev, ["file_id", "rank", "product_group", "period"], "full_outer")
    later = sheets.filter(F.col("rank") > 1).select("file_id", "rank", "quarter")
    change = (F.when(F.col("before").isNull(), F.lit("added"))
              .when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return (pairs.join(later, ["file_id", "rank"])
            .filter(~F.coalesce(F.col("before") == F.col("after"), F.lit(False)))
            .select("file_id", "quarter", "product_group", "period", change.alias("change"),
                    "before", "after"))


# ---------------------------------------------------------------- catalogue

def _default_folder(t: Tables) -> str:
    row = (t.workbook_files.filter(cat.is_input_file(F.col("file_name"))
                                   & (cat.file_role(F.col("file_name")) == "export"))
           .orderBy(F.desc("modified_at"), F.asc("file_id")).select("folder").first())
    return row.folder if row else ""


def workbook_discovery(spark, base_dir):
    """Spreadsheets of the newest export's folder, tagged export or card, newest first."""
    t = _t(spark, base_dir)
    return cat.workbook_discovery(t.workbook_files, _default_folder(t))


def catalog_workbooks(spark, base_dir):
    """Every sheet of every usable workbook with its file role and quarters."""
    t = _t(spark, base_dir)
    return cat.catalog_workbooks(t.workbook_files, t.card_sheets)


def sheet_catalog(spark, base_dir):
    """Every sheet with the quarter its name carries under the strict reading."""
    return cat.sheet_catalog(_t(spark, base_dir).card_sheets)


def quarter_from_name(spark, base_dir):
    """Each distinct sheet name with its loose and strict quarter."""
    return cat.quarter_from_names(_t(spark, base_dir).card_sheets)


def latest_card(spark, base_dir):
    """In every rate-card workbook, the sheet naming the latest quarter."""
    t = _t(spark, base_dir)
    return cat.latest_card(t.workbook_files, t.card_sheets)


def alias_columns(spark, base_dir):
    """Every export header after resolving the price alias."""
    return ex.alias_columns(_t(spark, base_dir).workbook_files)


def require_columns(spark, base_dir):
    """Required names every export header misses after aliasing."""
    return ex.require_columns(_t(spark, base_dir).workbook_files)


def drop_noise_columns(spark, base_dir):
    """Header names an audit output drops, and those it keeps, per export."""
    return ex.drop_noise_columns(_t(spark, base_dir).workbook_files)


def ingest_promo_exports(spark, base_dir):
    """Land the lines of valid exports by export, one row per source row, and set the other exports aside."""
    out = work_dir(spark, "exports")
    runs.land_exports(_t(spark, base_dir), out)
    return ex.read_clean_exports(spark, f"{out}/promo_lines_clean")


def ingest_rate_cards(spark, base_dir):
    """Land the cells of every usable rate-card sheet with its name and quarter, by card, and report the other sheets."""
    out = work_dir(spark, "cards")
    runs.land_rate_cards(_t(spark, base_dir), out, AS_OF_DATE)
    return spark.read.schema(runs.CARD_CELLS).parquet(f"{out}/card_cells_clean").select(
        *SHEET, "sheet_name", "quarter", "row_no", "col_no", "cell_text", "cell_num")


# ---------------------------------------------------------------- line features

def promo_type(spark, base_dir):
    """Mechanic of every landed line from its description."""
    d = _distinct_landed(_t(spark, base_dir), ["description"])
    return d.select("file_id", "row_no", ft.promo_type(F.col("description")).alias("promo_type"))


def description_price(spark, base_dir):
    """Decimal price written in every landed line's description."""
    d = _distinct_landed(_t(spark, base_dir), ["description"]).withColumn(
        "promo_type", ft.promo_type(F.col("description")))
    return d.select("file_id", "row_no", "promo_type",
                    ft.description_price(F.col("description"), F.col("promo_type")).alias("price"))


def marker_price(spark, base_dir):
    """Whole-number price after the '_LAKSUE' or '_PO' marker of every landed line."""
    d = _distinct_landed(_t(spark, base_dir), ["description"]).withColumn(
        "promo_type", ft.promo_type(F.col("description")))
    return d.select("file_id", "row_no", "promo_type",
                    ft.marker_price(F.col("description"), F.col("promo_type")).alias("price"))


def final_price(spark, base_dir):
    """The judged price of every valid line under the three price policies."""
    f = au.audit_lines(_t(spark, base_dir), None)
    return f.select("file_id", "row_no", F.col("listed").alias("listed_only"), "description_first", "positive_first")


def coerce_dates(spark, base_dir):
    """Start and end of every landed line as dates and as wall-clock timestamps."""
    d = _distinct_landed(_t(spark, base_dir), ["instore_start", "instore_end"])
    return d.select("file_id", "row_no",
                    F.to_date("instore_start").alias("start_date"), F.to_date("instore_end").alias("end_date"),
                    F.col("instore_start").cast("timestamp_ntz").alias("start_ts"),
                    F.col("instore_end").cast("timestamp_ntz").alias("end_ts"))


def duration_days(spark, base_dir):
    """Promotion length of every landed line in calendar days."""
    d = _distinct_landed(_t(spark, base_dir), ["instore_start", "instore_end"])
    return d.select("file_id", "row_no",
                    ft.duration_days(F.col("instore_start"), F.col("instore_end")).alias("days"))


def elapsed_days(spark, base_dir):
    """Promotion length of every landed line in whole elapsed days."""
    d = _distinct_landed(_t(spark, base_dir), ["instore_start", "instore_end"])
    return d.select("file_id", "row_no",
                    ft.elapsed_days(F.col("instore_start"), F.col("instore_end")).alias("days"))


def nearest_period(spark, base_dir):
    """Standard period of every landed line, from both length measures."""
    d = _distinct_landed(_t(spark, base_dir), ["instore_start", "instore_end"])
    s, e = F.col("instore_start"), F.col("instore_end")
    return d.select("file_id", "row_no", ft.nearest_period(ft.duration_days(s, e)).alias("period"),
                    F.coalesce(ft.nearest_period(ft.elapsed_days(s, e)), F.lit("")).alias("period_elapsed"))


def quarter_label(spark, base_dir):
    """Start quarter of every landed line in both label styles."""
    d = _distinct_landed(_t(spark, base_dir), ["instore_start"])
    s = F.col("instore_start")
    return d.select("file_id", "row_no", ft.quarter_label(s).alias("spaced"),
                    ft.quarter_label(s, "_").alias("underscored"))


def promo_features(spark, base_dir):
    """All derived audit features of every valid line, written by quarter."""
    return runs.write_by(au.audit_lines(_t(spark, base_dir), None).select(*fe.FEATURE_COLUMNS),
                         work_dir(spark, "features") + "/lines", "quarter")


def feature_counts(spark, base_dir):
    """Lines of the category per mechanic and per period."""
    t = _t(spark, base_dir)
    return fe.feature_counts(au.audit_lines(t, au.category_scope(CATEGORY)))


def repeated_landings(spark, base_dir):
    """Per export: rows landed, source rows, rows landed twice and extra copies."""
    return sm.repeated_landings(_t(spark, base_dir).promo_lines)


def late_landings(spark, base_dir):
    """Source rows that landed more than two days after their export began landing."""
    return sm.late_landings(_t(spark, base_dir).promo_lines, LATE_LAG_DAYS)


def approx_product_groups_per_customer(spark, base_dir):
    """Lines and an estimate of distinct product groups per customer."""
    return sm.approx_product_groups_per_customer(
        _distinct_landed(_t(spark, base_dir), ["customer", "product_group"]))


def customer_group(spark, base_dir):
    """Every landed line with the rate-card group of its customer."""
    t = _t(spark, base_dir)
    lines = _distinct_landed(t, ["customer"])
    groups = t.customer_groups.select("customer", "rc_group").dropDuplicates()
    return lines.join(broadcast_if_small(groups), "customer", "left").select(
        "file_id", "row_no", "customer", "rc_group")


def filter_funnel(spark, base_dir):
    """Lines before and after the category, quarter and sales-organisation filters."""
    t = _t(spark, base_dir)
    card = _card(t)
    try:
        bounds = ft.quarter_bounds(card.quarter_loose) if card.quarter_loose else (None, None)
    except ValueError:
        bounds = (None, None)
    return sm.filter_funnel(_valid_lines(t), CATEGORY, SALES_ORG, bounds)


# ---------------------------------------------------------------- lookups

def lookup_by_period(spark, base_dir):
    """Every valid line with the rate tokens of its product group and period."""
    t = _t(spark, base_dir)
    card = _card(t)
    lines = au.audit_lines(t, None)
    j = lines.join(card.broadcast(au.period_lookup(card.cells(t))), ["pg_key", "period"], "left")
    return j.select("file_id", "row_no", "rates",
                    F.coalesce(F.size("rates") > 0, F.lit(False)).alias("has_rates"))


def tolerance_match(spark, base_dir):
    """Whether some rate of every valid line lies within the tolerance of its price."""
    t = _t(spark, base_dir)
    card = _card(t)
    lines = au.audit_lines(t, None)
    j = lines.join(card.broadcast(au.period_lookup(card.cells(t))), ["pg_key", "period"], "left")
    return j.select("file_id", "row_no", fc.has_match(F.col("rates"), F.col("listed"), TOLERANCE).alias("matched"))


def lookup_by_mechanic(spark, base_dir):
    """Every valid line with the numeric rates of its group, mechanic and period."""
    t = _t(spark, base_dir)
    card = _card(t)
    lines = au.audit_lines(t, None)
    j = lines.join(card.broadcast(au.mechanic_lookup(card.cells(t))),
                   ["pg_key", "promo_type", "period"], "left")
    return j.select("file_id", "row_no", "rates")


def lookup_single_rate(spark, base_dir):
    """Every valid line joined to all single-rate records of its group and period."""
    t = _t(spark, base_dir)
    card = _card(t)
    quarter = au.card_quarter_of(card, AS_OF_DATE)
    lines = au.audit_lines(t, None)
    lookup = au.single_rate_lookup(card.cells(t), card.sheets(t), AS_OF_DATE)
    j = lines.join(card.broadcast(lookup), ["pg_key", "period_elapsed"], "left")
    return j.select("file_id", "row_no", "rate", F.lit(quarter).alias("card_quarter"))


def key_presence(spark, base_dir):
    """Whether every valid line's product group is on the card, with or without rates."""
    t = _t(spark, base_dir)
    card = _card(t)
    lines = au.audit_lines(t, None)
    j = lines.join(card.broadcast(au.manual_lookup(card.cells(t))), "pg_key", "left")
    tokens = F.when(F.col("period").isNotNull(), F.col("rates_by_period")[F.col("period")])
    status = (F.when(F.col("rates_by_period").isNull(), F.lit("NOT FOUND"))
              .when(F.coalesce(F.size(tokens) > 0, F.lit(False)), F.lit("RATES"))
              .otherwise(F.lit("FOUND")))
    return j.select("file_id", "row_no", status.alias("status"))


def uncovered_product_groups(spark, base_dir):
    """Product groups promoted in exports that the default sheet does not carry."""
    t = _t(spark, base_dir)
    card = _card(t)
    keys, _ = rc.manual_index(card.cells(t))
    keys = keys.select(F.col("product_group").alias("pg_key")).distinct()
    lines = (_valid_lines(t, ["customer", "product_group", "instore_start"])
             .withColumn("pg_key", ft.strip(F.col("product_group"))).filter(F.col("pg_key").isNotNull()))
    return (lines.join(card.broadcast(keys), "pg_key", "left_anti")
            .groupBy(F.col("pg_key").alias("product_group"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer").alias("customers"),
                 F.min("instore_start").alias("first_start")))


def suggest_card_keys(spark, base_dir):
    """The card key that each product group missing from the default sheet was probably meant to match."""
    t = _t(spark, base_dir)
    keys, _ = rc.manual_index(_card(t).cells(t))
    missing = uncovered_product_groups(spark, base_dir).select("product_group", "lines")
    return sg.suggest_keys(missing, keys)


# ---------------------------------------------------------------- audits

PERIOD_DETAIL = ["file_id", "row_no", "promo_type", "final_rsp", "duration_days", "period",
                 "quarter_year", "rate_number", "justification"]
MECHANIC_DETAIL = ["file_id", "row_no", "promo_type", "price_from_desc", "final_rsp", "duration_days",
                   "period", "quarter_year", "rate_number", "justification"]
SINGLE_DETAIL = ["file_id", "row_no", "promo_type", "promotion_price", "daterange_days", "period",
                 "final_rsp", "quarter_year", "fw_rate_number", "rate_card_source", "justification"]


def _period_detail(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return au.audit_by_period(t, _card(t), CATEGORY, TOLERANCE)


def _single_detail(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return au.audit_single_rate(t, _card(t), AS_OF_DATE, SALES_ORG, TOLERANCE)


def _publish(spark, base_dir, profile: str) -> DataFrame:
    """Publish detail, summary and metadata of a profile's audit, and read its detail back."""
    t = _t(spark, base_dir)
    run = runs.run_audit(spark, t, profile, _card(t), work_dir(spark, "audit"), AS_OF_DATE, category=CATEGORY,
                         sales_org=SALES_ORG, tolerance=TOLERANCE)
    return spark.read.parquet(run.path("detail"))


def audit_by_period(spark, base_dir):
    """Publish the period-rule audit of the category against the default sheet; returns its detail."""
    return _publish(spark, base_dir, "by_period").select(*PERIOD_DETAIL)


def audit_by_mechanic(spark, base_dir):
    """Publish the mechanic-rule audit of the category against the default sheet; returns its detail."""
    return _publish(spark, base_dir, "by_mechanic").select(*MECHANIC_DETAIL)


def audit_single_rate(spark, base_dir):
    """Publish the single-rate audit of the sales organisation; returns its detail.  Its
    metadata has the rows before and after the scope."""
    return _publish(spark, base_dir, "single_rate").select(*SINGLE_DETAIL)


def audit_manual(spark, base_dir):
    """Publish the written-procedure audit of the category; returns its detail."""
    return _publish(spark, base_dir, "manual").select(*PERIOD_DETAIL)


def _default_card_workbook(t: Tables) -> int:
    return _card(t).file_id


def _all_quarters_detail(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return au.audit_all_quarters(t, _default_card_workbook(t), CATEGORY, TOLERANCE)


def audit_all_quarters(spark, base_dir):
    """Period-rule audit of every category line against its own quarter's sheet, written by quarter."""
    detail = _all_quarters_detail(spark, base_dir).select(
        "file_id", "row_no", "card_sheet", "quarter_year", "period", "final_rsp", "rate_number",
        "justification")
    return runs.write_by(detail, work_dir(spark, "all-quarters") + "/detail", "quarter_year")


def profile_disagreement(spark, base_dir):
    """Lines on which the four rule profiles give different verdicts."""
    t = _t(spark, base_dir)
    return au.profile_disagreement(t, _card(t), CATEGORY, AS_OF_DATE, TOLERANCE)


# ---------------------------------------------------------------- summaries

def compliance_summary(spark, base_dir):
    """Verdict counts and compliance rate per customer, brand and period."""
    return sm.compliance_summary(_period_detail(spark, base_dir))


def compliance_percent_summary(spark, base_dir):
    """Five-verdict counts and comply percent per group of the single-rate audit."""
    return sm.compliance_percent_summary(_single_detail(spark, base_dir))


def verdict_counts(spark, base_dir):
    """Rows per verdict of the single-rate audit."""
    return sm.verdict_counts(_single_detail(spark, base_dir))


def verdict_breakdown(spark, base_dir):
    """Count, share and relative size of every verdict of the period audit."""
    return sm.verdict_breakdown(_period_detail(spark, base_dir))


def verdict_drilldown(spark, base_dir):
    """Period-audit lines that did not comply or had no rate card, for follow-up."""
    return sm.verdict_drilldown(_period_detail(spark, base_dir), DRILLDOWN_VERDICTS).select(
        "file_id", "row_no", "customer", "brand", "justification")


def price_gap_quantiles(spark, base_dir):
    """Approximate quartiles of how far non-complying prices sit from a rate."""
    return sm.price_gap_quantiles(_period_detail(spark, base_dir))


def customer_group_compliance(spark, base_dir):
    """Comply count, total and rate per customer group and period."""
    t = _t(spark, base_dir)
    groups = t.customer_groups.select("customer", "rc_group").dropDuplicates()
    detail = _period_detail(spark, base_dir)
    return sm.customer_group_compliance(detail.join(broadcast_if_small(groups), "customer", "left"))


def compliance_trend_by_quarter(spark, base_dir):
    """Comply rate per customer and quarter, and its change from the last quarter."""
    return sm.compliance_trend_by_quarter(_all_quarters_detail(spark, base_dir))


# ---------------------------------------------------------------- checks and runs

def check_card_coverage(spark, base_dir):
    """Check: under 95% of single-rate lines lack a rate card."""
    return ck.check_card_coverage(_single_detail(spark, base_dir))


def check_bogo_unpriced(spark, base_dir):
    """Check: no BOGO line carries a description price."""
    return ck.check_bogo_unpriced(_single_detail(spark, base_dir))


def check_extraction_rate(spark, base_dir):
    """Check: over 80% of PO, 2F1 and LAKSUE lines yield a description price."""
    return ck.check_extraction_rate(_single_detail(spark, base_dir))


def check_scope(spark, base_dir):
    """Check: the single-rate lines belong only to the configured sales organisation."""
    return ck.check_scope(_single_detail(spark, base_dir), SALES_ORG)


def check_sink_readback(spark, base_dir):
    """Write the period detail to a fresh folder, then check what reads back.
    The written row count is observed on the write itself, so the audit is
    computed once."""
    from pyspark.sql import Observation
    detail = audit_by_period(spark, base_dir)
    path = work_dir(spark, "readback") + "/detail"
    obs = Observation("written")
    detail.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return ck.check_readback(spark, path, obs.get["rows"], detail.columns)


def _newest_valid_export(t: Tables):
    valid = ex.valid_exports(t.workbook_files).select("file_id")
    return (t.workbook_files.join(valid, "file_id")
            .orderBy(F.desc("modified_at"), F.desc("file_id")).select("file_id", "file_name").first())


def run_metadata(spark, base_dir):
    """One row describing a period-audit run of the newest valid export."""
    t = _t(spark, base_dir)
    card = _card(t)
    export = _newest_valid_export(t)
    lines = _valid_lines(t, where=F.col("file_id") == F.lit(export.file_id))
    scope = au.all_of(au.category_scope(CATEGORY), au.quarter_scope(card.quarter_loose))
    return rp.run_metadata(lines, scope, profile="by_period", generated_at=AS_OF,
                           category_filter=CATEGORY, quarter_filter=card.quarter_loose or "",
                           export_source=export.file_name,
                           card_source=f"{card.file_name} / {card.sheet_name}", tolerance=TOLERANCE)


# ---------------------------------------------------------------- ingestion reports

def quarantined_exports(spark, base_dir):
    """Exports held back at ingestion: missing required columns and rows held."""
    t = _t(spark, base_dir)
    return ex.quarantined_exports(t.workbook_files, t.promo_lines)


def rejected_card_sheets(spark, base_dir):
    """Sheets of rate-card workbooks that cannot serve as a card, with the reason."""
    t = _t(spark, base_dir)
    usable = rc.card_usability(t.card_cells, t.card_sheets, AS_OF_DATE)
    reason = (F.when(~F.col("has_header"), F.lit("no 'promo group' header in rows and columns 1-29"))
              .when(~F.col("has_key"), F.lit("no key column"))
              .when(F.col("usable_rates") == 0, F.lit("no usable rate")))
    return (_card_workbook_sheets(t).select(*SHEET, "sheet_name").join(usable, SHEET)
            .filter(~F.col("passed")).select(*SHEET, "sheet_name", reason.alias("reason")))


# ---------------------------------------------------------------- further reports

def mechanic_compliance_summary(spark, base_dir):
    """Verdict counts and compliance rate per customer, brand and period of the
    mechanic-rule audit, to compare the profiles group by group."""
    t = _t(spark, base_dir)
    return sm.compliance_summary(au.audit_by_mechanic(t, _card(t), CATEGORY, TOLERANCE))


def card_coverage_by_quarter(spark, base_dir):
    """Per usable rate-card sheet with a quarter: product groups promoted in
    that quarter, how many of them the sheet carries, and the share."""
    t = _t(spark, base_dir)
    name = F.col("sheet_name")
    usable = rc.header_rows(t.card_cells).filter(F.col("windowed").isNotNull()).select(*SHEET)
    sheets = (_card_workbook_sheets(t).join(usable, SHEET)
              .select(*SHEET, ft.quarter_from_name(name).alias("quarter"))
              .filter(F.col("quarter").isNotNull()))
    keys = rc.card_rows(t.card_cells).select(*SHEET, F.col("product_group").alias("pg_key")).distinct()
    promoted = (_valid_lines(t, ["product_group", "instore_start"])
                .select(ft.quarter_label(F.col("instore_start")).alias("quarter"),
                        ft.strip(F.col("product_group")).alias("pg_key"))
                .filter(F.col("quarter").isNotNull() & F.col("pg_key").isNotNull()).distinct())
    wanted = promoted.groupBy("quarter").agg(F.count(F.lit(1)).alias("groups_promoted"))
    carried = (keys.join(sheets, SHEET).join(promoted, ["quarter", "pg_key"])
               .groupBy(*SHEET).agg(F.count(F.lit(1)).alias("groups_carried")))
    return (sheets.join(wanted, "quarter").join(carried, SHEET, "left").fillna(0, ["groups_carried"])
            .select(*SHEET, "quarter", "groups_promoted", "groups_carried",
                    (F.col("groups_carried") / F.col("groups_promoted")).alias("share")))


def choose_card_sheet(spark, base_dir, choices=("2", "q3", "latest")):
    """The sheet that each choice of a user means in every rate-card workbook."""
    t = _t(spark, base_dir)
    return cat.choose_sheets(t.workbook_files, t.card_sheets, choices)


def investment_by_verdict(spark, base_dir):
    """Investment on the card, off the card and not judged, per customer and quarter."""
    t = _t(spark, base_dir)
    return sm.investment_by_verdict(au.audit_all_quarters(t, _default_card_workbook(t), CATEGORY, TOLERANCE,
                                                          carried=["investment"]))


def verdict_change_between_runs(spark, base_dir):
    """Published lines whose verdict differs from the run before."""
    return sm.verdict_changes(_t(spark, base_dir).published_verdicts)


def annotated_exports(spark, base_dir):
    """Write the audited exports with their own columns and the findings, and read them back."""
    t = _t(spark, base_dir)
    return runs.write_whole(au.annotated_exports(t, _card(t), CATEGORY, TOLERANCE),
                            work_dir(spark, "annotated") + "/exports")


def publish_single_rate_run(spark, base_dir):
    """Publish the single-rate audit of all exports and report each export's rows and verdicts."""
    t = _t(spark, base_dir)
    return runs.publish_single_rate(spark, t, _card(t), work_dir(spark, "single-rate"), AS_OF_DATE,
                                    category=CATEGORY, sales_org=SALES_ORG)


def card_revision_impact(spark, base_dir):
    """What the next quarter's sheet would change in the verdicts of the default one, per customer."""
    t = _t(spark, base_dir)
    card = _card(t)
    return au.card_revision_impact(t, card, au.next_card_sheet(t, card), CATEGORY, TOLERANCE)


def conflicting_promo_prices(spark, base_dir):
    """Stretches of days on which a customer runs one product group at different prices."""
    lines = _valid_lines(_t(spark, base_dir), ["customer", "product_group", "listed_price", "instore_start", "instore_end"])
    running = lines.select("customer", ft.strip(F.col("product_group")).alias("product_group"),
                           ft.ascii_decimal(F.col("listed_price")).alias("price"), F.to_date("instore_start").alias("first"),
                           F.to_date("instore_end").alias("last"))
    return conflicts.conflicting_prices(running.filter(
        "customer is not null and product_group != '' and price > 0 and first <= last"), TOLERANCE)
