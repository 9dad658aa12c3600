"""Audits that keep up with what lands: each delivery is landed and judged once.

Exports arrive again and again, with rows that were there before. Only rows not
seen before join the clean table, and only they are judged, so the results always
equal one audit of everything that has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.operators import summary as sm
from pricewise.operators.features import with_features
from pricewise.plans import audit as au
from pricewise.plans.manifest import Manifest
from pricewise.session import broadcast_if_small
from pricewise.sources import exports as ex
from pricewise.sources.tables import Tables

SOURCE_ROW = ["file_id", "row_no"]
RESULTS = "file_id bigint, row_no bigint, final_rsp double, rate_number string, justification string"
# Counts kept for each delivery. The verdicts are those of the rows that it added.
COUNTS = ["delivered", "added", "known", "quarantined", *[name for name, _ in sm.FOUR_WAY_COUNTS]]


def _first_landings(delivery: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Each source row of a delivery once, as it landed first, with whether its export is valid."""
    exports = broadcast_if_small(ex.valid_exports(workbook_files)).withColumn("valid", F.lit(True))
    lines = delivery.join(exports, "file_id", "left").withColumns({
        "valid": F.col("valid").isNotNull(),
        "listed_price": F.when(F.col("listed_from_rsp"), F.col("rsp_promo")).otherwise(F.col("wprm"))})
    rest = [c for c in [*ex.LINE_COLUMNS, "valid"] if c not in SOURCE_ROW]
    return (lines.groupBy(*SOURCE_ROW).agg(F.min_by(F.struct(*rest), "loaded_at").alias("row"))
            .select(*SOURCE_ROW, "row.*"))


def land_delivery(spark: SparkSession, root: str, name: str, delivery: DataFrame, tables: Tables,
                  card: au.CardSheet, category: str, tolerance: float = au.TOLERANCE) -> None:
    """Land the rows of a delivery that no other one brought, and judge them.

    `delivery` has the columns of ``promo_lines``, copies included. Its new rows go
    to the table ``lines``, apart from those of exports that lack required columns,
    which are set aside in the same table with ``valid`` false. New valid lines of
    the category get a verdict in ``results``, by the period rules and whatever
    their quarter.

    A delivery that has been landed under its `name` is left alone. One that was
    stopped half way left nothing that is read, so it can simply be landed again."""
    card.require_windowed_header()
    manifest = Manifest(spark, root)
    if manifest.run(name) is not None:
        return
    folder, read = manifest.new_folder(), Observation("read")
    rows = _first_landings(delivery, tables.workbook_files).observe(
        read, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("quarantined"))
    # Only exports that are in the delivery can have its rows, so the other lines are not shuffled.
    exports = broadcast_if_small(delivery.select("file_id").distinct())
    seen = manifest.read("lines", rows.schema).select(*SOURCE_ROW).join(exports, "file_id", "left_semi")
    rows.join(seen, SOURCE_ROW, "left_anti").write.parquet(f"{folder}/lines")

    lines = spark.read.parquet(f"{folder}/lines").filter("valid")
    judged = au.judge_by_period(with_features(lines.filter(au.category_scope(category))),
                                card.broadcast(au.period_lookup(card.cells(tables))), tolerance)
    judged.select("file_id", "row_no", "final_rsp", "rate_number", "justification").write.parquet(f"{folder}/results")
    verdicts = {r.justification: r["count"] for r in spark.read.parquet(f"{folder}/results").groupBy("justification").count().collect()}
    added = lines.count()
    manifest.publish(name, "1", folder, {
        "delivered": delivery.count(), "added": added, "known": read.get["valid"] - added, "quarantined": read.get["quarantined"],
        **{count: verdicts.get(label, 0) for count, label in sm.FOUR_WAY_COUNTS}})


def audit_results(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of every line judged so far."""
    return Manifest(spark, root).read("results", RESULTS)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery brought, by name: its rows, and lines and verdicts up to then."""
    runs = Manifest(spark, root).visible()
    so_far = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, 0)  # one row per delivery
    counts = runs.select(F.col("key").alias("name"), *[F.col("counts")[c].alias(c) for c in COUNTS])
    totals = ["added", *[name for name, _ in sm.FOUR_WAY_COUNTS]]
    summed = {("landed" if c == "added" else c): F.sum(c).over(so_far) for c in totals}
    return counts.select("name", "delivered", "added", "known", "quarantined", *[s.alias(c) for c, s in summed.items()])
