"""Structured Streaming jobs for export rows that land over time.

Rows arrive as Parquet files in a landing folder.  ``start_ingest`` keeps
each source row ``(file_id, row_no)`` once, however late a repeated landing
arrives: the de-duplication state lives in the checkpoint, and the Parquet
file sink commits each micro-batch exactly once, so a stopped stream resumes
without loss or repeats.  Late rows need no watermark because no window ever
closes: the state holds one bit per source row, in one entry per export.  It
lies on the executors' disks, so that it can outgrow their memory.

An export's rows can land before the catalogue knows its header, which decides
whether the export is valid and which column holds its price.  So the streams
keep every row, and the header is applied when their tables are read, by
``clean_rows`` and ``catalogued_counts``: rows count as soon as their export is
catalogued.

``start_verdict_counts`` reads the ingested table as a second stream and judges
its rows under either price column against one fixed card sheet, with a
stream-static broadcast lookup.  It keeps running counts per export in complete
mode; every micro-batch replaces the counts table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricewise.operators import summary as sm
from pricewise.operators.features import with_features
from pricewise.plans import audit as au
from pricewise.session import broadcast_if_small, default_settings
from pricewise.sources.exports import valid_exports

STREAM_COLUMNS = ["file_id", "row_no", "sales_org", "category", "customer", "brand", "product_group",
                  "instore_start", "instore_end", "description", "rsp_promo", "wprm", "loaded_at"]

# What a header decides: whether the export counts, and which column holds its price.
EXPORT_PRICE = ["file_id", "listed_from_rsp"]

# Row numbers that one state entry covers. An .xlsx sheet has at most 1,048,576 rows, so it needs one entry.
ROWS_PER_ENTRY = 1 << 21

# State on disk, with a fixed share of memory per executor. A commit saves only what changed, and entries are not counted:
# that would look each of them up once more.
_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def by_price_column(ingested: DataFrame) -> DataFrame:
    """Every row twice: with the listed price from either column."""
    price = F.explode(F.array(
        F.struct(F.lit(True).alias("listed_from_rsp"), F.col("rsp_promo").alias("listed_price")),
        F.struct(F.lit(False).alias("listed_from_rsp"), F.col("wprm").alias("listed_price"))))
    return ingested.withColumn("_price", price).select("*", "_price.*").drop("_price", "rsp_promo", "wprm")


def clean_rows(ingested: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Ingested rows of the exports valid by the catalogue as it is now, price alias resolved."""
    price = F.when(F.col("listed_from_rsp"), F.col("rsp_promo")).otherwise(F.col("wprm"))
    return (ingested.join(broadcast_if_small(valid_exports(workbook_files)), "file_id")
            .withColumn("listed_price", price).drop("listed_from_rsp", "rsp_promo", "wprm"))


def _not_seen(_entry: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Landed rows whose place in the sheet is not marked yet; marks them."""
    seen, end = np.zeros(ROWS_PER_ENTRY, bool), 0
    if state.exists:
        marks = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        end = len(marks)
        seen[:end] = marks
    for rows in landed:
        place = rows["_place"]
        new = ~(seen[place] | place.duplicated().to_numpy())
        seen[place] = True
        end = max(end, int(place.max()) + 1)
        yield rows[new].drop(columns=["_part", "_place"])
    state.update((np.packbits(seen[:end]).tobytes(),))


def first_landings(rows: DataFrame) -> DataFrame:
    """Streamed rows, each source row ``(file_id, row_no)`` only when it first lands.

    Looking up every row by a key of its own gets slower as the keys grow in number. Here one
    look-up serves all rows of an export in a micro-batch. The columns pass through pandas as
    text, which keeps large numbers, nulls and far dates as they are."""
    text = [F.col(c).cast("string").alias(c) for c in rows.columns]
    place = F.coalesce(F.pmod("row_no", F.lit(ROWS_PER_ENTRY)), F.lit(0)).cast("int")
    part = F.shiftright("row_no", ROWS_PER_ENTRY.bit_length() - 1)
    new = (rows.select(*text, part.alias("_part"), place.alias("_place")).groupBy("file_id", "_part")
           .applyInPandasWithState(_not_seen, ", ".join(f"{c} string" for c in rows.columns), "seen binary", "append",
                                   GroupStateTimeout.NoTimeout))
    return new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema])


def start_ingest(spark: SparkSession, landing_dir: str, schema, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Stream landed export rows into one table, once per source row.

    The table is partitioned by export. Removing repeats brings the rows of an export together,
    so a micro-batch adds one file per export, not one per export and task."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = first_landings(reader.load(landing_dir).select(*STREAM_COLUMNS))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir)
              .partitionBy("file_id"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with default_settings(spark, STATE_ON_DISK):
        return writer.start()


def _replace_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def judged_stream(clean: DataFrame, tables, card: au.CardSheet, category: str,
                  quarter_filter: bool = True, tolerance: float = au.TOLERANCE) -> DataFrame:
    """Period-rule verdicts of streamed clean rows against one fixed sheet."""
    where = au.category_scope(category)
    if quarter_filter and card.quarter_loose:
        where = where & au.quarter_scope(card.quarter_loose)
    lines = with_features(clean.filter(where))
    return au.judge_by_period(lines, card.broadcast(au.period_lookup(card.cells(tables))), tolerance)


def start_verdict_counts(spark: SparkSession, ingested_dir: str, schema, tables, card: au.CardSheet,
                         category: str, counts_dir: str, checkpoint_dir: str, by: str = "group",
                         available_now: bool = True) -> StreamingQuery:
    """Running verdict counts over the ingested table, per export and price
    column.  ``by='group'`` counts per customer, brand and period (period audit
    with its quarter filter); ``by='load_day'`` counts per landing day and
    verdict, without the quarter filter.  ``catalogued_counts`` adds them up."""
    clean = by_price_column(spark.readStream.schema(schema).format("parquet").load(ingested_dir))
    if by == "group":
        judged = judged_stream(clean, tables, card, category, quarter_filter=True)
        counts = judged.groupBy(*EXPORT_PRICE, *sm.SUMMARY_KEYS).agg(*[
            F.count_if(F.col("justification") == label).cast("bigint").alias(name)
            for name, label in sm.FOUR_WAY_COUNTS])
    else:
        judged = judged_stream(clean, tables, card, category, quarter_filter=False)
        counts = judged.groupBy(*EXPORT_PRICE, F.to_date("loaded_at").alias("load_day"), "justification").agg(
            F.count(F.lit(1)).alias("lines"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_table(counts_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def catalogued_counts(counts: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Running counts over the exports valid by the catalogue as it is now."""
    numbers = [c for c in counts.columns if c == "lines" or c in dict(sm.FOUR_WAY_COUNTS)]
    keys = [c for c in counts.columns if c not in (*EXPORT_PRICE, *numbers)]
    return (counts.join(broadcast_if_small(valid_exports(workbook_files)), EXPORT_PRICE)
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in numbers]))


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """Compliance summary from the running counts table."""
    total = sum((F.col(n) for n, _ in sm.FOUR_WAY_COUNTS), F.lit(0)).cast("bigint")
    return (counts.withColumn("total", total)
            .withColumn("compliance_rate", F.col("comply") / F.when(F.col("total") == 0, 1)
                        .otherwise(F.col("total")))
            .orderBy(F.desc("total"), *sm.SUMMARY_KEYS))
