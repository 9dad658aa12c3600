"""Streamed rows of exports that are catalogued only later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewise import jobs
from pricewise.plans import audit as au
from pricewise.session import work_dir
from pricewise.sources.tables import Tables
from pricewise.streaming import arrivals as st
from tests.compare import rows_of_spark, same_rows


def test_rows_that_land_before_their_header_count_once_it_is_catalogued(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    root = work_dir(spark, "late-catalogue")
    t.promo_lines.write.parquet(f"{root}/landing")
    st.start_ingest(spark, f"{root}/landing", t.promo_lines.schema, f"{root}/rows", f"{root}/ingest").awaitTermination()
    rows = spark.read.parquet(f"{root}/rows")
    card = au.choose_card_sheet(t, category=jobs.CATEGORY)
    st.start_verdict_counts(spark, f"{root}/rows", rows.schema, t, card, jobs.CATEGORY, f"{root}/counts",
                            f"{root}/counting").awaitTermination()
    counts = spark.read.parquet(f"{root}/counts")

    unknown = t.workbook_files.withColumn("header", F.lit(None).cast("array<string>"))
    assert st.clean_rows(rows, unknown).count() == st.catalogued_counts(counts, unknown).count() == 0

    want = jobs.ingest_promo_exports(spark, t.base_dir).select("file_id", "row_no", "listed_price")
    ok, why = same_rows(rows_of_spark(st.clean_rows(rows, t.workbook_files).select(*want.columns)), rows_of_spark(want))
    assert ok, why
    summary = st.summary_from_counts(st.catalogued_counts(counts, t.workbook_files))
    want = jobs.compliance_summary(spark, t.base_dir)
    ok, why = same_rows(rows_of_spark(summary.select(*want.columns)), rows_of_spark(want))
    assert ok, why


def test_a_micro_batch_adds_one_file_per_export(spark):
    root = work_dir(spark, "few-files")
    lines = spark.range(400).select((F.col("id") % 4).alias("file_id"), F.col("id").alias("row_no"),
                                    *[F.lit("x").alias(c) for c in st.STREAM_COLUMNS[2:]])
    lines.write.parquet(f"{root}/landing")
    st.start_ingest(spark, f"{root}/landing", lines.schema, f"{root}/rows", f"{root}/ingest").awaitTermination()
    rows = spark.read.parquet(f"{root}/rows")
    assert rows.count() == 400 and len(rows.inputFiles()) == 4


def test_keys_of_ingested_rows_lie_on_disk_and_outlast_a_restart(spark):
    root = work_dir(spark, "keys-on-disk")
    lines = spark.range(100).select(F.lit(1).alias("file_id"), F.col("id").alias("row_no"),
                                    *[F.lit("x").alias(c) for c in st.STREAM_COLUMNS[2:]])
    settings = dict(spark.conf.getAll)
    for landed in (lines.filter("row_no < 60"), lines.filter("row_no >= 40")):
        landed.write.mode("append").parquet(f"{root}/landing")
        query = st.start_ingest(spark, f"{root}/landing", lines.schema, f"{root}/rows", f"{root}/ingest")
        query.awaitTermination()
        metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
        assert any(name.startswith("rocksdb") for name in metrics)
    assert dict(spark.conf.getAll) == settings
    rows = spark.read.parquet(f"{root}/rows")
    assert rows.count() == rows.select("row_no").distinct().count() == 100


def test_removing_repeats_takes_one_state_entry_per_export(spark):
    root = work_dir(spark, "few-entries")
    lines = spark.range(300).select((F.col("id") % 3).alias("file_id"), F.col("id").alias("row_no"),
                                    *[F.lit("x").alias(c) for c in st.STREAM_COLUMNS[2:]])
    lines.write.parquet(f"{root}/landing")
    query = st.start_ingest(spark, f"{root}/landing", lines.schema, f"{root}/rows", f"{root}/ingest")
    query.awaitTermination()
    assert sum(s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"]) == 3


def test_removing_repeats_keeps_odd_values(spark):
    root = work_dir(spark, "odd-values")
    far = dt.datetime(9999, 12, 31, 23, 59, 59, 123456)
    keys = [(2**62 + 1, 5), (2**62 + 1, 5 + st.ROWS_PER_ENTRY), (2**62 + 1, None), (None, 5), (None, None), (7, 2**60 + 1)]
    schema = ", ".join(["file_id bigint, row_no bigint", *[
        f"{c} {'timestamp_ntz' if c in ('instore_start', 'instore_end', 'loaded_at') else 'string'}"
        for c in st.STREAM_COLUMNS[2:]]])
    lines = spark.createDataFrame([(*key, "", None, "ไทย", "b", "g", far, None, "d", "1.50", None, far) for key in keys], schema)
    for _ in range(2):
        lines.union(lines).write.mode("append").parquet(f"{root}/landing")
        st.start_ingest(spark, f"{root}/landing", lines.schema, f"{root}/rows", f"{root}/ingest").awaitTermination()
    rows = spark.read.parquet(f"{root}/rows").select(*lines.columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, lines.collect()))
