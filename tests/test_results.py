"""Runs are merged into the results table part by part. The results are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pricewise.plans.results import SCHEMA, Results
from pricewise.sources import catalog


def run(spark, verdict, keys, day):
    rows = [("by_period", f, n, verdict, "59", 59.0, dt.datetime(2026, 7, day)) for f, n in keys]
    return spark.createDataFrame(rows, SCHEMA)


def verdicts(results):
    return {(r.file_id, r.row_no): r.justification for r in results.read().collect()}


def test_a_merge_rewrites_only_the_parts_that_it_touches(spark):
    results = Results(spark, tempfile.mkdtemp(prefix="pricewise-test-"), parts=16)
    assert results.read().count() == 0
    old = {(f, n): "Comply" for f in range(12) for n in range(3)}
    results.merge(run(spark, "Comply", old, 1))
    before = {r.key: r.folder for r in results.manifest.visible().collect()}
    new = {(3, 1): "Not Comply", (3, 7): "Not Comply"}
    for _ in range(2):  # again, without effect
        touched = results.merge(run(spark, "Not Comply", new, 2))
        assert verdicts(results) == old | new and results.read().count() == 37
    after = {r.key: r.folder for r in results.manifest.visible().collect()}
    assert len(touched) == 1 and {k for k in after if after[k] != before[k]} == set(touched)
    assert results.merge(run(spark, "Comply", [], 3)) == []


def test_a_merge_that_breaks_off_leaves_the_table_as_it_was(spark, monkeypatch):
    results = Results(spark, tempfile.mkdtemp(prefix="pricewise-test-"))
    results.merge(run(spark, "Comply", [(1, 1), (2, 1)], 1))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(results.manifest, "publish_all", stopped)
        results.merge(run(spark, "Not Comply", [(1, 1)], 2))
    assert verdicts(results) == {(1, 1): "Comply", (2, 1): "Comply"}


def test_files_are_numbered_from_the_newest_across_hours_and_ties(spark):
    times = [dt.datetime(2026, 7, 1 + i % 3, i % 5, i % 7) for i in range(60)] + [None, None]
    files = spark.createDataFrame([(i, "in", f"TPM {i}.xlsx", t) for i, t in enumerate(times)],
                                  "file_id long, folder string, file_name string, modified_at timestamp")
    got = catalog.workbook_discovery(files, "in").orderBy(F.col("recency")).collect()
    want = sorted(range(62), key=lambda i: (times[i] is None, -(times[i] or dt.datetime(2026, 1, 1)).timestamp(), i))
    assert [r.file_id for r in got] == want and [r.recency for r in got] == list(range(1, 63))
