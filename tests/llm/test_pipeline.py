"""The corpus pipeline from end to end, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

WORDS = "the river and a mill of stone by an old bridge where people walk in spring with their dogs".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ly", "."]) for _ in range(n)).capitalize()


def test_pipeline_keeps_clean_documents_in_their_own_columns(spark, tmp_path):
    """Clashing and dotted columns, a repeated row, nulls, copies, junk and a benchmark passage."""
    item = prose(999, 20)
    texts = {i: prose(i) for i in range(80)} | {i: "$$$ 9 ## click 77 $$ !! " * 9 for i in range(100, 140)}
    texts |= {200: texts[3], 201: texts[3], 202: f"{prose(70_000)} {item} {prose(70_001)}", 203: None, 204: ""}
    columns = "doc_id long, text string, source string, good boolean, _id long, _copies int, n int, `a.b` string, gone long"
    rows = [(i, t, f"s{i % 2}", None, 1, 5, i, "x", i) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == [*docs.columns, "shard"]
    found = Counter(r.doc_id for r in kept.collect())
    assert not set(found) & {*range(100, 140), 200, 201, 202}
    assert len(set(found) & set(range(80))) >= 78 and max(v for i, v in found.items() if i != 5) <= 2
    assert all(r["a.b"] == "x" and r.gone == r.n == r.doc_id for r in kept.collect())


def test_pipeline_of_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, source string", "labels": "doc_id long, quality int",
                         "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
