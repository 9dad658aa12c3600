"""Learned models by held-out accuracy, searches and files by exact comparison."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricewise.llm import language, quality, queries, token_files, topk
from pricewise.llm.scratch import shared_path


def test_quality_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = queries.document_quality(spark, base).toPandas()
    labels = spark.read.parquet(f"{base}/labels.parquet").toPandas()
    assert len(got) == 1000 and got.score.between(0, 1).all()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.quality).mean() >= 0.95


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    assert [r.score for r in quality.scores(docs, labels).collect()] == [0.5] * 4
    labels = spark.createDataFrame([(2, 0)], "doc_id long, quality int")
    assert quality.scores(docs, labels).count() == 4 and quality.scores(docs.limit(0), labels).count() == 0


def test_language_on_held_out_texts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = queries.document_languages(spark, base).toPandas()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").toPandas()
    held = got[got.held_out].merge(docs, on="doc_id")
    assert len(got) == 1000 and (held.lang_pred == held.lang).mean() >= 0.98 and got.fits.mean() > 0.95


def test_language_probabilities_sum_to_one():
    grams = np.concatenate(list(language.trigrams("the cat sat on the mat. a cat!")))
    model = language.KneserNey(*np.unique(grams.astype(np.int64), return_counts=True))
    for context in ("th", "zz", "a "):
        codes = language.letter_classes()[[ord(c) for c in context]].astype(np.int64)
        assert model.probability((codes[0] << 16 | codes[1] << 8) + np.arange(256)).sum() == pytest.approx(1)


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("aa", "abab abba " * 50), ("cc", "cdcd dccd " * 50), (None, "x"), ("aa", None)],
                                  "lang string, text string")
    docs = spark.createDataFrame([(1, "abba"), (2, "DCDC"), (3, "12 !"), (4, None), (5, "qxqzwv" * 20)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.languages(docs, known).collect()}
    assert [got[i].language for i in (1, 2, 3, 4)] == ["aa", "cc", None, None]
    assert got[1].fits and not got[3].fits and not got[5].fits
    assert language.languages(docs, known.limit(0)).filter("language is null").count() == 5


@pytest.mark.parametrize("spread", [3, 30, 3000])
def test_top_products_match_brute_force(spark, spread):
    r = np.random.default_rng(spread)
    rows = (r.normal(0, spread, (700, 16)) * r.choice([1, 4], (700, 1))).astype(int)
    rows[40:60] = rows[40]  # ties
    held = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(900, None), (901, []), (None, [1] * 16), (902, [5, 5])]
    vectors = spark.createDataFrame([*held, held[3], *odd], "vec_id long, vector array<long>")
    got = topk.top_products(vectors.filter("vec_id % 50 = 0"), vectors, 20).toPandas()
    for q, found in got.groupby("query_id"):
        scores = rows @ rows[q]
        want = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        found = found.sort_values("rank")
        assert found.vec_id.tolist() == want and found.score.tolist() == scores[want].tolist()
    assert got.query_id.nunique() == 14


def test_top_products_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 16)
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 100)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = np.random.default_rng(5).integers(-90, 90, (700, 8))
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, vector array<long>")
        got = topk.top_products(vectors.filter("vec_id % 10 = 0"), vectors, 20).toPandas()
    finally:
        spark.conf.set(merging, before)
    found = {q: f.sort_values("rank").vec_id.tolist() for q, f in got.groupby("query_id")}
    assert found == {q: [i for i in np.lexsort((np.arange(700), -(rows @ rows[q]))) if i != q][:20] for q in range(0, 700, 10)}


def test_top_products_of_queries_larger_than_the_vectors():
    r = np.random.default_rng(6)
    rows, asked = r.permuted([[0, 7] * 8] * 900, axis=1), (1 << 20) - r.integers(1, 9, (5, 16))  # scores lie close together
    tables = [pa.table({"vec_id": range(at, at + len(v)), "vector": v.tolist()}) for at, v in ((1000, asked), (0, rows))]
    got = topk._search(20)(*tables).to_pydict()
    want = [i for q in asked for i in np.lexsort((np.arange(900), -(rows @ q)))[:20]]
    assert got["vec_id"] == want and got["score"] == [int(rows[i] @ asked[n // 20]) for n, i in enumerate(want)]


def test_grammar_round_trip():
    r = np.random.default_rng(2)
    docs = [np.append(r.choice([5, 6, 7, 9, 65_000], r.integers(0, 900), p=[.4, .3, .15, .1, .05]), 1).astype(np.uint32)
            for _ in range(60)] + [np.array([1], np.uint32)] * 3 + [np.array([7] * 4000 + [1], np.uint32)]
    row = {k: v[0] for k, v in token_files.pack(0, 0, [*range(63), None], docs, 1).to_pydict().items()}
    block = token_files.Block(row)
    assert all(np.array_equal(block.ids(n), d) for n, d in reversed(list(enumerate(docs))))
    assert len(block.symbols) < 0.5 * sum(map(len, docs))


def test_token_files_hold_whole_encodings(spark, data_dir):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-2, None), (-1, " \n Café é<|endoftext|>It's\x1cx")], docs.schema))
    path = shared_path(spark, "test-ids")
    token_files.write_token_files(docs, path, vocabulary, end=1, by_word=True)
    got, start, plain = token_files.token_index(spark, path).orderBy("doc_id").collect(), 0, Tokenizer.from_file(vocabulary)
    for found, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_encode_apart_as_they_do_in_texts():
    """Random texts, made up for the test, of characters that are hard to part."""
    r = random.Random(1)
    texts = ["".join(r.choice("aZ éÉ.'!<|>09sŚİßΣ\n½ªŉn-_́") for _ in range(30)) for _ in range(3000)]
    texts += ["", "  ", "DON'T O'S' <|endoftext|>. a<|ENDOFTEXT|>, 1,234.5"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    by_word, whole = (token_files.Encoder(path, by_word)(texts) for by_word in (True, False))
    assert all(np.array_equal(a, b) for a, b in zip(by_word, whole))


def test_a_lower_case_word_is_encoded_and_kept_once():
    words = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), True).words
    assert words["Tree,"] == words["tree"] + words[","] and words["tree"] is words["TREE"]
    assert set(words) == {"Tree,", "tree", ",", "TREE"}


def test_pairs_are_replaced_until_none_is_frequent():
    r = np.random.default_rng(3)
    phrase = r.integers(2, 300, 40)
    ids = np.concatenate([np.r_[phrase[:r.integers(1, 40)], r.integers(2, 300, 9), 1] for _ in range(2000)] + [np.zeros(999, int)]).astype(np.uint32)
    for high in (0, 70_000):  # also symbols of more than 16 bits
        base, pairs, symbols = token_files.compress(ids + np.uint32(high), 1 + high)
        assert (token_files.expand(symbols, base, pairs) == ids + high).all()
        assert (token_files.expand_all(symbols, base, pairs, token_files.expansion_sizes(base, pairs)) == ids + high).all()
        found, counts = np.unique(np.c_[symbols[:-1], symbols[1:]], axis=0, return_counts=True)
        closing = token_files.expansion_sizes(base, pairs) > 0
        last = {base + n for n, right in enumerate(pairs[:, 1].tolist()) if token_files.expand(np.array([right]), base, pairs)[-1] == 1 + high}
        assert closing.all() and all(n < token_files.LEAST_COUNT or left in last | {1 + high}
                                     for (left, _), n in zip(found.tolist(), counts.tolist()))
        assert token_files.expansion_sizes(base, pairs).max() > 16
