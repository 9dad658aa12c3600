"""Ready-made jobs over the tables of one folder, each (spark, base_dir) -> DataFrame.

They apply the operators of this package to whole tables with the parameters
that production runs use."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (
    decontaminate, fuzzy_lines, language, lexical_search, licenses, mixing, quality, repeated_passages, shard_tree, simhash,
    token_files, topk,
)
from pricewise.llm.scratch import shared_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(key: str, parts: int) -> Column:
    """Which of `parts` folds a row falls in, by the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def shard_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once a ninth is added.

    Only doc_id and the tree decide on the shard (law `key`), so growth moves
    documents to the new shard alone. A null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = shard_tree.numbered(shard_tree.place(docs), ["doc_id", "text_crc32", "size"])
    return placed.withColumn("grown_shard", shard_tree.shard_of(F.col("doc_id"), shard_tree.grown(shard_tree.EIGHT_SHARDS, 8)))


def token_id_files(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each closed by id 1, and index what the files hold.

    `vocabulary` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = shared_path(spark, "token-ids")
    own = vocabulary is None  # this one is known to encode words apart as it does in texts
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, base_dir, "documents"), path, vocabulary, end=1, by_word=own)
    return token_files.token_index(spark, path)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product with every twentieth vector.

    Components count as whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, base_dir, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    return topk.top_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in every document, with how much of each notice is there."""
    return licenses.license_notices(table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every document, and whether it stays once near copies go."""
    return fuzzy_lines.fuzzy_lines(table(spark, base_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits that part them."""
    return decontaminate.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    mixed = mixing.mix(table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned without the third that is held out."""
    held_out = fold("doc_id", 3) == 1
    scored = quality.scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter that is held out."""
    docs, held_out = table(spark, base_dir, "documents"), fold("doc_id", 4) == 2
    found = language.languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"),
                        "score", "nats", "fits")


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once passages of 35 words that occur more than once go."""
    found = repeated_passages.drop_repeated_passages(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that score highest for the terms of each benchmark item."""
    return lexical_search.rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
