"""From raw documents to the shards of a training corpus.

``run`` applies the stages in order. Each stage gets what the one before kept,
and its result is written to the cluster's shared folder before the next one
reads it, so a lost executor costs no finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.llm import decontaminate, mixing, quality, shard_tree, simhash
from pricewise.llm.scratch import shared_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, taught by all labels, accepts."""
    return quality.drop_poor(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return shard_tree.place(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_unleaked),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table ``documents`` of `base_dir` after all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
