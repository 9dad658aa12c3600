"""Which runs' tables can be read.

A run writes its tables to a folder of its own, where nobody looks, and then adds
one line to the manifest. That line makes all its tables readable at once. A run
that fails or is stopped before adds no line, so what was readable stays so, and
its folder is never read."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LINE = "key string, version string, folder string, added_at timestamp, counts map<string,bigint>"


class Manifest:
    """The readable runs under one root. A key names what a run is about; a later
    version of the same key hides the earlier ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], LINE).write.mode("ignore").parquet(f"{self.root}/manifest")

    def new_folder(self) -> str:
        """Where a run writes its tables until it is published."""
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def publish(self, key: str, version: str, folder: str, counts: Mapping[str, int]) -> None:
        """Make the tables in `folder` readable."""
        self.publish_all({key: (folder, counts)}, version)

    def publish_all(self, runs: Mapping[str, tuple[str, Mapping[str, int]]], version: str) -> None:
        """Make the (folder, counts) of several keys readable at once: one file, which appears whole or not at all."""
        now = dt.datetime.now()
        lines = [(key, version, folder, now, dict(counts)) for key, (folder, counts) in runs.items()]
        self.spark.createDataFrame(lines, LINE).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def visible(self) -> DataFrame:
        """The readable run of every key: of the last version, the one published last."""
        lines = self.spark.read.schema(LINE).parquet(f"{self.root}/manifest")
        return lines.groupBy("key").agg(F.max_by(F.struct(*lines.columns), F.struct("version", "added_at")).alias("run")).select("run.*")

    def run(self, key: str) -> Row | None:
        return self.visible().filter(F.col("key") == key).first()

    def read(self, table: str, schema: str, keys: list[str] | None = None) -> DataFrame:
        """One table of all readable runs, or of those with the given keys."""
        runs = self.visible()
        if keys is not None:
            runs = runs.filter(F.col("key").isin(keys))
        folders = [f"{r.folder}/{table}" for r in runs.select("folder").collect()]  # one line per run, not per row
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)
