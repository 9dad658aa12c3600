"""The cumulative results table, of which a merge rewrites only the parts that it touches.

Rows are dealt to parts by profile and export, so a run over a few exports meets
a few parts. A merge writes new versions of these to a folder of its own and makes
all of them readable with one file of the manifest. A merge that is stopped
before leaves the table as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.plans import reports as rp
from pricewise.plans.manifest import Manifest

PARTS = 64
SCHEMA = ("profile string, file_id bigint, row_no bigint, justification string, rate_number string, final_rsp double, "
          "run_at timestamp")


class Results:
    """The latest verdict of every source line and profile, kept under one root.

    `parts` must stay the same for a table. Merges must follow one another."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS) -> None:
        self.spark, self.parts, self.manifest = spark, parts, Manifest(spark, root)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The whole table, or the given parts of it."""
        known = self.manifest.visible()
        if parts is not None:
            known = known.filter(F.col("key").isin(parts))
        folders = [r.folder for r in known.select("folder").collect()]  # one line per part
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    def merge(self, new: DataFrame) -> list[str]:
        """Take over the rows of `new`, keep those of other keys, and return the parts rewritten.

        Merging the same rows again changes nothing. An empty run rewrites nothing."""
        folder = self.manifest.new_folder()
        part = F.pmod(F.xxhash64("profile", "file_id"), F.lit(self.parts)).cast("string").alias("part")
        new.select(*rp.RESULT_COLUMNS).write.parquet(f"{folder}/new")
        run = self.spark.read.schema(SCHEMA).parquet(f"{folder}/new")
        touched = sorted(r.part for r in run.select(part).distinct().collect())
        if not touched:
            return []
        merged = rp.merge_results(self.read(touched), run)
        merged.select("*", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{folder}/results")
        written = self.spark.read.schema(f"{SCHEMA}, part string").parquet(f"{folder}/results")
        counts = {r.part: {"results": r.n} for r in written.groupBy("part").agg(F.count("*").alias("n")).collect()}
        self.manifest.publish_all({p: (f"{folder}/results/part={p}", counts[p]) for p in touched}, "results")
        return touched
