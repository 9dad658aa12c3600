"""Session-level helpers: sized broadcasts and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.  Card indexes
# and file catalogues are far below this; beyond it the join shuffles both
# sides and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side and finding it small.

    The side is persisted first, so the count (one cheap job over a card
    sheet or a file catalogue) also computes what the broadcast then ships.
    A side over the bound is returned unhinted, so the planner falls back to
    a shuffled sort-merge join, where adaptive execution splits skewed keys."""
    small = df.persist(StorageLevel.MEMORY_AND_DISK)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    small.unpersist()
    return df


@contextmanager
def default_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings for a while, except those that the session has set itself."""
    own = spark.conf.getAll
    added = {name: value for name, value in settings.items() if name not in own}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's intermediate tables.

    It lives under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``).  Only when that is unset and Spark runs in
    local mode is a private temporary folder created and registered."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="pricewise-")
        spark.sparkContext.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
