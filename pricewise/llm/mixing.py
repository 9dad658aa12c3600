"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that
meet the targets, the balanced ones stay closest to the corpus, word for word,
in relative entropy. They have the form exp(sum of one score per constraint
that the document falls under), and the scores maximise a concave dual, whose
gradient is the words wanted less the words taken. Newton steps solve it on
sums that Spark gathers per constraint. Rates are then rounded into copies."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.rows import repeated
from pricewise.llm.scratch import settled

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-9
SWEEPS = 8
MAX_ROUNDS = 50
DOCS_PER_GROUP = 5000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words wanted per source: (source, source_size, docs, target).

    `sizes` holds source and size per document. Sources in order of their
    names, null last, take the `weights` in turn and divide `share` times all
    words by them. No target exceeds `most` times its source's words; what is
    above goes to the other sources by weight. The windows run over one row per
    source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
               .withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("cap", most * F.col("source_size")))
    # Sources fill up in order of cap by weight; the level is what one unit of weight gets.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    full = sources.withColumn("full", level * F.col("weight") >= F.col("cap"))
    left = total - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    shared = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select("source", "source_size", "docs",
                       F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("weight") / shared).alias("target"))


def balanced_rates(cells: DataFrame, constraints: list[str]) -> DataFrame:
    """`cells` with `rate`, such that every constraint's words meet its target.

    A cell stands for all documents that fall under the same constraints. It
    has `words` and, for each constraint column c, the column `c_target`, equal
    on all rows of one value. Targets must not contradict each other. Where a
    target is 0, the rate is 0.

    Each sweep takes a Newton step for one constraint column after another; the
    dual's curvature is diagonal within a column, so its steps need no more
    than a sum per value. Steps are at most 1, for starts far from the end."""
    wanted = [F.col(f"{c}_target") > 0 for c in constraints]
    open_ = F.col("words") > 0
    for w in wanted:
        open_ = open_ & w
    cells = cells.withColumn("score", F.when(open_, F.lit(0.0)))
    for _ in range(MAX_ROUNDS):
        for c in constraints * SWEEPS:
            taken = F.sum(F.col("words") * F.exp("score")).over(Window.partitionBy(c))
            step = (F.col(f"{c}_target") - taken) / taken
            cells = cells.withColumn("score", F.col("score") + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step)))
        cells = settled(cells)
        errors = [cells.filter("score is not null").groupBy(c).agg(
            F.abs(F.sum(F.col("words") * F.exp("score")) / F.first(f"{c}_target") - 1).alias("error"))
            .agg(F.max("error")).first()[0] or 0.0 for c in constraints]
        if max(errors) <= TOLERANCE:
            return cells.withColumn("rate", F.coalesce(F.exp("score"), F.lit(0.0))).drop("score")
    raise ValueError(f"no rates meet all targets; they are off by up to {max(errors):.2g}")


def copies_for(rates: Iterable[float], sizes: Iterable[int], most: int) -> list[int]:
    """Whole copies of documents in order of falling size.

    What rounding one document leaves over or short is passed on to the next,
    so the group's words end within about half a small document of the goal."""
    copies, owed = [], 0.0
    for rate, size in zip(rates, sizes):
        n = min(most, max(0, math.floor(rate + (owed / size if size else 0.0) + 0.5)))
        owed += (rate - n) * size
        copies.append(n)
    return copies


def _round(most: int):
    def run(group: pa.Table) -> pa.Table:
        order = np.lexsort((group["doc_id"].fill_null(-1).to_numpy(), -group["size"].to_numpy()))
        group = group.take(pa.array(order))
        copies = copies_for(group["rate"].to_pylist(), group["size"].to_pylist(), most)
        return group.drop_columns(["rate", "part"]).append_column("copies", pa.array(copies, pa.int32()))
    return run


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of `docs`: doc_id, source, size (words), copies (0
    to `most`), source_size and target (words wanted of its source). Texts that
    are null or hold no word have size 0 and get the copies that their source's
    rate rounds to. Rows without a source form a source of their own, and
    repeated rows count each for itself. Only doc_id, source and text are read.

    Rounding runs in groups of about 5,000 documents of one source, dealt by
    the hash of doc_id, so a source may be of any size."""
    sizes = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, share, most)
    rates = balanced_rates(targets.withColumnsRenamed({"source_size": "words", "target": "source_target"}), ["source"])
    rates = rates.select(F.col("source").alias("_source"), F.col("words").alias("source_size"),
                         F.col("source_target").alias("target"), "rate", "docs")
    parts = F.ceil(F.col("docs") / DOCS_PER_GROUP)
    rated = (sizes.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), parts)).drop("docs"))
    return rated.groupBy("source", "part").applyInArrow(
        _round(most), "doc_id long, source string, size long, source_size long, target double, copies int")


def take_copies(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: `docs` with every document as often as `mix` takes it.

    Rows that repeat one doc_id are taken alike, as often as the first of them;
    rows without a doc_id stay as they are."""
    return repeated(docs, mix(docs, **options).groupBy("doc_id").agg(F.min("copies").alias("copies")))
