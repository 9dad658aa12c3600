"""Dropping lines that nearly repeat a line elsewhere.

Equal lines first become one row. Lines are compared as sets of character
shingles. MinHash signatures put similar lines into common buckets: thirteen
bands of five values miss a pair of similarity 0.8 six times in a thousand.
Within a bucket the true Jaccard similarity decides, linked lines form
components, and of each component only the first line stays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.scratch import settled
from pricewise.llm.words import slices

SHINGLE_CHARS = 5  # a changed letter costs as many shingles; at 0.8 lines of 49 characters bear one
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 13, 5
SLICE_BYTES = 1 << 17  # lines worked on at once; their shingles fit a processor's cache
KEY_BITS = np.uint64(0xFFFFFFFFFF000000)  # zeros take no room in a shuffle; lines that meet by chance are compared and parted
SKETCH_BITS = 2048
FEW_LINES = 32  # up to so many lines of a bucket are compared one by one
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingles(line: str, chars: int) -> set[str]:
    return {line[i:i + chars] for i in range(max(1, len(line) - chars + 1))}


def hashed(lines: list[str], chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some lines, and where each line's begin and end among them.

    All lines are hashed in one array by a rolling combination of `chars` code
    points. Hashes between a line's end and the next one's begin belong to none."""
    padded = [line + "\0" * (chars - len(line)) for line in lines]
    sizes = np.array([len(p) for p in padded])
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = np.zeros(len(points) - chars + 1, np.uint32)
    for k in range(chars):
        mixed = (mixed ^ points[k:len(mixed) + k]) * np.uint32(0x01000193)
    mixed ^= mixed >> np.uint32(15)
    ends = np.cumsum(sizes)
    return mixed, np.stack((ends - sizes, ends - chars + 1), axis=1)


def signatures(lines: list[str], chars: int) -> np.ndarray:
    """One row of MinHash values per line; each multiplier puts the shingles into another order."""
    mixed, bounds = hashed(lines, chars)
    bounds = bounds.ravel()[:-1]  # the last line goes on to the end
    ordered, values = np.empty_like(mixed), np.empty((len(MULTIPLIERS), len(lines)), np.uint32)
    for n, m in enumerate(MULTIPLIERS):
        np.multiply(mixed, m, out=ordered)
        values[n] = np.minimum.reduceat(ordered, bounds)[::2]
    return values.T


def sketches(lines: list[str], chars: int) -> list[tuple[int, int]]:
    """Per line: its shingles thrown onto SKETCH_BITS bits, and the most shingles that share a bit with another."""
    mixed, bounds = hashed(lines, chars)
    sizes = bounds[:, 1] - bounds[:, 0]
    before = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(bounds[:, 0] - before, sizes)
    bits = np.zeros((len(lines), SKETCH_BITS), bool)
    bits[np.repeat(np.arange(len(lines)), sizes), mixed[places] % SKETCH_BITS] = True
    numbers = [int.from_bytes(row.tobytes()) for row in np.packbits(bits, axis=1)]
    return [(number, size - number.bit_count()) for number, size in zip(numbers, sizes.tolist())]


def _bands(chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "line", SLICE_BYTES):
            values = signatures(b.column(1).to_pylist(), chars).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(values), 1), np.uint64)
            for row in range(ROWS):
                keys = (keys ^ values[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(32)
            keys &= KEY_BITS
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)),
                                              pa.array(np.repeat(b.column(0).to_numpy(), BANDS))], ["key", "line_id"])
    return run


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, line_id) of keys with several lines, from rows sorted by both.

    A bucket is named by its smallest line, so the keys that lines share give
    one bucket with the members of all of them, and few lines come twice."""
    def found(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))
        keys, ids = keys[new], ids[new]
        edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        names, members = [], []
        for i in np.flatnonzero(np.diff(edge) > 1):
            own = ids[edge[i]:edge[i + 1]]
            names.append(np.full(len(own), own[0]))
            members.append(own)
        none = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(names or none)), pa.array(np.concatenate(members or none))],
                                          ["bucket", "line_id"])

    keys = ids = np.zeros(0, np.int64)
    for b in batches:
        keys, ids = np.concatenate((keys, b.column(0).to_numpy())), np.concatenate((ids, b.column(1).to_numpy()))
        if len(keys) and keys[0] != keys[-1]:
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            yield found(keys[:cut], ids[:cut])
            keys, ids = keys[cut:], ids[cut:]
    if len(keys):
        yield found(keys, ids)


def many_links(members: list[tuple[int, str, tuple[int, int]]], chars: int, least: float) -> Iterator[tuple[int, int]]:
    """Links that join the members of a large bucket, as ``bucket_links`` gives them.

    One operation on all sketches bounds how many shingles a line shares with each line
    before it. The most promising are compared exactly, one of each group that is found."""
    numbers: dict[str, int] = {}
    sets = [np.array([numbers.setdefault(s, len(numbers)) for s in shingles(line, chars)]) for _, line, _ in members]
    sizes = np.array([len(s) for s in sets])
    bits = np.frombuffer(b"".join(b.to_bytes(SKETCH_BITS // 8) for _, _, (b, _) in members), np.uint64).reshape(len(members), -1)
    hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles without a bit of their own
    group, own = np.arange(len(members)), np.zeros(len(numbers), bool)
    for n in range(1, len(members)):
        most = np.bitwise_count(bits[:n] & bits[n]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[:n], hidden[n])
        spare = most * (1 + least) - least * (sizes[:n] + sizes[n])
        left = np.flatnonzero(spare > -1e-6)
        left = left[np.argsort(-spare[left])]
        own[sets[n]] = True
        while len(left):
            other, left = left[0], left[1:]
            common = np.count_nonzero(own[sets[other]])
            if common >= least * (sizes[n] + sizes[other] - common):
                yield members[n][0], members[other][0]
                left = left[group[left] != group[other]]
                group[group == group[other]] = n
        own[sets[n]] = False


def bucket_links(members: list[tuple[int, str, tuple[int, int]]], chars: int, least: float) -> Iterator[tuple[int, int]]:
    """Links that join the members of a bucket, each (line_id, line, sketch), exactly as all their similar pairs would.

    Each line is compared with the groups found so far until one line of a
    group is similar; all groups that it meets become one. The sketches bound
    the similarity of two lines from above, which spares most lines that are
    not similar the exact comparison."""
    if len(members) > FEW_LINES:
        yield from many_links(members, chars, least)
        return
    sets: dict[int, set[str]] = {}

    def shingles_of(n: int) -> set[str]:
        if n not in sets:
            sets[n] = shingles(members[n][1], chars)
        return sets[n]

    groups: list[list[int]] = []
    for n, (_, _, (own_bits, hidden)) in enumerate(members):
        apart, met = [], [n]
        for group in groups:
            for other in group:
                theirs = members[other][2][0]
                if (own_bits & theirs).bit_count() + hidden < least * (own_bits | theirs).bit_count():
                    continue
                common = len(shingles_of(n) & shingles_of(other))
                if common >= least * (len(sets[n]) + len(sets[other]) - common):
                    yield members[n][0], members[other][0]
                    met += group
                    break
            else:
                apart.append(group)
        groups = [*apart, met]


def _links(chars: int, least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, members = None, []

        def found(batch: pa.RecordBatch | None) -> Iterator[tuple[int, int]]:
            """Links of the buckets that end before the last row of `batch`, or of the last bucket."""
            nonlocal bucket, members
            if batch is not None:
                names, ids, lines = (c.to_pylist() for c in batch.columns)
                for name, *member in zip(names, ids, lines, sketches(lines, chars)):
                    if name != bucket:
                        yield from bucket_links(members, chars, least)
                        bucket, members = name, []
                    members.append(tuple(member))
            else:
                yield from bucket_links(members, chars, least)

        for b in chain(slices(batches, "line", SLICE_BYTES), [None]):
            pairs = list(found(b))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no from 0, line, line_id) of every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def fuzzy_lines(docs: DataFrame, chars: int = SHINGLE_CHARS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Which lines stay: (doc_id, line_no, line_id, component, kept).

    One row per line that is not blank, of every row of `docs`. Lines are the
    same if their 64-bit hashes are equal, and linked if the Jaccard similarity
    of their shingles of `chars` characters is at least `least`; a shorter line
    is one shingle. `component` is the smallest line_id reachable. The line
    with the smallest (doc_id, line_no) of a component is kept; rows without a
    doc_id come first, and repeated rows keep the same lines. Null and empty
    texts have no lines."""
    lines = lines_of(docs)
    texts = lines.select("line_id", "line").dropDuplicates(["line_id"])
    buckets = (texts.mapInArrow(_bands(chars), "key long, line_id long").repartition("key")
               .sortWithinPartitions("key", "line_id").mapInArrow(_buckets, "bucket long, line_id long").distinct())
    links = (buckets.join(texts, "line_id").select("bucket", "line_id", "line").repartition("bucket")
             .sortWithinPartitions("bucket", "line_id").mapInArrow(_links(chars, least), "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "line_id")
    placed = settled(lines.drop("line").join(groups, "line_id", "left")
                     .select("doc_id", "line_no", "line_id", F.coalesce("component", "line_id").alias("component")))
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return placed.join(firsts, "component").select(
        "doc_id", "line_no", "line_id", "component",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))
