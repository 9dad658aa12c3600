"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint of 64 bits is cut into three segments, each read as a vector of
the binary Golay code (23 bits, 4,096 codewords, every vector within three
bits of exactly one codeword). A segment's keys are the codewords that it, or
the segment with one of its bits flipped, decodes to: one key near a codeword,
else six. Two segments that differ in at most two bits share a key, because
the vector halfway between them decodes to it.

Of at most four differing bits, two of the three segments together hold at
most two. So linked fingerprints share a pair of keys of two segments, 24 bits
together, and every pair met under such a key is verified by its true bit
distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.rows import without
from pricewise.llm.scratch import settled

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (shift, bits) of each segment of a fingerprint
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the Golay code's polynomial
SMALL_BUCKET = 64


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 for a text without a word.

    Letters A-Z are lower-cased and words are separated by ASCII white space.
    Every run of `words` words counts as often as it occurs; a shorter text is
    one shingle."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(line, SEED)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[:len(tokens) - words + 1]
    ends = np.concatenate((gaps, [len(line)]))[words - 1:]
    ones, step = np.zeros(64, np.uint64), 100_000
    for i in range(0, len(starts), step):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED)
                  for a, b in zip(starts[i:i + step].tolist(), ends[i:i + step].tolist())]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint64)
    return int.from_bytes(np.packbits(ones > len(starts) // 2).tobytes(), "big")


@cache
def key_offsets(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, what leads from a vector to its key codewords.

    Returns (offsets, counts): row s of offsets holds, in its first counts[s]
    places, the bit patterns that turn a vector of syndrome s into a codeword
    that it, or it with one of its `bits` low bits flipped, decodes to."""
    errors = np.zeros(2048, np.int64)
    for n in range(4):
        for places in combinations(range(23), n):
            e = sum(1 << p for p in places)
            errors[int(syndrome(np.array([e]))[0])] = e
    offsets, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for s in range(2048):
        near = sorted({int(errors[s])} | {int(errors[s ^ int(syndrome(np.array([1 << b]))[0])]) ^ (1 << b)
                                          for b in range(bits)})
        offsets[s, :len(near)], counts[s] = near, len(near)
    return offsets, counts


def syndrome(v: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit vectors divided by the code's polynomial."""
    v = v.copy()
    for bit in range(22, 10, -1):
        v ^= np.where((v >> bit) & 1, GENERATOR << (bit - 11), 0)
    return v


def segment_keys(v: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices (12 bits) of each segment in `v`, and how many count."""
    offsets, counts = key_offsets(bits)
    s = syndrome(v)
    return (v[:, None] ^ offsets[s]) >> 11, counts[s]


def fingerprint_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of unsigned fingerprints: (row of the fingerprint, key)."""
    parts = [segment_keys(((fps >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64), bits)
             for shift, bits in SEGMENTS]
    rows, keys, six = [], [], np.arange(6)
    for n, ((a, na), (b, nb)) in enumerate(combinations(parts, 2)):
        used = (six < na[:, None])[:, :, None] & (six < nb[:, None])[:, None, :]
        both = (n << 24) | (a[:, :, None] << 12) | b[:, None, :]
        rows.append(np.nonzero(used)[0])
        keys.append(both[used])
    return np.concatenate(rows), np.concatenate(keys)


def _fingerprints(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])
    return run


def _expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        fps, ids = b.column(0).to_numpy(), b.column(1).to_numpy()
        for i in range(0, len(fps), 2000):
            rows, keys = fingerprint_keys(fps[i:i + 2000].view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int32)), pa.array(fps[i:i + 2000][rows]), pa.array(ids[i:i + 2000][rows])],
                ["key", "fingerprint", "node"])


class Forest:
    """Joined nodes of one task; tells which links add something new."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (y := self.up.get(x, x)) != x:
            self.up[x] = self.up.get(y, y)
            x = y
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.up[max(a, b)] = min(a, b)
        return True


def bucket_links(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect a bucket exactly as all its close pairs would.

    Members gather around leaders more than `max_bits` apart. Two leaders'
    groups can only touch if the leaders are within three times that distance;
    their members are then compared until one link is found. Dense groups thus
    cost one pass per leader, and give one link per member."""
    groups: list[np.ndarray] = []
    left = np.arange(len(fps))
    while len(left):
        near = np.bitwise_count(fps[left] ^ fps[left[0]]) <= max_bits
        groups.append(left[near])
        yield from ((int(nodes[left[0]]), int(nodes[i])) for i in left[near][1:])
        left = left[~near]
    leaders, joined = np.array([fps[g[0]] for g in groups]), Forest()
    for i in range(len(groups)):
        reach = np.flatnonzero(np.bitwise_count(leaders[i + 1:] ^ leaders[i]) <= 3 * max_bits) + i + 1
        for j in reach.tolist():
            if (len(groups[i]) > 1 or len(groups[j]) > 1) and joined.root(i) != joined.root(j):
                for k in groups[i]:
                    hit = np.flatnonzero(np.bitwise_count(fps[groups[j]] ^ fps[k]) <= max_bits)
                    if len(hit):
                        joined.join(i, j)
                        yield int(nodes[k]), int(nodes[groups[j][hit[0]]])
                        break


def sorted_links(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within each run of equal keys; small runs are compared all at once."""
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    size = np.diff(edge)
    for i in np.flatnonzero(size > SMALL_BUCKET):
        yield from bucket_links(fps[edge[i]:edge[i + 1]], nodes[edge[i]:edge[i + 1]], max_bits)
    last = np.repeat(np.where(size > SMALL_BUCKET, 0, edge[1:]), size)
    here, lag = np.arange(len(keys)), 1
    while len(here := here[here + lag < last[here]]):
        hit = here[np.bitwise_count(fps[here] ^ fps[here + lag]) <= max_bits]
        yield from zip(nodes[hit].tolist(), nodes[hit + lag].tolist())
        lag += 1


def _links(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, held = Forest(), None

        def found(part) -> pa.RecordBatch:
            new = [p for p in sorted_links(part[0], part[1].view(np.uint64), part[2], max_bits) if forest.join(*p)]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in new], pa.int64()) for k in (0, 1)], ["a", "b"])

        for b in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            if len(held[0]) and held[0][0] != held[0][-1]:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on in the next batch
                yield found([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield found(held)
    return run


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of each document."""
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(words), "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked: at most `max_bits` (4 or
    fewer) bits apart, directly or through other documents.

    Returns one row per row of `docs`: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group. Texts that are null, empty
    or only white space have fingerprint zero and are linked like any other.
    Rows without a doc_id have no component_id; repeated rows fall in one
    group. Only the columns doc_id and text are read.

    Equal fingerprints are collapsed first, so a large group of copies is one
    node. What remains under one key is bounded by the fingerprints that exist
    within a few bits of each other, not by the number of documents."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find links of at most {MAX_BITS} bits")
    prints = settled(fingerprints(docs, words))
    nodes = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = settled(nodes)
    links = (nodes.mapInArrow(_expand, "key int, fingerprint long, node long")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(max_bits), "a long, b long"))
    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("first"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` without the documents that repeat another one: of each group the
    document with the smallest doc_id stays. Rows without a doc_id stay, and
    rows that repeat one doc_id stay or go together."""
    return without(docs, near_duplicates(docs, words, max_bits).filter("doc_id != component_id"))
