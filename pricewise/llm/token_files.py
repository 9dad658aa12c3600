"""Token ids in grammar-compressed files that decode document by document.

Documents are encoded in order of doc_id and packed into blocks. Each block is
compressed by Re-Pair: pairs of symbols that occur often are replaced by new
symbols until no pair is frequent. It stores the pair behind every new symbol and how
many ids the symbol expands to, so a document's symbols are found by counting
and expanded without the rest of the block.

A file is a Parquet table with one row per block:

  part, first_id    place of the block: range partition, ids before it there
  ids               number of ids in the block
  doc_ids           8-byte integers, null ids as the smallest one
  lengths           ids of each document, 4-byte integers
  base              first new symbol; smaller ones are ids
  pairs             left and right symbol of each new symbol, 4-byte integers
  sizes             ids that each new symbol expands to, 4-byte integers
  symbols           the compressed ids, 2 bytes each if all symbols fit, else 4"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 20
NEW_PER_ROUND = 4000
SLOT_BITS = 17
LEAST_COUNT = 16
CACHED_WORDS = 1_000_000
LATIN_END = 0x180  # code point behind the Latin letters of European languages
NO_ID = -(1 << 63)
SCHEMA = ("part int, first_id long, ids long, doc_ids binary, lengths binary, base int, pairs binary, sizes binary, "
          "symbols binary")


def pair_codes(left: np.ndarray, right: np.ndarray, wide: bool) -> np.ndarray:
    """One number per pair of symbols; half as long if no symbol needs more than 16 bits."""
    kind, shift = (np.uint64, 32) if wide else (np.uint32, 16)
    return left.astype(kind) << kind(shift) | right.astype(kind)


def slots(codes: np.ndarray) -> np.ndarray:
    """Places of pairs in a table of 2**SLOT_BITS entries."""
    kind = codes.dtype.type
    return codes * kind(0x9E3779B1) >> kind(32 - SLOT_BITS) & kind((1 << SLOT_BITS) - 1)


def frequent(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that occur LEAST_COUNT times or more, and how many times more than that."""
    ordered = np.sort(codes)
    often = ordered[LEAST_COUNT - 1:][ordered[LEAST_COUNT - 1:] == ordered[:max(0, len(ordered) - LEAST_COUNT + 1)]]
    first = np.flatnonzero(np.concatenate((often[:1] == often[:1], often[1:] != often[:-1])))
    return often[first], np.diff(first, append=len(often)) - 1


def compress(ids: np.ndarray, end: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(base, pairs, symbols) of Re-Pair over ids that close documents with `end`.

    Each round counts all pairs and replaces the most frequent ones from left to
    right, until none occurs LEAST_COUNT times. A pair never starts with a symbol
    that closes a document, so every document begins with a symbol of its own."""
    base = max(int(ids.max(initial=0)), end) + 1
    pairs, symbols, highest = np.zeros((0, 2), np.int64), ids.astype(np.uint32), base
    closes = np.arange(base) == end
    while True:
        wide = highest > 1 << 16
        codes = pair_codes(symbols[:-1], symbols[1:], wide)
        found, counts = frequent(codes)
        shift = found.dtype.type(32 if wide else 16)
        open_ended = ~closes[(found >> shift).astype(np.int64)]
        found, counts = found[open_ended], counts[open_ended]
        if not len(found):
            return base, pairs, symbols
        room = min(NEW_PER_ROUND, (1 << 16) - highest if highest < 1 << 16 else NEW_PER_ROUND)
        found = found[np.argsort(-counts, kind="stable")[:room]]
        found = np.sort(found[np.unique(slots(found), return_index=True)[1]])  # the others' turn comes next round
        new = np.stack((found >> shift, found & (found.dtype.type(1) << shift) - found.dtype.type(1)), axis=1).astype(np.int64)
        symbols = replace_pairs(symbols, codes, found, highest)
        pairs, highest = np.concatenate((pairs, new)), highest + len(new)
        closes = np.concatenate((closes, closes[new[:, 1]]))


def replace_pairs(symbols: np.ndarray, codes: np.ndarray, new: np.ndarray, first: int) -> np.ndarray:
    """`symbols`, whose pairs are `codes`, with the n-th pair of `new` replaced by first + n, leftmost first."""
    table = np.zeros(1 << SLOT_BITS, np.uint16)
    table[slots(new)] = np.arange(1, len(new) + 1)
    number = table[slots(codes)]
    at = np.flatnonzero(number)
    at = at[new[number[at] - 1] == codes[at]]
    run = np.concatenate(([True], np.diff(at) > 1)) if len(at) else np.zeros(0, bool)
    at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) & 1 == 0]  # of overlapping pairs every other
    symbols, keep = symbols.copy(), np.ones(len(symbols), bool)
    symbols[at], keep[at + 1] = number[at] + np.uint32(first - 1), False
    return symbols[keep]


def expansion_sizes(base: int, pairs: np.ndarray) -> np.ndarray:
    """How many ids each new symbol stands for; pairs only hold earlier symbols."""
    sizes = np.ones(len(pairs), np.int64)
    while True:
        parts = np.where(pairs >= base, sizes[np.maximum(pairs - base, 0)], 1).sum(axis=1) if len(pairs) else sizes
        if np.array_equal(parts, sizes):
            return sizes
        sizes = parts


def expand(symbols: np.ndarray, base: int, pairs: np.ndarray) -> np.ndarray:
    """The ids behind `symbols`."""
    symbols = symbols.astype(np.int64)
    while (new := symbols >= base).any():
        at = np.cumsum(1 + new) - 1 - new
        wide = np.empty(len(symbols) + int(new.sum()), np.int64)
        wide[at] = np.where(new, pairs[np.maximum(symbols - base, 0), 0], symbols) if len(pairs) else symbols
        wide[at[new] + 1] = pairs[symbols[new] - base, 1]
        symbols = wide
    return symbols.astype(np.uint32)


def expand_all(symbols: np.ndarray, base: int, pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for many symbols: each new symbol is expanded once, then copied to its places."""
    ids = np.concatenate((np.arange(base, dtype=np.uint32), expand(np.arange(base, base + len(pairs)), base, pairs)))
    sizes = np.concatenate((np.ones(base, np.int64), sizes))
    starts, lengths = (np.cumsum(sizes) - sizes)[symbols], sizes[symbols]
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return ids[at + np.arange(len(at))]


class Block:
    """One block read back; `ids` decodes one document without the others."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<u4")
        self.base, self.pairs = row["base"], np.frombuffer(row["pairs"], "<u4").reshape(-1, 2).astype(np.int64)
        self.sizes = sizes = np.frombuffer(row["sizes"], "<u4")
        wide = self.base + len(sizes) > 1 << 16
        self.symbols = np.frombuffer(row["symbols"], "<u4" if wide else "<u2")
        ends = np.cumsum(np.concatenate((np.ones(self.base, np.int64), sizes))[self.symbols])
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.first = np.searchsorted(ends, np.append(self.starts, self.lengths.sum(dtype=np.int64)), side="right")

    def ids(self, n: int) -> np.ndarray:
        return expand(self.symbols[self.first[n]:self.first[n + 1]], self.base, self.pairs)


def pack(part: int, first_id: int, doc_ids: list[int | None], texts: list[np.ndarray], end: int) -> pa.RecordBatch:
    base, pairs, symbols = compress(np.concatenate(texts), end)
    sizes = expansion_sizes(base, pairs)
    row = {"part": part, "first_id": first_id, "ids": sum(map(len, texts)),
           "doc_ids": np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes(),
           "lengths": np.array([len(t) for t in texts], "<u4").tobytes(), "base": base,
           "pairs": pairs.astype("<u4").tobytes(), "sizes": sizes.astype("<u4").tobytes(),
           "symbols": symbols.astype("<u4" if base + len(pairs) > 1 << 16 else "<u2").tobytes()}
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], list(row))


class Words(dict):
    """Ids of words, as bytes of unsigned 32-bit integers, encoded when first asked for.

    A word of Latin letters and digits is looked up in lower case and apart
    from the punctuation behind it. If it has letters alone, nothing is left to
    normalise or to split, and it goes straight to the model, in the
    vocabulary's own spelling of each letter."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        letters = [c for c in map(chr, range(LATIN_END)) if c.isalpha() and c == c.lower()]
        self.spelling = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        low = stem.lower()
        if low.isalnum() and (low.isascii() or max(low) < chr(LATIN_END)):
            ids = self.part(low)
            if len(stem) < len(word):
                ids += self.part(word[len(stem):])
        else:
            ids = self.part(word)
        self[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        ids = self.get(text)
        if ids is None:
            if text.isalpha() and (text.isascii() and text.islower() or self.spelling.keys() >= set(map(ord, text))):
                spelled = text if text.isascii() else text.translate(self.spelling)
                found = [token.id for token in self.model.tokenize(spelled)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = self[text] = array("I", found).tobytes()
        return ids


class Encoder:
    """Ids of whole texts by a vocabulary file of the tokenizers library.

    With `by_word`, words between blanks or line ends are encoded once and
    remembered. That is right for vocabularies that drop white space, never
    join what it parts, ignore letter case, keep runs of letters whole, and
    part letters and digits from the punctuation behind them."""

    def __init__(self, path: str, by_word: bool) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Words(self.tokenizer) if by_word else None

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if self.words is None:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, t.replace("\n", " ").split(" "))), np.uint32)
                for t in texts]


@cache
def encoder(path: str, by_word: bool) -> Encoder:
    """One per worker process, so that its tasks share the words."""
    return Encoder(path, by_word)


def _pack(path: str, by_word: bool, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first_id, waiting = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        for b in batches:
            for i in range(0, b.num_rows, 100):
                some = b.slice(i, 100)
                for doc_id, ids in zip(some.column(0).to_pylist(),
                                       encoder(path, by_word)([t or "" for t in some.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    texts.append(np.append(ids, np.uint32(end)))
                    waiting += len(texts[-1])
                    if waiting >= BLOCK_IDS:
                        yield pack(part, first_id, doc_ids, texts, end)
                        first_id, waiting, doc_ids, texts = first_id + waiting, 0, [], []
        if texts:
            yield pack(part, first_id, doc_ids, texts, end)
    return run


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for row in b.to_pylist():
            block = Block(row)
            ids = expand_all(block.symbols, block.base, block.pairs, block.sizes).astype("<u4")
            sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(block.starts.tolist(), block.lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if d == NO_ID else d for d in block.doc_ids.tolist()], pa.int64()),
                 pa.array(block.starts + row["start"]), pa.array(block.lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int, by_word: bool = False) -> None:
    """Encode every whole text and write the ids, each document closed by `end`.

    Only doc_id and text are read. Null texts are empty ones, rows without a
    doc_id come first, rows that repeat one lie side by side. `path` must be a
    new folder that the cluster shares; `vocabulary` a file that every machine
    can read. An `end` that also occurs inside a text is allowed."""
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_pack(vocabulary, by_word, end), SCHEMA).write.parquet(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document, decoded: doc_id, start (ids of all
    documents before it), n_tokens, and ids_crc32 over the ids as unsigned
    little-endian 32-bit integers."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    starts = (blocks.groupBy("part").agg(F.sum("ids").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("first_id"))
    return placed.mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
