"""Operators on documents, against brute force on small rows with odd ones among them."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewise.llm import decontaminate, fuzzy_lines, licenses, mixing, shard_tree, simhash
from pricewise.llm.components import connected_components

DOCS = "doc_id long, text string, source string, shard string, fingerprint string"
WORDS = "river stone amber cloud tiger maple ocean ember frost cedar lunar pixel quartz raven solar".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, and columns named like results."""
    base = prose(1, 300)
    texts = [base, base, base.upper(), base + " end", prose(2, 40), prose(3, 2), "", "  \n\t ", None, prose(4, 5000)]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "s1", None, None)], DOCS).repartition(3)


def brute_components(nodes, linked):
    up = {n: n for n in nodes}
    for a, b in combinations(sorted(nodes), 2):
        if linked(a, b):
            low, high = sorted((up[a], up[b]))
            up = {n: low if u == high else u for n, u in up.items()}
    return up


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {0: 0, 100: 100} \
        or got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_golay_keys_meet_within_four_bits():
    import numpy as np
    r = np.random.default_rng(5)
    a = r.integers(0, 1 << 63, 500, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in r.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*(x.tolist() for x in simhash.fingerprint_keys(v)))) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def test_dense_bucket_is_connected_like_all_pairs():
    import numpy as np
    r = np.random.default_rng(6)
    fps = np.array([r.integers(0, 4) << 40 ^ sum(1 << int(b) for b in r.integers(0, 12, 4)) for _ in range(300)], np.uint64)
    fps = np.unique(fps)
    forest = simhash.Forest()
    for x, y in simhash.bucket_links(fps, np.arange(len(fps)), 2):
        assert int(fps[x] ^ fps[y]).bit_count() <= 2
        forest.join(x, y)
    want = brute_components(range(len(fps)), lambda x, y: int(fps[x] ^ fps[y]).bit_count() <= 2)
    assert {i: forest.root(i) for i in range(len(fps))} == want


def test_near_duplicates_match_brute_force(docs):
    rows = docs.filter("doc_id is not null").distinct().collect()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in rows}
    want = brute_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in got if r.doc_id is not None)
    assert want[1] == want[2] == 0 and want[7] == want[8] == 6 and prints[6] == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*want.values(), None}


def test_shards_only_move_into_a_new_shard(spark, docs):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    more = shard_tree.grown(shard_tree.EIGHT_SHARDS, 8)
    placed = shard_tree.numbered(shard_tree.place(rows), ["doc_id"], parts=7)
    got = placed.withColumn("after", shard_tree.shard_of(F.col("doc_id"), more)).toPandas()
    assert ((got.shard == got.after) | (got.after == 8)).all()
    assert got.groupby("shard").size().between(2200, 2800).all() and (got.after == 8).mean() == pytest.approx(1 / 9, abs=0.01)
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert shard_tree.place(docs).count() == docs.count() and shard_tree.place(docs.limit(0)).count() == 0


def test_heavier_rack_takes_from_others_only(spark):
    tree = {"r": {"a": {"s0": (0, 1.0)}, "b": {"s1": (1, 1.0), "s2": (2, 1.0)}}, "q": {"c": {"s3": (3, 1.0)}}}
    heavier = {"r": tree["r"], "q": {"c": {"s3": (3, 3.0)}}}
    key = F.col("id")
    got = spark.range(5000).select(shard_tree.shard_of(key, tree).alias("a"), shard_tree.shard_of(key, heavier).alias("b"))
    assert got.filter("a != b and b != 3").count() == 0 < got.filter("a != b").count()


def test_mix_meets_targets(spark, docs):
    r = random.Random(3)
    rows = [(i, " ".join("w" * r.randint(1, 60)), f"s{i % 5}", None, None) for i in range(2000)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).toPandas()
    sources = got.assign(taken=got["size"] * got.copies).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first"})
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    assert (sources.target <= 2 * sources["size"] + 1e-6).all() and got.copies.between(0, 2).all()
    assert (abs(sources.taken - sources.target) <= 60).all()
    odd = mixing.mix(docs)
    assert odd.count() == docs.count() and mixing.mix(docs.limit(0)).count() == 0
    assert mixing.take_copies(docs).columns == docs.columns


def test_balanced_rates_meet_two_constraints(spark):
    cells = [("a", "x", 30, 40.0, 50.0), ("a", "y", 20, 40.0, 40.0), ("b", "x", 10, 50.0, 50.0), ("b", "y", 40, 50.0, 40.0)]
    got = mixing.balanced_rates(spark.createDataFrame(
        cells, "source string, lang string, words long, source_target double, lang_target double"), ["source", "lang"]).toPandas()
    taken = got.words * got.rate
    assert taken.groupby(got.source).sum().tolist() == pytest.approx([40, 50])
    assert taken.groupby(got.lang).sum().tolist() == pytest.approx([50, 40])
    odds = got.set_index(["source", "lang"]).rate  # rates are products of one factor per constraint
    assert odds["a", "x"] * odds["b", "y"] == pytest.approx(odds["a", "y"] * odds["b", "x"])


def edit_distance_to_part(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_matches_table():
    r = random.Random(8)
    for _ in range(200):
        item, text = ("".join(r.choice("abc") for _ in range(r.randint(1, n))) for n in (90, 150))
        assert decontaminate.Pattern(item).closest(text)[0] == edit_distance_to_part(item, text)


def test_leaks_match_brute_force(spark):
    r = random.Random(9)
    items = {i: prose(50 + i, 12) for i in range(6)}
    rows = []
    for i in range(60):
        leak = list(items[i % 6])
        for _ in range(i % 8):
            leak[r.randrange(len(leak))] = r.choice("xyz ")
        rows.append((i, f"{prose(i, 30)}\n {''.join(leak).upper()} {prose(i + 1, 9)}", None, None, None))
    docs = spark.createDataFrame([*rows, (60, None, None, None, None), (61, "", None, None, None)], DOCS)
    bench = spark.createDataFrame([*items.items(), (7, None), (8, "short")], "item_id long, text string")
    want = {(d[0], i): e for d in rows for i, t in items.items()
            if (e := edit_distance_to_part(decontaminate.plain(t), decontaminate.plain(d[1]))) <= int(0.05 * len(t))}
    got = {(x.doc_id, x.item_id): x.edits for x in decontaminate.contaminated(docs, bench).collect()}
    assert got == want and len({e for e in want.values()}) > 2
    assert decontaminate.drop_contaminated(docs, bench).count() == 62 - len({d for d, _ in want})
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_short_lines_that_differ_by_a_letter_are_near_copies(spark):
    line = "the river runs past seven quiet mills and an old bridge"
    docs = spark.createDataFrame([(1, f"{line}\n{line.replace('quiet', 'quift')}\nanother line of about the same length as the others")],
                                 "doc_id long, text string")
    assert [x.kept for x in sorted(fuzzy_lines.fuzzy_lines(docs).collect(), key=lambda x: x.line_no)] == [True, False, True]


@pytest.mark.parametrize("chars", [5, 7])
def test_fuzzy_lines_match_brute_force(spark, chars):
    r = random.Random(4)
    base = [prose(i, 12) for i in range(8)]
    lines = [b[:k] + r.choice("xyz") + b[k + 1:] for b in base for k in r.sample(range(60), 9)] + base + ["a", "a", " "]
    r.shuffle(lines)
    texts = ["\n".join(lines[i:i + 7]) for i in range(0, len(lines), 7)]
    docs = spark.createDataFrame([*((i, t, None, None, None) for i, t in enumerate(texts)), (99, None, None, None, None)], DOCS)
    sets = {line: fuzzy_lines.shingles(line, chars) for line in lines if line.strip()}
    want = brute_components(sets, lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    got = fuzzy_lines.fuzzy_lines(docs, chars).collect()
    assert len(got) == len(lines) - 1
    assert sum(x.kept for x in got) == len({x.component for x in got}) == len(set(want.values()))
    firsts = {}
    for x in sorted(got, key=lambda x: (x.doc_id, x.line_no)):
        assert x.kept == (x.component not in firsts)
        firsts[x.component] = x


def test_bands_find_nearly_all_similar_lines():
    r = random.Random(6)
    pairs = []
    while len(pairs) < 2000:
        line = prose(len(pairs), 25)
        near = list(line)
        for k in r.sample(range(len(line)), max(1, len(line) // 50)):
            near[k] = r.choice("xyz")
        a, b = fuzzy_lines.shingles(line, 5), fuzzy_lines.shingles("".join(near), 5)
        if 0.8 <= len(a & b) / len(a | b) < 0.9:
            pairs.append((line, "".join(near)))
        else:
            pairs.append((line, line))
    batch = pa.RecordBatch.from_pydict({"line_id": range(2 * len(pairs)), "line": [line for pair in pairs for line in pair]})
    keys = [set() for _ in range(2 * len(pairs))]
    for b in fuzzy_lines._bands(5)([batch]):
        for key, line_id in zip(*(c.to_pylist() for c in b.columns)):
            keys[line_id].add(key)
    near = [n for n, (a, b) in enumerate(pairs) if a != b]
    assert len(near) > 500
    assert sum(bool(keys[2 * n] & keys[2 * n + 1]) for n in near) >= 0.985 * len(near)


def test_patience_alignment_and_notices(spark):
    assert licenses.align("a b c d e".split(), "x a c b d e".split()) in (
        [(0, 1), (1, 3), (3, 4), (4, 5)], [(0, 1), (2, 2), (3, 4), (4, 5)])
    notice = licenses.NOTICES["MIT-text"]
    worn = notice.replace("free of charge, ", "").replace("Software", "WORK", 1)
    rows = [(0, f"{prose(1, 50)} {notice} {prose(2, 9)} {notice.upper()}", None, None, None), (1, worn, None, None, None),
            (2, notice[:60], None, None, None), (3, None, None, None, None), (4, prose(3, 500), None, None, None)]
    got = licenses.license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((x.doc_id, x.license) for x in got) == [(0, "MIT-text")] * 2 + [(1, "MIT-text")]
    assert [x.coverage for x in got if x.doc_id == 0] == [1.0, 1.0] and all(0.8 <= x.coverage < 1 for x in got if x.doc_id == 1)


@pytest.mark.parametrize("text, found", [
    ("Released under the BSD License", ["BSD"]),
    ("Released under the MIT License", ["MIT"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
    ("licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    ("Licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", ["CC-BY-4.0"]),
    ("Licensed under the Mozilla Public License 2.0", ["MPL-2.0"]),
    ("Released under the ISC License", ["ISC"]),
    ("Released under CC0 1.0", ["CC0-1.0"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
    ("redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation; either version 2 of the License", ["GPL-2.0"]),
    ("She works with the GNU General Public License", []),
])
def test_notices_give_the_license_and_version_that_are_named(text, found):
    known = [licenses.Notice(name, wording, 0.8) for name, given in licenses.NOTICES.items()
             for wording in ([given] if isinstance(given, str) else given)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [f"{prose(1, 20)} {text} {prose(2, 20)}"]})
    assert sorted(next(licenses._scan(known)([batch])).to_pydict()["license"]) == found


def test_keys_of_lines_take_five_bytes_and_still_tell_lines_apart():
    lines = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([f"{n % 1000} is line {n % 1000}" for n in range(2000)])], ["line_id", "line"])
    keys = np.concatenate([b.column(0).to_numpy() for b in fuzzy_lines._bands(5)([lines])]).reshape(2000, -1)
    assert not (keys & 0xFFFFFF).any() and (keys[:1000] == keys[1000:]).all()
    assert len(np.unique(keys[:1000], axis=0)) == 1000


def test_large_buckets_of_lines_are_joined_as_all_their_pairs_would():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]  # made up for the test
    base, lines = [rng.choice(words, 30) for _ in range(3)], set()
    while len(lines) < 150:
        line = base[len(lines) % 3].copy()
        edits = rng.integers(1, 6)
        line[rng.choice(30, edits, replace=False)] = rng.choice(words, edits)
        lines.add(" ".join(line))
    lines = sorted(lines)
    sets = [fuzzy_lines.shingles(line, 5) for line in lines]
    pairs = [(a, b) for a in range(150) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]

    def groups(links):
        group = list(range(150))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    links = list(fuzzy_lines.many_links(list(zip(range(150), lines, fuzzy_lines.sketches(lines, 5))), 5, 0.8))
    assert groups(links) == groups(pairs) and 3 < len(set(groups(pairs))) < 150
    assert set(links) <= set(pairs) and len(links) == 150 - len(set(groups(pairs)))  # no link joins what is joined already
