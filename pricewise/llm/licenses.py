"""Finding license notices in texts by patience alignment.

A notice is aligned with a stretch of text like two versions of a file: words
that occur once in both are anchors, the longest rising chain of anchors holds,
and the gaps between them are aligned in the same way. The share of the
notice's words that find a partner is its coverage.

To cover a share c of n words, a stretch must hold at least one of any
floor((1 - c) * n) + 1 words of the notice. So only stretches around the
longest such words need to be aligned.

Words that name a license and its version must all be there, side by side.
Where several notices claim the same words, the most exactly named and then
the best covered one wins."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_COVERAGE = 0.8
#: A notice is a text, or wordings whose every second part names the license.
Wording = tuple[str, ...]
#: Notices that do not name their license; the last one is the plain reservation of rights.
TEXTS = {
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSL-1.0-text": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license to use, reproduce, display, distribute",
    "Unlicense-text": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
#: Names of licenses without versions, by SPDX name where there is one.
NAMES = {
    "MIT": "MIT|Expat", "MIT-0": "MIT No Attribution|MIT-0", "ISC": "ISC", "Zlib": "zlib", "Unlicense": "Unlicense",
    "WTFPL": "WTFPL", "PostgreSQL": "PostgreSQL", "BSD": "BSD", "0BSD": "0BSD|Zero-Clause BSD|BSD Zero Clause",
    "BSD-2-Clause": "BSD 2-Clause|2-Clause BSD|Two-Clause BSD|Simplified BSD",
    "BSD-3-Clause": "BSD 3-Clause|3-Clause BSD|Three-Clause BSD|New BSD|Modified BSD|Revised BSD",
    "BSD-4-Clause": "BSD 4-Clause|4-Clause BSD|Four-Clause BSD|Original BSD",
    "CC0-1.0": "CC0|CC0 1.0|CC0 1.0 Universal|Creative Commons Zero|Creative Commons CC0 1.0 Universal",
}
#: Names and versions of licenses that have several; without a version the bare name is reported.
FAMILIES = {
    "Apache": ("Apache License|Apache Software License|Apache", "1.0 1.1 2.0"),
    "GPL": ("GNU General Public License|GNU GPL|GPL", "1.0 2.0 3.0"),
    "LGPL": ("GNU Lesser General Public License|GNU Library General Public License|GNU LGPL|LGPL", "2.0 2.1 3.0"),
    "AGPL": ("GNU Affero General Public License|Affero General Public License|GNU AGPL|AGPL", "1.0 3.0"),
    "GFDL": ("GNU Free Documentation License|GNU FDL|GFDL", "1.1 1.2 1.3"),
    "MPL": ("Mozilla Public License|MPL", "1.0 1.1 2.0"),
    "EPL": ("Eclipse Public License|EPL", "1.0 2.0"),
    "EUPL": ("European Union Public Licence|EUPL", "1.0 1.1 1.2"),
    "CDDL": ("Common Development and Distribution License|CDDL", "1.0 1.1"),
    "BSL": ("Boost Software License", "1.0"),
    "BUSL": ("Business Source License|BUSL", "1.1"),
    "Artistic": ("Artistic License|Artistic", "1.0 2.0"),
    "OFL": ("SIL Open Font License|Open Font License|OFL", "1.0 1.1"),
    "ODbL": ("Open Database License|Open Data Commons Open Database License|ODbL", "1.0"),
} | {f"CC-{kind}": (f"CC {kind}|Creative Commons {long}", "1.0 2.0 2.5 3.0 4.0") for kind, long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}


def wordings(name: str) -> list[Wording]:
    """Short notices that give a license by this name."""
    tail = "" if "licen" in name.lower() else "License"
    return [("Released under the", name, tail), ("Licensed under", name), ("Released under", name),
            ("SPDX-License-Identifier", name)]


def usual_notices() -> dict[str, str | list[Wording]]:
    found: dict[str, str | list[Wording]] = dict(TEXTS)
    for license, names in NAMES.items():
        found[license] = [w for name in names.split("|") for w in wordings(name)]
    for family, (names, versions) in FAMILIES.items():
        found[family] = [w for name in names.split("|") for w in wordings(name)]
        for version in versions.split():
            short = {version, version.removesuffix(".0")}
            own = [w for name in names.split("|") for v in short
                   for form in (f"{name} {v}", f"{name} v{v}", f"{name} version {v}", f"{name}v{v}")
                   for w in wordings(form)]
            if "GPL" in family:
                own += [("redistribute it and/or modify it under the terms of the", names.split("|")[0],
                         "as published by the Free Software Foundation, either", f"version {v}", "of the License") for v in short]
            found[f"{family}-{version}"] = own
    return found


NOTICES = usual_notices()
WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest chain of `pairs`, sorted by their first part, whose second part rises too."""
    tails: list[int] = []
    last: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        back[i] = last[at - 1] if at else -1
        tails[at:at + 1], last[at:at + 1] = [b], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Partners (position in a, position in b) by patience alignment."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {b[j]: j for j in range(b0, b1) if once_b[b[j]] == 1}
        anchors = rising([(i, places[a[i]]) for i in range(a0, a1) if once_a[a[i]] == 1 and a[i] in places])
        for i, j in anchors:
            found.append((i, j))
            gaps.append((a0, i, b0, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            gaps.append((a0, a1, b0, b1))
    return sorted(found)


class Notice:
    """A notice and the words of which any stretch that covers it holds one."""

    def __init__(self, name: str, wording: str | Wording, least: float) -> None:
        self.name, self.words, self.least = name, [], least
        self.naming: list[tuple[int, int]] = []  # where the words stand that must all match
        for n, part in enumerate([wording] if isinstance(wording, str) else wording):
            first = len(self.words)
            self.words += words_of(part)
            if n % 2:
                self.naming.append((first, len(self.words)))
        size = len(self.words)
        if self.naming:
            first = self.naming[0][0]
            self.seeds = {self.words[first]: [first]}
            return
        spare = int((1 - least) * size + 1e-9) + 1
        self.seeds = {self.words[i]: [] for i in sorted(range(size), key=lambda i: -len(self.words[i]))[:spare]}
        for i, word in enumerate(self.words):
            if word in self.seeds:
                self.seeds[word].append(i)

    def partners(self, words: list[str], start: int, low: int, high: int) -> list[tuple[int, int]]:
        """Partners in words[low:high]; the first naming words stand where a notice from `start` has them."""
        found, a, b = [], 0, low
        for n, (first, end) in enumerate(self.naming):
            name = self.words[first:end]
            places = range(b, high - len(name) + 1) if n else (start + first,)
            at = next((j for j in places if words[j:j + len(name)] == name), None)
            if at is None:
                return []
            found += [(a + i, b + j) for i, j in align(self.words[a:first], words[b:at])]
            found += zip(range(first, end), range(at, at + len(name)))
            a, b = end, at + len(name)
        return found + [(a + i, b + j) for i, j in align(self.words[a:], words[b:high])]

    def search(self, words: list[str], at: int, offset: int) -> Iterator[tuple]:
        """The stretch that covers the notice if words[at] is its word `offset`: rank, name, coverage, first word, end, naming words."""
        size, slack = len(self.words), max(6 if self.naming else 2, len(self.words) // 4)  # a name may follow another license's
        start = at - offset
        partners = self.partners(words, start, max(0, start - slack), min(len(words), start + size + slack))
        if partners and len(partners) / size >= self.least:
            places = [j for _, j in partners]
            named = frozenset(j for i, j in partners if any(a <= i < b for a, b in self.naming))
            first, end = min(places), max(places) + 1
            yield (-len(named), -len(partners) / size, -len(partners), end - first), self.name, len(partners) / size, first, end, named


def best(hits: Iterable[tuple]) -> Iterator[tuple[str, float, int, int]]:
    """The hits that win their place.

    Hits of one license, or that name none, compete where they overlap. Different
    named licenses compete for naming words only, as one sentence can give two."""
    taken: list[tuple[str, int, int, frozenset]] = []
    for _, name, coverage, first, end, named in sorted(hits, key=lambda hit: hit[:5]):
        if all(end <= a or first >= b or (name != other and (named or theirs) and not named & theirs)
               for other, a, b, theirs in taken):
            taken.append((name, first, end, named))
            yield name, coverage, first, end


def _scan(notices: list[Notice]):
    seeds: dict[str, list[tuple[Notice, int]]] = {}
    for notice in notices:
        for seed, offsets in notice.seeds.items():
            seeds.setdefault(seed, []).extend((notice, i) for i in offsets)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = words_of(text.as_py() or "")
                hits = [hit for at, word in enumerate(words) if word in seeds
                        for notice, i in seeds[word] for hit in notice.search(words, at, i)]
                rows += [(doc_id, *hit) for hit in best(hits)]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                             ["doc_id", "license", "coverage", "first_word", "end_word"])
    return run


def license_notices(docs: DataFrame, notices: dict[str, str | list[Wording]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """License notices in whole texts: (doc_id, license, coverage, first_word, end_word).

    One row per notice and place where at least the share `least` of its words
    is found in order, among them all that name the license; where notices
    claim the same words, the best one. Letter case
    and punctuation do not matter. Null and empty texts hold none, repeated
    rows report alike, and notices without a word are never found."""
    known = [notice for name, given in notices.items() for wording in ([given] if isinstance(given, str) else given)
             if (notice := Notice(name, wording, least)).words]
    return docs.select("doc_id", "text").mapInArrow(
        _scan(known), "doc_id long, license string, coverage double, first_word long, end_word long")
