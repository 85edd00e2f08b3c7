"""Licence notices in documents, by MinHash over overlapping text windows.

For every length among the templates, a text is cut into overlapping windows
of as many words.  However a notice lies, one window covers all but an eighth
of it, so the two sets of word shingles are alike and each MinHash value of the
window equals the template's with a probability known in advance.  As many
values (bands of one row) are compared as it takes to miss a notice with a
chance of at most :data:`MISSED`.  A template retrieved this way counts only if
the words around the window contain at least :data:`CONTAINED` of its shingles.

Licences of one family differ in a name or a version only.  So what is found of
a template must also hold words that tell it from each similar template of
another licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.session import ship_package

WORDS = 5  # words in a shingle; a shorter template is one shingle
CONTAINED = 0.8
MISSED = 1e-4

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} License as "
        "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")

# Short notices and characteristic passages of common licences.
TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ],
    "ECL-2.0": [
        "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    **{name: [f"licensed under the GNU {kind} License, version {version}.", _GNU.format(kind=kind, version=version)]
       for name, kind, version in (
           ("GPL-1.0", "General Public", "1"), ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
           ("LGPL-2.0", "Library General Public", "2"), ("LGPL-2.1", "Lesser General Public", "2.1"),
           ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3"))},
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all rights reserved": ["All rights reserved."],
}

_rng = np.random.default_rng(53)
_XOR = _rng.integers(0, 1 << 63, 64, dtype=np.uint64)
_TIMES = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)

Match = tuple[str, int, float]


class _Passage(NamedTuple):
    start: int
    end: int
    common: int  # words shared with the template
    name: str
    containment: float


def _step(length: int) -> int:
    """Words from one window to the next."""
    return max(1, length // 4)


def bands(length: int) -> int:
    """MinHash values to compare for templates of ``length`` words, so that a
    window half a step off, of a notice with :data:`CONTAINED` of its
    shingles, is missed with a chance of at most :data:`MISSED`."""
    shingles = max(1, length - WORDS + 1)
    if shingles == 1:
        return 1
    off = _step(length) // 2
    common = CONTAINED * max(1, shingles - off)
    return min(len(_XOR), ceil(log(MISSED) / log(1 - common / (2 * shingles - common))))


class Scanner:
    """Templates, prepared for scanning."""

    def __init__(self, templates: Mapping[str, list[str]]):
        self.own: list[tuple[str, np.ndarray]] = []
        self.by_length: dict[int, list[int]] = defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                _, run = next(T.slices(pa.array([text])))
                words, bounds = T.words(run, T.ALPHANUMERIC)
                if len(words):
                    self.by_length[len(words)].append(len(self.own))
                    self.own.append((name, np.unique(T.shingles(words, bounds, min(WORDS, len(words)))[0])))
        self.telling = [self._telling(name, own) for name, own in self.own]
        self.tables = {}
        for length, which in self.by_length.items():
            for j in range(bands(length)):
                values = np.array([((self.own[i][1] ^ _XOR[j]) * _TIMES[j]).min() for i in which])
                near = np.zeros(1 << 16, bool)
                near[values >> np.uint64(48)] = True
                self.tables[length, j] = near, values

    def _telling(self, name: str, own: np.ndarray) -> list[set[int]]:
        """For each template of another licence that holds enough of this one
        to be taken for it: the places in ``own`` of the shingles it lacks."""
        lacking = [np.flatnonzero(~np.isin(own, other)) for other_name, other in self.own if other_name != name]
        return [set(x.tolist()) for x in lacking if 0 < len(x) <= (1 - CONTAINED) * len(own) + 1e-9]

    def scan(self, run: pa.Array) -> list[list[Match]]:
        """Per text of a run: name, first word and containment of its notices."""
        words, bounds = T.words(run, T.ALPHANUMERIC)
        found: list[list[_Passage]] = [[] for _ in range(len(run))]
        if not len(words):
            return [[] for _ in found]
        row = np.repeat(np.arange(len(run)), np.diff(bounds))
        for k in {min(WORDS, n) for n in self.by_length}:
            grams = self._grams(words, bounds, row, k)
            tried = set()
            lengths = [n for n in self.by_length if min(WORDS, n) == k]
            for j in range(max(map(bands, lengths))):
                least = [np.where(grams == _NOTHING, _NOTHING, (grams ^ _XOR[j]) * _TIMES[j])]  # over 1, 2, 4 ... shingles
                for length in sorted(n for n in lengths if bands(n) > j):
                    wide = length - k + 1
                    while 2 << (len(least) - 1) <= wide and len(least[-1]) > 1 << (len(least) - 1):
                        half = 1 << (len(least) - 1)
                        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
                    level = least[min(len(least), wide.bit_length()) - 1]
                    at = np.arange(0, len(words), _step(length))
                    last = len(level) - 1
                    value = np.minimum(level[np.minimum(at, last)], level[np.minimum(at + max(0, wide - (1 << (wide.bit_length() - 1))), last)])
                    near, values = self.tables[length, j]
                    for i in np.flatnonzero(near[value >> np.uint64(48)]).tolist():
                        for which in np.flatnonzero(values == value[i]).tolist():
                            tried.add((int(at[i]), self.by_length[length][which], length))
            for (r, which, length), parts in self._around(bounds, row, tried).items():
                for a, b in parts:
                    found[r] += self._passages(grams[a:b], a - int(bounds[r]), which, length, k)
        return [_apart(passages) for passages in found]

    @staticmethod
    def _grams(words: np.ndarray, bounds: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
        """Shingle from each word on; :data:`_NOTHING` where the text ends before."""
        values, _ = T.shingles(words, np.array([0, len(words)]), k)
        out = np.full(len(words), _NOTHING)
        if len(words) >= k:
            out[:len(values)] = values
        out[np.arange(len(words)) + k > bounds[1:][row]] = _NOTHING
        return out

    @staticmethod
    def _around(bounds: np.ndarray, row: np.ndarray, tried: set[tuple[int, int, int]]) -> dict[tuple[int, int, int], list[list[int]]]:
        """Stretches of words around the windows retrieved, by text and
        template; those that touch are one."""
        out: dict[tuple[int, int, int], list[list[int]]] = defaultdict(list)
        for start, which, length in sorted(tried):
            for r in {int(row[start]), int(row[min(start + length, len(row)) - 1])}:
                a, b = max(int(bounds[r]), start - _step(length)), min(int(bounds[r + 1]), start + length + _step(length))
                parts = out[r, which, length]
                if parts and a <= parts[-1][1]:
                    parts[-1][1] = max(b, parts[-1][1])
                else:
                    parts.append([a, b])
        return out

    def _passages(self, grams: np.ndarray, first: int, which: int, length: int, k: int) -> Iterator[_Passage]:
        """All passages, overlapping ones too, that contain enough of a template."""
        name, own = self.own[which]
        at = np.flatnonzero(np.isin(grams, own))
        kinds, places = np.searchsorted(own, grams[at]).tolist(), at.tolist()
        for i, start in enumerate(places):
            seen: set[int] = set()
            for kind, place in zip(kinds[i:i + length + 2 * _step(length)], places[i:i + length + 2 * _step(length)]):
                if place - start >= length + 2 * _step(length) or len(seen) == len(own):
                    break
                if kind not in seen:
                    seen.add(kind)
                    if len(seen) / len(own) >= CONTAINED and all(seen & telling for telling in self.telling[which]):
                        yield _Passage(first + start, first + place + k, len(seen) + k - 1, name, len(seen) / len(own))


def _apart(passages: list[_Passage]) -> list[Match]:
    """Of passages that overlap, the one with the most words of its template,
    then the shortest; in order of their place."""
    kept = []
    taken = np.zeros(max((p.end for p in passages), default=0), bool)
    for p in sorted(passages, key=lambda p: (-p.common, p.end - p.start, p.start, p.name)):
        if not taken[p.start:p.end].any():
            taken[p.start:p.end] = True
            kept.append((p.name, p.start, p.containment))
    return sorted(kept, key=lambda m: m[1])


def licence_notices(text: Column | str, templates: Mapping[str, list[str]] = TEMPLATES) -> Column:
    """Notices in a text: name of the template, place (its first word found,
    from 0) and containment (share of the template's shingles), in order of
    their place.  A licence named several times has as many notices; of
    notices that overlap, the best counts.  Null and empty texts have none."""

    @F.arrow_udf("array<struct<name: string, place: int, containment: double>>")
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates)
        kind = pa.list_(pa.struct([("name", pa.string()), ("place", pa.int32()), ("containment", pa.float64())]))
        for batch in batches:
            found = [m for _, run in T.slices(batch) for m in scanner.scan(run)]
            yield pa.array([[dict(zip(("name", "place", "containment"), m)) for m in ms] for ms in found], kind)

    ship_package(SparkSession.active())
    return notices(text)


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents of a folder: doc_id, n_notices,
    licences (distinct names, comma-separated, in order of their first place)
    and notices."""
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", licence_notices("text").alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(F.array_distinct("notices.name"), ",").alias("licences"), "notices")
