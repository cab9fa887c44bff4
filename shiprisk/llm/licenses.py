"""License scans: MinHash bands over overlapping text windows retrieve license templates, exact containment decides.

Texts and templates are lower-cased words without outer signs, in shingles of ``SHINGLE`` words; words of signs
only are left out, so that comment marks at line breaks do not part a notice. A window has
``WINDOW`` shingles and starts every half window. It retrieves a template if the two have the same smallest
hash in any of ``BANDS`` bands of one hash each: with one of the window's shingles in the template, this misses
at (1 - 1/8) ** 64, once in five thousand; with more, far less often. A template that a window retrieves is
then looked for around it, and found if at least ``CONTAINED`` of its shingles are really there. Licenses share
much of their wording, so of finds that overlap only the one with most shingles counts.

Defined cases: a null or empty text has no license; a license found several times in a text is reported once,
at its best match, the first of equals; a template of fewer words than a shingle is refused.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.texts import IS_SPACE, hash_ngrams, hash_spans, map_texts, split_words

SHINGLE, WINDOW, BANDS, CONTAINED = 5, 8, 64, 0.8
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

def _gnu_header(name: str, version: str) -> str:
    return (f"free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met")
_BSD_TWO = (_BSD_START + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"

#: Usual notices, file headers, titles and main passages of common licenses: license id and wording.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-1.0", _gnu_header("General Public License", "1")),
    ("GPL-2.0", _gnu_header("General Public License", "2")),
    ("GPL-3.0", _gnu_header("General Public License", "3")),
    ("LGPL-2.0", _gnu_header("Library General Public License", "2")),
    ("LGPL-2.1", _gnu_header("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _gnu_header("Lesser General Public License", "3")),
    ("AGPL-3.0", _gnu_header("Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("BSD-3-Clause", _BSD_START),
    ("BSD-2-Clause", _BSD_TWO + _BSD_END),
    ("BSD-3-Clause", _BSD_TWO + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission. " + _BSD_END),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
#: What short notices call the licenses.
NAMES = {
    "MIT": ["MIT License", "MIT"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
} | {
    f"{short}-{version}": [f"{gnu}{name} {v}" for gnu in ("GNU ", "") for name in (f"{kind}General Public License", short)
                           for v in (f"version {version}", f"v{version}", f"v{short_version}", f"version {short_version}", version, short_version)]
    + [f"{short}v{short_version}", f"{short}-{version}"]
    for short, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
    for short_version in [version.removesuffix(".0")]
} | {
    f"CC-{kind}-{version}": [f"{cc} {kind} {version}" for cc in ("CC", "Creative Commons")] + [f"CC-{kind}-{version}"] + [
        f"Creative Commons {'-'.join(_CC_TERMS[t] for t in kind.split('-'))} {version}"]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")
}
_VERBS = ("licensed", "released", "distributed", "available", "published", "provided")


def short_notices(names: dict[str, list[str]] = NAMES) -> list[tuple[str, str]]:
    """Notices such as "licensed under the MIT License", with no more words before a name than a shingle needs.

    Other words around them then do not matter, and as few shingles as they have must all be there.
    """
    out = []
    for license_id, called in names.items():
        for name in called:
            words = len(name.split())
            starts = [f"{verb} {under}" for verb in _VERBS for under in ("under the", "under")] + ["the terms of the", "terms of the"]
            if words > 2:
                starts = ["under the", "under a", "of the", *(f"{verb} under" for verb in _VERBS)]
            elif words == 1:
                starts = [f"{be} {verb} under the" for verb in _VERBS for be in ("is", "are")] + [
                    f"{what} is {verb} under" for verb in _VERBS for what in ("project", "software", "code", "work", "program", "library")
                ] + ["under the terms of the", "the terms of the"]
            out += [(license_id, f"{start} {name}") for start in starts if len(start.split()) + words >= SHINGLE]
    return out


_BAND_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SIGN = np.isin(np.arange(256), list(SIGNS))


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, each text's offsets, and the number of each shingle's first word in its text.

    Words of signs only, such as comment marks, are in no shingle but count as words.
    """
    w = split_words(texts, lower=True)
    plain = ~(_IS_SIGN | IS_SPACE)[w.data]
    places, before = np.flatnonzero(plain), np.concatenate(([0], np.cumsum(plain)))
    kept = np.flatnonzero(before[w.ends] > before[w.starts])
    starts, ends = places[before[w.starts[kept]]], places[before[w.ends[kept]] - 1] + 1
    first = np.searchsorted(kept, w.first)
    shingles, offsets = hash_ngrams(hash_spans(w.data, starts, ends), first, SHINGLE)
    sizes = np.diff(offsets)
    word = np.arange(len(shingles)) + np.repeat(first[:-1] - offsets[:-1], sizes)
    return shingles, offsets, kept[word] - np.repeat(w.first[:-1], sizes)


def band_minimums(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each window [window, band]; the last window ends with the last shingle."""
    half = WINDOW // 2
    blocks = max(-(-len(shingles) // half), 1)
    padded = np.concatenate((shingles, np.repeat(shingles[-1:], blocks * half - len(shingles))))
    least = np.empty((blocks, BANDS), np.uint32)
    for at in range(0, blocks, 4096):
        part = padded[at * half:(at + 4096) * half]
        for band, factor in enumerate(_BAND_FACTORS):
            least[at:at + 4096, band] = ((part * factor) >> np.uint64(32)).reshape(-1, half).min(axis=1)
    return np.minimum(least[:-1], least[1:]) if blocks > 1 else least


class Match(NamedTuple):
    """``count`` shingles of template ``k``, a ``share`` of it, between the shingles ``start`` and ``end``."""

    count: int
    share: float
    start: int
    end: int
    k: int


class Scanner:
    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        hashes = [shingle_hashes([t.encode()])[0] for _, t in templates]
        if not all(map(len, hashes)):
            raise ValueError(f"a template needs at least {SHINGLE} words")
        self.shingles, self.lengths = [np.unique(h) for h in hashes], [len(h) for h in hashes]
        rows = [(k, window) for k, h in enumerate(hashes) for window in band_minimums(h)]
        least, owners = np.array([window for _, window in rows]), np.array([k for k, _ in rows])
        order = np.argsort(least, axis=0, kind="stable")
        #: Each band's smallest hashes in order, and the templates that have them.
        self.values, self.owners = np.take_along_axis(least, order, axis=0).T.copy(), owners[order].T.astype(np.int32)
        self.likely = np.zeros((BANDS, 1 << 16), bool)
        self.likely[np.arange(BANDS), least & 0xFFFF] = True

    def best_match(self, shingles: np.ndarray, begin: int, end: int, k: int) -> list[Match]:
        """Every place between ``begin`` and ``end`` that holds enough of a template, the best of those that overlap."""
        own, length = self.shingles[k], self.lengths[k]
        there = begin + np.flatnonzero(np.isin(shingles[begin:end], own))
        which = np.searchsorted(own, shingles[there]).tolist()
        there, seen, upto, out = there.tolist(), Counter(), 0, []
        for i, at in enumerate(there):
            while upto < len(there) and there[upto] < at + length:
                seen[which[upto]] += 1
                upto += 1
            if len(seen) >= CONTAINED * len(own):
                found = Match(len(seen), len(seen) / len(own), at, there[upto - 1] + 1, k)
                if not out or at >= out[-1].end:
                    out.append(found)
                elif found.count > out[-1].count:
                    out[-1] = found
            seen[which[i]] -= 1
            if not seen[which[i]]:
                del seen[which[i]]
        return out

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, float, int]]]:
        """License id, containment and number of the first word of every license found, for each text."""
        shingles, first, numbers = shingle_hashes(texts)
        best: list[dict[str, tuple[float, int]]] = [{} for _ in texts]
        if len(shingles):
            least = band_minimums(shingles)
            retrieved = set()
            for band in range(BANDS):
                values = least[:, band]
                windows = np.flatnonzero(self.likely[band, values & 0xFFFF])
                low, high = (np.searchsorted(self.values[band], values[windows], side) for side in ("left", "right"))
                for i in np.flatnonzero(high > low).tolist():
                    retrieved |= {(k, int(windows[i])) for k in self.owners[band, low[i]:high[i]].tolist()}
            half = WINDOW // 2
            spans: dict[tuple[int, int], list[list[int]]] = {}
            for k, window in sorted(retrieved):
                # A window may reach over the end of a text; each text that it touches is looked at by itself.
                low, high = window * half, min(window * half + WINDOW, len(shingles))
                for text in range(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, high, "left")):
                    begin, end = max(first[text], low - self.lengths[k]), min(first[text + 1], high + self.lengths[k])
                    known = spans.setdefault((text, k), [])
                    if known and begin <= known[-1][1]:
                        known[-1][1] = max(end, known[-1][1])
                    elif begin < end:
                        known.append([begin, end])
            matches = [m for (_, k), known in spans.items() for begin, end in known for m in self.best_match(shingles, begin, end, k)]
            covered = np.zeros(len(shingles), bool)
            for m in sorted(matches, key=lambda m: (-m.count, -m.share, m.start, m.k)):
                if not covered[m.start:m.end].any():
                    covered[m.start:m.end] = True
                    name, text = self.names[m.k], int(np.searchsorted(first, m.start, "right")) - 1
                    best[text][name] = max(best[text].get(name, (0.0, 0)), (m.share, -int(numbers[m.start])))
        return [[(name, share, -at) for name, (share, at) in sorted(found.items())] for found in best]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``license``, ``containment`` and ``first_word`` (from 0) for every license found in a document.

    Without ``templates``, those are ``TEMPLATES`` and the short notices.
    """
    scanner = Scanner(TEMPLATES + short_notices() if templates is None else templates)
    found = map_texts(docs, [key], "found array<struct<license: string, containment: double, first_word: int>>",
                      lambda texts: [[[dict(zip(("license", "containment", "first_word"), f)) for f in fs] for fs in scanner.scan(texts)]], text)
    return found.select(key, F.inline("found"))
