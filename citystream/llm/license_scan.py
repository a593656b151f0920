"""License notices in texts, found by patience alignment with templates.

Words that occur once in both a stretch of text and a template anchor the two.
The longest run of anchors in the same order is kept, and the gaps between them
are aligned the same way. What share of a template finds its place is its
coverage, whatever was inserted, left out or changed between. Only the words that
name the license and its version have to be there, as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {}* as published by the Free Software Foundation, "
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_3 = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_4 = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by "

#: License notices, standard headers and the granting parts of short licenses, by
#: their SPDX identifiers. Names and versions stand between asterisks. Relatives that
#: differ in whole sentences are all listed, as one that is missing would be taken for the next.
TEMPLATES = {
    "Apache-1.1": ["Licensed under the *Apache* Software *License*, Version *1.1*."],
    "Apache-2.0": [
        "Licensed under the *Apache License*, Version *2.0*.",
        "Licensed under *Apache License 2.0*.",
        "Licensed under the *Apache License*, Version *2.0* (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at",
    ],
    **{
        f"CC-{short}-{version}": [
            f"Licensed under *CC {short} {version}*.",
            f"This work is licensed under a Creative Commons *{name} {version}* {scope} License.",
        ]
        for short, name in _CREATIVE_COMMONS.items()
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    },
    "CC0-1.0": [
        "Licensed under *CC0 1.0*.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her "
        "rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights and associated claims and causes of action",
    ],
    **{
        license_id: [
            f"This work is licensed under the *GNU {name}*, version *{version}*.",
            _GNU.format(name) + f"version *{version}* of the License.",
        ]
        for license_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"{license_id}-or-later": [_GNU.format(name) + f"either version *{version}* of the License, or (at your option) any *later* version."]
        for license_id, (name, version) in _GNU_LICENSES.items()
    },
    "MPL-1.1": ["The contents of this file are subject to the *Mozilla Public License* Version *1.1*."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public License*, v. *2.0*."],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the *Eclipse Public License* v*1.0*."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the *Eclipse Public License* *2.0*."],
    "BSD-2-Clause": ["Released under the *BSD 2-Clause* License.", _BSD_2],
    "BSD-3-Clause": ["Released under the *BSD 3-Clause* License.", _BSD_2 + _BSD_3],
    "BSD-4-Clause": [_BSD_2 + _BSD_4 + _BSD_3],
    "MIT": [
        "Released under the *MIT License*.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "ISC": [
        "Released under the *ISC License*.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "The software is provided as is and the author disclaims all warranties"
    ],
    "BSL-1.0": [
        "Distributed under the *Boost Software License*, Version *1.0*.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
        "and transmit the Software, and to prepare derivative works of the Software",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."
    ],
    "Artistic-2.0": ["Licensed under the *Artistic License*, Version *2.0*."],
    "OFL-1.1": ["This Font Software is licensed under the *SIL Open Font License*, Version *1.1*."],
}
#: A word, or a number with its parts, such as 4.0.
WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")


def words_of(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, given by first value, in which the second rises too."""
    tails, ends, before = [], [], []
    for i, (_, value) in enumerate(pairs):
        k = bisect_left(tails, value)
        tails[k : k + 1] = [value]
        ends[k : k + 1] = [i]
        before.append(ends[k - 1] if k else None)
    found, i = [], ends[-1] if ends else None
    while i is not None:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Places ``(in text, in template)`` of the words that patience alignment matches."""
    found, waiting = [], [(0, len(text), 0, len(template))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        where = {template[j]: j for j in range(c, d) if in_template[template[j]] == 1}
        anchors = longest_increasing([(i, where[text[i]]) for i in range(a, b) if in_text[text[i]] == 1 and text[i] in where])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            waiting += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(found)


class Notice:
    """A template with the words that lead to it, and those that name the license.

    Words between asterisks have to be in the text next to each other. At a coverage of at least ``least``, a text lacks fewer words than there are
    ``keys``, so it holds one of these.
    """

    def __init__(self, license_id: str, text: str, least: float):
        self.license_id, self.words = license_id, []
        self.names: list[range] = []
        for k, part in enumerate(text.split("*")):
            found = words_of(part)
            if k % 2:
                self.names.append(range(len(self.words), len(self.words) + len(found)))
            self.words += found
        missing = int(len(self.words) * (1 - least) + 1e-9)
        places = sorted(range(len(self.words)), key=lambda i: (self.words.count(self.words[i]), -len(self.words[i]), i))
        self.keys: dict[str, list[int]] = {}
        for i in places[: missing + 1]:
            self.keys.setdefault(self.words[i], []).append(i)

    def named_by(self, matched: list[tuple[int, int]]) -> bool:
        """Whether the matched places hold every name as it stands in the template."""
        shift = {j: i - j for i, j in matched}
        return all(name[0] in shift and all(shift.get(j) == shift[name[0]] for j in name) for name in self.names)


def find_notices(text: list[str], notices: list[Notice], least: float) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, first word, end)`` of each notice in a text; where several overlap, the one with most words in place."""
    found, taken = [], []
    for name, coverage, words, start, end in sorted(_candidates(text, notices, least), key=lambda x: (-x[2], -x[1], x[3], x[0])):
        k = bisect_left(taken, (start, end))
        if (k == 0 or taken[k - 1][1] <= start) and (k == len(taken) or taken[k][0] >= end):
            taken.insert(k, (start, end))
            found.append((name, coverage, start, end))
    return sorted(found, key=lambda x: x[2])


def _candidates(text: list[str], notices: list[Notice], least: float) -> Iterator[tuple[str, float, int, int, int]]:
    places: dict[str, list[int]] = {}
    wanted = {key for notice in notices for key in notice.keys}
    for i, word in enumerate(text):
        if word in wanted:
            places.setdefault(word, []).append(i)
    present = set(text)
    for notice in notices:
        size = len(notice.words)
        if sum(word in present for word in notice.words) < least * size - 1e-9:
            continue
        if any(notice.words[j] not in present for name in notice.names for j in name):
            continue
        slack = size // 4 + 1
        starts = sorted({i - at for key, found in notice.keys.items() for at in found for i in places.get(key, ())})
        end = -1
        for start in starts:
            if start < end:
                continue
            # Repeated words around a notice can hide anchors in it, so nearer limits are tried too.
            for before, after in ((slack, slack), (0, slack), (slack, 0), (0, 0)):
                a, b = max(0, start - before, end), min(len(text), start + size + after)
                matched = align(text[a:b], notice.words)
                if matched and len(matched) >= least * size - 1e-9 and notice.named_by(matched):
                    yield notice.license_id, len(matched) / size, len(matched), a + matched[0][0], a + matched[-1][0] + 1
                    end = a + matched[-1][0] + 1
                    break


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """Every license notice in every text that covers its template well enough.

    ``documents`` needs ``doc_id`` (integer) and ``text``. Returns ``doc_id``,
    ``license_id``, ``coverage`` (0 to 1), and the notice's place in words of letters
    or numbers: ``first_word`` and ``end_word``. A text with several notices has several
    rows, one without has none; nulls have none. Rows that repeat are scanned each.
    Template words between asterisks name the license: without them there is no notice.
    """
    notices = [Notice(license_id, text, least_coverage) for license_id, texts in templates.items() for text in texts]
    keys = sorted({key for notice in notices for key in notice.keys})
    pattern = "(?i)" + "|".join(map(re.escape, keys))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column(1), pattern), False)) if keys else batch.slice(0, 0)
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for found in find_notices(words_of(text), notices, least_coverage)
            ]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                names=["doc_id", "license_id", "coverage", "first_word", "end_word"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, license_id string, coverage double, first_word long, end_word long")
