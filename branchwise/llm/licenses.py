"""License notices in documents, found by aligning them with known wordings.

A wording and a piece of text are aligned by patience: words unique to both
anchor the alignment and the gaps between them are aligned in turn.  The share
of the wording's words that find a partner is its coverage, so a notice with a
few words changed, added or left out is still found.  Words that name a license
or its version must all be there, and no others among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.alignment import patience

#: Common license notices and the wording that marks them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "All rights reserved."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-2.0", "GNU General Public License, Version 2"),
    ("GPL-3.0", "GNU General Public License, Version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, Version 3"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
]
#: Licenses known by their identifier in a line such as ``SPDX-License-Identifier: MIT``.
IDENTIFIERS = """
    0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0
    CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC
    LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib
""".split()
#: Words that tell licenses apart, besides numbers.
NAMES = frozenset(
    "mit bsd isc apache gnu lesser library affero mozilla eclipse cc nc sa nd creative noncommercial sharealike noderivatives".split()
)
WORD = re.compile(r"[^\W_]+")
FOUND = "doc_id long, license string, start int, end int, coverage double"


def naming(words: list[str]) -> list[str]:
    """The words that name a license or its version, in order."""
    return [word for word in words if word in NAMES or word.isdecimal()]


class Wording:
    """One notice's words, how many must be found, and words of which any such text has at least one."""

    def __init__(self, license_id: str, text: str, coverage: float):
        self.license_id = license_id
        self.words = WORD.findall(text.lower())
        self.needed = ceil(coverage * len(self.words) - 1e-9)
        by_length = sorted(range(len(self.words)), key=lambda at: (-len(self.words[at]), at))
        self.names = naming(self.words)
        named = [at for at in by_length if self.words[at] in NAMES]
        self.places: dict[str, list[int]] = {}
        for at in named[:1] or by_length[: len(self.words) - self.needed + 1]:
            self.places.setdefault(self.words[at], []).append(at)

    def search(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """First word, end word and number of words matched of every notice, left to right."""
        size, slack, done = len(self.words), len(self.words) // 4 + 1, 0
        for at, word in enumerate(words):
            for place in self.places.get(word, ()) if at >= done else ():
                found = next(filter(None, (self.aligned(words, max(done, at - place - more), at - place + size + more) for more in (slack, 0))), None)
                if found:
                    done = found[1]
                    yield found
                    break

    def aligned(self, words: list[str], first: int, last: int) -> tuple[int, int, int] | None:
        """The notice between two places, if enough words match and the names are the same."""
        matched = patience(words[first:last], self.words)
        if len(matched) < self.needed:
            return None
        start, end = first + matched[0][0], first + matched[-1][0] + 1
        return (start, end, len(matched)) if naming(words[start:end]) == self.names else None


def wordings_of(wordings: list[tuple[str, str]] = NOTICES, coverage: float = 0.8) -> list[Wording]:
    """The given wordings, and the identifier lines, of which every word must be there."""
    return [Wording(*row, coverage) for row in wordings] + [Wording(name, f"SPDX-License-Identifier: {name}", 1) for name in IDENTIFIERS]


def notices(text: str, wordings: list[Wording]) -> list[tuple[str, int, int, float]]:
    """License, start, end (in characters) and coverage of the notices in a text; of overlapping ones the longest."""
    spans = [(match.start(), match.end(), match[0].lower()) for match in WORD.finditer(text)]
    words = [word for _, _, word in spans]
    found = [(-count, first, end, w) for w in wordings for first, end, count in w.search(words)]
    kept: list[tuple[int, int, int, Wording]] = []
    for row in sorted(found, key=lambda row: row[:3]):
        if all(row[2] <= first or end <= row[1] for _, first, end, _ in kept):
            kept.append(row)
    return [(w.license_id, spans[a][0], spans[b - 1][1], -n / len(w.words)) for n, a, b, w in sorted(kept, key=lambda row: row[1])]


def license_notices(documents: DataFrame, wordings: list[tuple[str, str]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """Every license notice in every document: doc_id, license, start, end and coverage.

    A text without any of the words of which each notice must have one is
    skipped before it is aligned.  Missing and blank texts and empty tables
    have no notices, repeated rows give repeated results, and other columns are
    ignored.
    """
    known = wordings_of(wordings, coverage)
    telling = "|".join(sorted({word for wording in known for word in wording.places}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"doc_id": row["doc_id"], "license": name, "start": start, "end": end, "coverage": share}
                for row in batch.to_pylist()
                for name, start, end, share in notices(row["text"], known)
            ]
            kinds = zip(("doc_id", "license", "start", "end", "coverage"), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()), strict=True)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds)))

    likely = documents.where(F.col("text").rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{telling})(?![\p{{L}}\p{{N}}])"))
    return likely.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)
