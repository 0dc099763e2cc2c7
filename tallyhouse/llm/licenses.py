"""Find license notices in texts: winnowed fingerprints pick candidates, banded alignment measures them.

Of every few neighbouring word triples of a notice, the one with the least hash
is filed in an inverted index.  A text is looked up triple by triple; each hit
proposes a notice and where it would begin.  There, notice and text are aligned
word by word within a narrow band, which allows for changed, missing and added
words, such as names and years.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import license_texts
from tallyhouse.llm.words import hash_words, shingles, texts_as_bytes, word_spans

TRIPLE = 3
# One of this many neighbouring triples is filed, so any five words in a row hold a filed one.
WINNOW = 3
# How many words the text may run ahead of the notice or behind it, from where both last had three words in common.
BAND = 8

# Whole licenses, and notices as they stand in source files and at the foot of documents, by SPDX license identifier.
NOTICES = [
    ("MIT", license_texts.MIT),
    ("ISC", license_texts.ISC),
    ("BSD-2-Clause", license_texts.BSD_2_CLAUSE),
    ("BSD-3-Clause", license_texts.BSD_3_CLAUSE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
                         " published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                         " any later version"),
    ("GPL-2.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
                         " published by the Free Software Foundation; either version 2 of the License, or (at your option)"
                         " any later version"),
    *[(name, f"you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as published"
             f" by the Free Software Foundation, either version {version} of the License, or (at your option) any later version")
      for name, kind, version in [("LGPL-2.0-or-later", "Library", "2"), ("LGPL-2.1-or-later", "Lesser", "2.1"),
                                  ("LGPL-3.0-or-later", "Lesser", "3"), ("AGPL-3.0-or-later", "Affero", "3")]],
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]

_FOUND = "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


def find_licenses(docs: DataFrame, text: str = "text", *, notices: list[tuple[str, str]] = NOTICES,
                  min_coverage: float = 0.85) -> DataFrame:
    """Report the license notices in each whole text.

    Returns the documents without their text, and with ``licenses``, in text
    order: the license, its ``coverage``, the share of the notice's words that
    the text has in order, and its ``start`` and ``end`` in characters; and
    ``license_share``, the share of the text's words inside notices.  Input
    columns of these names are replaced.

    Notices cover ``min_coverage`` of their words at least.  Where notices
    overlap, the one with most words found counts, of equal ones that with the
    higher coverage, then the one listed first.  Null and empty texts have none.
    Repeated rows each get their result.
    """
    names = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "licenses", "license_share")]
    index = _index(notices)

    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        found = [_find(data, index, min_coverage) for data in texts_as_bytes(texts)]
        return pa.array([{"licenses": licenses, "share": share} for licenses, share in found],
                        pa.struct([("licenses", pa.list_(kind)), ("share", pa.float64())]))

    found = F.arrow_udf(find, f"struct<licenses: {_FOUND}, share: double>").asNondeterministic()(F.col(text))
    return (docs.select(*names, found.alias("_found"))
            .select(*names, F.col("_found.licenses").alias("licenses"), F.col("_found.share").alias("license_share")))


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, *word_spans(data))


def _index(notices: list[tuple[str, str]]) -> dict:
    """The filed triples of all notices, sorted, with their notice and place in it."""
    words = [_words(text) for _, text in notices]
    filed = set()
    for number, notice in enumerate(words):
        triples = shingles(notice, TRIPLE)
        for first in range(max(len(triples) - WINNOW + 1, min(len(triples), 1))):
            at = first + int(triples[first:first + WINNOW].argmin())
            filed.add((int(triples[at]), number, at))
    rows = sorted(filed)
    return {"triples": np.array([r[0] for r in rows], np.uint64), "notice": [r[1] for r in rows], "at": [r[2] for r in rows],
            "words": words, "names": [name for name, _ in notices]}


def _find(data: np.ndarray, index: dict, min_coverage: float) -> tuple[list[dict], float]:
    starts, ends = word_spans(data)
    words = hash_words(data, starts, ends)
    triples = shingles(words, TRIPLE)
    first = np.searchsorted(index["triples"], triples, "left")
    last = np.searchsorted(index["triples"], triples, "right")
    # Where each notice would begin.
    proposals = sorted({(index["notice"][row], int(at) - index["at"][row])
                        for at in np.flatnonzero(last > first) for row in range(first[at], last[at])})
    found, previous, free = [], None, 0
    for number, begin in proposals:
        if number != previous:
            previous, free = number, 0
        notice = index["words"][number]
        # A notice may be repeated at once, so each match leaves the words after it to the next.
        while len(matched := align(notice, words, begin, free)) >= min_coverage * len(notice):
            end = matched[-1] + 1
            # Of equal matches that end there, the one that starts last.
            back = align(notice[::-1], words[free:end][::-1], 0)
            start = end - 1 - back[-1] if len(back) >= len(matched) else matched[0]
            found.append((-len(matched), -len(matched) / len(notice), number, start, end))
            free = end
    taken = np.zeros(len(words), bool)
    licenses = []
    for _, coverage, number, begin, end in sorted(found):
        if not taken[begin:end].any():
            taken[begin:end] = True
            licenses.append((begin, end, number, -coverage))
    # Characters begin at all bytes but 10xxxxxx.
    character = (lambda at: int(np.count_nonzero((data[:at] & 0xC0) != 0x80)))
    return ([{"license": index["names"][number], "coverage": coverage, "start": character(starts[begin]),
              "end": character(ends[end - 1])} for begin, end, number, coverage in sorted(licenses)],
            float(taken.mean()) if len(words) else 0.0)


def align(notice: np.ndarray, words: np.ndarray, begin: int, free: int = 0) -> list[int]:
    """Positions in ``words`` of a longest common subsequence with ``notice``, near where the notice would stand from ``begin``.

    Words before ``free`` don't count.
    """
    # For each length, the common subsequence that ends soonest, as linked (position, rest) pairs.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, word in enumerate(notice):
        low, runs = max(begin + i - BAND, free), []
        for at in (np.flatnonzero(words[low:max(begin + i + BAND + 1, 0)] == word) + low)[::-1].tolist():
            length = bisect_left(ends, at)
            chain = (at, chains[length - 1] if length else None)
            ends[length:length + 1], chains[length:length + 1] = [at], [chain]
            if i >= 2 and at >= 2 and words[at - 1] == notice[i - 1] and words[at - 2] == notice[i - 2]:
                runs.append(at - i)
        # Added and missing words add up in a long text, so the band follows.
        begin = min(runs, key=lambda run: abs(run - begin), default=begin)
    matched, chain = [], chains[-1] if chains else None
    while chain:
        matched.append(chain[0])
        chain = chain[1]
    return matched[::-1]
