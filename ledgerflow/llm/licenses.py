"""Licence notices in documents, by patience alignment.

Words that occur once in both a stretch of text and a template are anchors.
The longest increasing run of anchors aligns the two; the gaps between anchors
are aligned in the same way. The share of the template that is aligned is its
coverage, so a notice with changed or missing words is still found. Words that
tell one licence from another must all be there, side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import SPACE, hash_words, text_slices, word_spans
from ledgerflow.session import ship_package
from ledgerflow.sources.tables import read_table

LEAST_COVERAGE = 0.8

_GNU_HEADER = (
    "This %s is free software; you can redistribute it and/or modify it under the terms of the {GNU %s} License "
    "as published by the Free Software Foundation, either version {%s} of the License, or (at your option) any later version.")
_GNU = {
    "GPL-2.0": ("program", "General Public", "2"), "GPL-3.0": ("program", "General Public", "3"),
    "LGPL-2.1": ("library", "Lesser General Public", "2.1"), "LGPL-3.0": ("library", "Lesser General Public", "3"),
    "AGPL-3.0": ("program", "Affero General Public", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so")

_SENTENCES = {
    "All-Rights-Reserved": ("{All rights reserved}.",),
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0}.",
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "BSD": (
        "Released under the {BSD} License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "BSD-2-Clause": ("Released under the {BSD 2-Clause} License.", "Released under the {2-Clause BSD} License."),
    "BSD-3-Clause": (
        "Released under the {BSD 3-Clause} License.", "Released under the {3-Clause BSD} License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."),
    "ISC": (
        "Released under the {ISC} License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MIT": ("Released under the {MIT} License.", _PERMISSION + ", {subject to the following conditions}"),
    "MIT-0": ("Released under the {MIT No Attribution} License.", _PERMISSION + "."),
    "MPL-2.0": (
        "Licensed under the {Mozilla Public} License, version {2.0}.",
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}."),
} | {
    name: ("This work is licensed under the {GNU %s} License, version {%s}." % (title, version),
           _GNU_HEADER % (work, title, version))
    for name, (work, title, version) in _GNU.items()
} | {
    f"CC-{short}-{version}": (f"Licensed under {{CC {short} {version}}}.", *(
        notice % f"{{Creative Commons {name} {version}}}"
        for name in dict.fromkeys((title, re.sub("(?<=[a-z])(?=[A-Z])", " ", title)))
        for notice in ("%s", "This work is licensed under a %s International License.")))
    for short, title in _CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")
}

#: Notices by licence identifier. Words in one pair of braces name the licence or its version.
NOTICES = {
    name: texts if name in ("All-Rights-Reserved", "BSD") else (*texts, f"SPDX-License-Identifier: {{{name}}}")
    for name, texts in _SENTENCES.items()
}

_BETWEEN = SPACE.copy()
_BETWEEN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def increasing(values: list[int]) -> list[int]:
    """The indexes of a longest increasing subsequence, by patience piles."""
    tops, piles, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    found, at = [], piles[-1] if piles else -1
    while at != -1:
        found.append(at)
        at = before[at]
    return found[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned (text, template) positions, in order."""
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        places = {word: i for i, word in enumerate(template[c:d], c) if in_template[word] == 1}
        anchors = [(i, places[text[i]]) for i in range(a, b) if in_text[text[i]] == 1 and text[i] in places]
        anchors = [anchors[i] for i in increasing([t for _, t in anchors])]
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:])]
    return sorted(found)


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets, _BETWEEN)
        words = hash_words(data, starts, ends, fold_case=True)
        at = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            yield first + i, words[at[i]:at[i + 1]]


#: The word before a notice that denies it.
NOT = next(_words(pa.array(["not"])))[1][0]


class Template(NamedTuple):
    """A notice's words, and the (first, end) positions of those that name its licence."""

    name: str
    words: np.ndarray
    naming: list[tuple[int, int]]


def read_templates(notices: Mapping[str, Sequence[str]]) -> list[Template]:
    templates = []
    for name, texts in notices.items():
        for text in texts:
            parts = re.split(r"[{}]", text)
            words = [w for _, w in _words(pa.array(parts, pa.string()))]
            ends = np.cumsum([len(w) for w in words]).tolist()
            if ends[-1]:
                templates.append(Template(name, np.concatenate(words), list(zip(ends[0::2], ends[1::2]))))
    return templates


def find_notices(words: np.ndarray, template: Template, least: float) -> Iterator[tuple[int, int, int]]:
    """(aligned words, first word, end word) of each place where a text follows the template.

    A stretch is aligned only where it holds enough words of the template for
    the coverage asked for, so no place is lost.
    """
    needed = int(np.ceil(least * len(template.words) - 1e-9))
    hits = np.flatnonzero(np.isin(words, template.words))
    reach = 2 * len(template.words)
    at, wanted = 0, template.words.tolist()
    while at + needed <= len(hits):
        if hits[at + needed - 1] - hits[at] >= reach:
            at += 1
            continue
        low = int(hits[at])
        pairs = align(words[low:low + reach].tolist(), wanted)
        place = {k: i for i, k in pairs}
        named = all(place.get(k, -1) == place.get(first, -2) + k - first for first, end in template.naming for k in range(first, end))
        if len(pairs) >= needed and pairs[0][0] == 0 and named:
            end = low + pairs[-1][0] + 1
            yield len(pairs), low, end
            at = int(np.searchsorted(hits, end))
        else:
            at += 1


def best_notices(words: np.ndarray, templates: list[Template], least: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first word, end word) of each notice; where several templates fit, the one with most words aligned."""
    present = set(np.unique(words).tolist())
    found = []
    for template in templates:
        wanted = template.words.tolist()
        if (all(present.issuperset(wanted[first:end]) for first, end in template.naming)
                and sum(w in present for w in wanted) >= least * len(wanted) - 1e-9):
            found += [(-n, -n / len(wanted), low, end, template.name) for n, low, end in find_notices(words, template, least)]
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, low, end, name in sorted(found):
        if all(end <= first or low >= last for _, _, first, last in kept):
            kept.append((name, -coverage, low, end))
    return sorted((n for n in kept if not n[2] or words[n[2] - 1] != NOT), key=lambda notice: notice[2])


def _scanner(templates: list[Template], least: float):
    known = np.zeros(1 << 16, dtype=bool)
    for template in templates:
        known[template.words & np.uint64(0xFFFF)] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, words in _words(batch.column(1)):
                if known[words & np.uint64(0xFFFF)].any():
                    rows += [(i, *notice) for notice in best_notices(words, templates, least)]
            if rows:
                at, names, coverage, start, end = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(names), pa.array(coverage, pa.float64()),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                    names=["doc_id", "license", "coverage", "first_word", "end_word"])
    return scan


def license_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """Every place where a document follows a licence notice.

    ``notices`` has the texts of each licence; words in braces must stand in the
    document side by side. Licences without a text in it are not found. A place
    follows a notice if enough of the notice's words stand in order within twice
    its length; one right after the word "not" doesn't count.

    ``docs`` needs ``doc_id`` and ``text``. Words are letters and digits, A-Z
    read as a-z. Returns ``doc_id``, ``license``, ``coverage`` (aligned share of
    the template, at least ``least``), ``first_word`` and ``end_word`` (word
    numbers in the text). Places don't overlap: the notice with most words aligned
    is kept. Null and empty texts have no notice, templates without words none either; repeated rows are
    reported as often as they occur. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scanner(read_templates(notices), least), "doc_id long, license string, coverage double, first_word long, end_word long")


def license_notices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
