"""Find licence notices in texts by patience alignment with templates.

Words that occur once in the text and once in the template are anchors.  The
longest run of anchors that keeps its order in both is trusted, and the gaps
between them are aligned in the same way.  The share of the template's words that
end up aligned is its coverage, so a notice with small changes is still found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.wordstream import ALPHANUMERIC, utf8, words

#: Name and version of the licences that share the wording of the GNU notices.
GNU = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.0": ("GNU Library General", "2"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}
#: The Creative Commons licences, by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Wording of common licence notices.  What stands in braces tells a licence from its
#: relatives, so a notice must have it word for word.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, {Version 2.0}",
    "Apache-2.0-header": "Licensed under the Apache License, {Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. {2.0}",
    "all-rights-reserved": "All rights reserved",
    "copyright-all-rights-reserved": "Copyright All rights reserved",
}
for _name, (_family, _version) in GNU.items():
    TEMPLATES[_name] = f"This work is licensed under the {{{_family}}} Public License, {{version {_version}}}"
    TEMPLATES[f"{_name}-header"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_family}}} Public License as published "
        f"by the Free Software Foundation, either {{version {_version}}} of the License, or (at your option) any later version.")
for _short, _long in CREATIVE_COMMONS.items():
    for _version in ("4.0", "3.0"):
        TEMPLATES[f"CC-{_short}-{_version}"] = f"Licensed under CC {{{_short} {_version}}}"
        TEMPLATES[f"CC-{_short}-{_version}-name"] = f"Licensed under a Creative Commons {{{_long} {_version}}} License"
COVERAGE = 0.85
#: An aligned notice may be so many times as long in the text as in the template.
SPREAD = 2


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence, by piling cards."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
        back[i] = piles[pile - 1] if pile else -1
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(at)
        at = back[at]
    return out[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places in text and template whose words are aligned, in order."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {word: c + i for i, word in enumerate(template[c:d]) if there[word] == 1}
        anchors = [(a + i, place[word]) for i, word in enumerate(text[a:b]) if here[word] == 1 and word in place]
        kept = [anchors[i] for i in longest_increasing([y for _, y in anchors])]
        pairs += kept
        edges = [(a - 1, c - 1), *kept, (b, d)]
        if kept:
            todo += [(x + 1, z, y + 1, w) for (x, y), (z, w) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def _starts(places: np.ndarray, text: np.ndarray, template: np.ndarray, least: float) -> list[int]:
    """Which of ``places`` can begin a notice: from there on, within the length that
    a notice can have, stand ``least`` words of the template, each counted at most
    as often as the template has it."""
    stops = np.searchsorted(places, places + SPREAD * len(template))
    if not len(places) or (stops - np.arange(len(places))).max() < least:
        return []
    own, missing = text[places].tolist(), Counter(template.tolist())
    out, have, read = [], 0, 0
    for i, stop in enumerate(stops.tolist()):
        for word in own[read:stop]:
            have += missing[word] > 0
            missing[word] -= 1
        read = stop
        if have >= least:
            out.append(i)
        missing[own[i]] += 1
        have -= missing[own[i]] > 0
    return out


class Template(NamedTuple):
    """A notice's words as numbers, each number once, and the passages
    (first word, word after the last) that a text must have word for word."""
    words: np.ndarray
    kinds: np.ndarray
    fixed: list[tuple[int, int]]


def notices(text: np.ndarray, templates: dict[str, Template], coverage: float) -> list[tuple[str, float, int, int]]:
    """(name, coverage, first word, word after the last) of the notices in a text.

    Words are numbers from 0, and -1 in a text for a word of no template.  A notice
    is looked for from every place where one can begin.  Those with the most aligned
    words are taken first; one that overlaps them is aligned again with what is left.
    """
    shared = np.flatnonzero(text >= 0)
    present = np.zeros(1 + max((int(t.kinds[-1]) for t in templates.values() if len(t.kinds)), default=0), bool)
    present[text[shared]] = True
    places: dict[str, np.ndarray] = {}
    found: list[tuple] = []

    def look(name: str, low: int, end: int) -> None:
        template = templates[name]
        part = places[name][low : np.searchsorted(places[name], end)]
        pairs = align(text[part].tolist(), template.words.tolist())
        if not pairs or len(pairs) < coverage * len(template.words) - 1e-9:
            return
        at = {there: int(part[here]) for here, there in pairs}
        if all(at.get(i, -1) == at.get(a, -2) + i - a for a, b in template.fixed for i in range(a, b)):
            start, stop = int(part[pairs[0][0]]), int(part[pairs[-1][0]]) + 1
            heappush(found, (-len(pairs), stop - start, len(template.words), start, name, low))

    for name, template in templates.items():
        size = len(template.words)
        least = coverage * size - 1e-9
        if not size or np.count_nonzero(~present[template.kinds]) > size - least or not all(
                present[template.words[a:b]].all() for a, b in template.fixed):
            continue
        places[name] = shared[np.isin(text[shared], template.kinds)]
        for low in _starts(places[name], text, template.words, least):
            look(name, low, int(places[name][low]) + SPREAD * size)
    best: list[tuple[int, int, str, float]] = []  # in order, without overlaps
    while found:
        aligned, width, size, start, name, low = heappop(found)
        at = bisect_left(best, (start,))
        if at and best[at - 1][1] > start:
            at -= 1
        if at < len(best) and best[at][0] < start + width:
            if places[name][low] < best[at][0]:
                look(name, low, best[at][0])
        else:
            best.insert(at, (start, start + width, name, -aligned / size))
    return [(name, share, start, stop) for start, stop, name, share in best]


def _read(templates: dict[str, str]) -> tuple[np.ndarray, dict[str, Template]]:
    """The sorted hashes of all template words, whose places number them, and the templates."""
    pieces = [re.split("[{}]", t) for t in templates.values()]  # every second one is fixed
    found = words(*utf8(pa.array([" ".join(p) for p in pieces], pa.large_string())), ALPHANUMERIC)
    vocabulary, number = np.unique(found.hashes, return_inverse=True)
    out = {}
    for i, (name, parts) in enumerate(zip(templates, pieces, strict=True)):
        own = number[found.first[i] : found.first[i + 1]]
        ends = words(*utf8(pa.array(parts, pa.large_string())), ALPHANUMERIC).first.tolist()
        out[name] = Template(own, np.unique(own), list(zip(ends[1:], ends[2:], strict=False))[::2])
    return vocabulary, out


def _scanned(templates: dict[str, str], coverage: float):
    vocabulary, known = _read(templates)
    least = min((coverage * len(t.kinds) for t in known.values()), default=0)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))

    def hits(text: np.ndarray) -> list[dict]:
        return [dict(zip(("license", "coverage", "start", "stop"), n, strict=True)) for n in notices(text, known, coverage)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = words(*utf8(batch.column(1)), ALPHANUMERIC)
            text = np.full(len(own.hashes), -1)
            if len(vocabulary):
                at = np.minimum(np.searchsorted(vocabulary, own.hashes), len(vocabulary) - 1)
                text = np.where(vocabulary[at] == own.hashes, at, -1)
            template_words = np.append(0, np.cumsum(text >= 0))
            enough = np.diff(template_words[own.first]) >= max(1, least)  # else no template can be covered
            out = [hits(text[own.first[i] : own.first[i + 1]]) if enough[i] else [] for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["id", "notices"])
    return run


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and notices, an array of license, coverage,
    start and stop (places among the text's words), in order.

    A template's words in braces must stand in the text as they are.
    Words are compared without case or punctuation.  Where notices overlap, the one
    with the most aligned words stays.  A null or empty text has none; rows that
    repeat come back as often, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scanned(TEMPLATES if templates is None else templates, coverage),
                            "id long, notices array<struct<license:string,coverage:double,start:int,stop:int>>").withColumnRenamed("id", id_col)
