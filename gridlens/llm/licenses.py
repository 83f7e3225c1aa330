"""Licence notices in texts, by their likeness to templates.

A passage and a template are compared by the Dice coefficient of their word bigrams. Passages may begin and end
anywhere, also across lines; those with too few of a template's bigrams for the wanted likeness are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import LOWER_WORDS, Words, map_texts, split_words, text_bytes, with_columns, with_fields

LIKENESS = 0.8

#: Usual notices of public licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
]

FOUND = "array<struct<license:string,likeness:double,start:bigint,end:bigint>>"
#: Bigrams of passages compared at once.
BLOCK = 1 << 20


class Templates:
    """Licence templates as sets of word bigrams."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        words = split_words(pa.array([t for _, t in templates]))
        self.names, self.least, self.vocabulary = [n for n, _ in templates], least, words.distinct
        self.base = len(words.distinct) + 1
        bigrams = [self.bigrams(words.codes[e - c : e] + 1) for e, c in zip(words.ends, words.counts, strict=True)]
        self.sizes = np.array([len(b) for b in bigrams])
        # a passage with fewer common or more own bigrams than these cannot be like enough
        self.fewest = np.maximum(np.ceil(self.sizes * least / (2 - least) - 1e-9), 1).astype(np.int64)
        self.longest = ((words.counts - 1) * (2 - least) / least + 1e-9).astype(np.int64)
        self.known = np.unique(np.concatenate(bigrams))
        self.has = np.zeros((len(self.known), len(templates)), np.float32)
        for i, b in enumerate(bigrams):
            self.has[np.searchsorted(self.known, b), i] = 1

    def bigrams(self, codes: np.ndarray) -> np.ndarray:
        return np.unique(codes[:-1].astype(np.int64) * self.base + codes[1:])

    def search(self, texts: pa.Array) -> pa.ListArray:
        """The licence notices in each text."""
        words = split_words(texts)
        known = np.asarray(pc.fill_null(pc.index_in(words.distinct, value_set=self.vocabulary), -1)).astype(np.int64) + 1
        codes, text = known[words.codes], np.repeat(np.arange(len(texts)), words.counts)
        pair = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0) & (text[:-1] == text[1:]))
        number = codes[pair] * self.base + codes[pair + 1]
        at = np.minimum(np.searchsorted(self.known, number), len(self.known) - 1)
        shared = self.known[at] == number
        pair, at = pair[shared], at[shared]
        before, found = None, []
        for i, (fewest, longest) in enumerate(zip(self.fewest, self.longest, strict=True)):
            spots = pair[self.has[at, i] > 0]
            first, last = spots[: max(len(spots) - fewest + 1, 0)], spots[fewest - 1 :]
            first = first[(last - first < longest) & (text[first] == text[last])]
            if len(first):
                before = _before(words) if before is None else before
                common = np.zeros(len(before), bool)
                common[spots] = True
                for block in np.array_split(first, len(first) * longest // BLOCK + 1):
                    found.append(self._passages(i, block, words.ends[text[block]] - 1, before, common))
        best, top, first, last = _apart(*map(np.concatenate, zip(*found, strict=True)), len(codes)) if found else [np.empty(0, np.int64)] * 4
        begin, end = _places(texts, first, last) if len(first) else (first, last)
        values = pa.StructArray.from_arrays(
            [pa.array([self.names[b] for b in best], pa.string()), pa.array(top.astype(np.float64)), pa.array(begin), pa.array(end)],
            ["license", "likeness", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)), values)

    def _passages(self, i: int, first: np.ndarray, stop: np.ndarray, before: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
        """The passage most like template i from each first bigram on: template, likeness, first and last word."""
        place = first[:, None] + np.arange(self.longest[i])
        inside = place < stop[:, None]
        place = np.minimum(place, len(before) - 1)
        new = inside & (before[place] < first[:, None])
        likeness = 2 * np.cumsum(new & common[place], axis=1) / (np.cumsum(new, axis=1) + self.sizes[i])
        size = likeness.argmax(axis=1)
        top = likeness[np.arange(len(first)), size]
        keep = top >= self.least - 1e-6
        return np.full(keep.sum(), i), top[keep], first[keep], (first + size + 1)[keep]


def _before(words: Words) -> np.ndarray:
    """For each bigram the last place before it with the same bigram, or -1."""
    numbers = words.codes[:-1].astype(np.int64) * len(words.distinct) + words.codes[1:]
    order = np.argsort(numbers, kind="stable")
    same = numbers[order[1:]] == numbers[order[:-1]]
    before = np.full(len(numbers), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def _apart(template: np.ndarray, likeness: np.ndarray, first: np.ndarray, last: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Passages without common words, by place: the most like ones, then the longest, then those of the first template."""
    taken, kept = np.zeros(words, bool), []
    for k in np.lexsort((first, template, first - last, -likeness)):
        if not taken[first[k] : last[k] + 1].any():
            taken[first[k] : last[k] + 1] = True
            kept.append(k)
    kept = np.array(kept)[np.argsort(first[kept])]
    return template[kept], likeness[kept], first[kept], last[kept]


def _places(texts: pa.Array, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the first words start and the last words end, in code points of their texts."""
    data, bounds = text_bytes(texts)
    letter = np.frombuffer(data.translate(LOWER_WORDS), np.uint8) != 32
    edge = np.zeros(len(letter) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False))) + 1
    points = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    base = points[bounds[np.searchsorted(bounds, starts[first], "right") - 1]]
    return points[starts[first]] - base, points[ends[last]] - base


def find_licenses(
    docs: DataFrame, text_col: str = "text", likeness: float = LIKENESS, templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Adds `licenses`: the passages of each text that are a licence notice, in a line, a part of one or several.

    Each has the licence, the likeness (Dice coefficient of the distinct word bigrams, at least `likeness`), and where
    its first word starts and its last word ends in code points. Case, signs, spacing and line breaks do not matter. Of
    passages that overlap the most like one counts, then the longest, then that of the first template. Null and empty texts have none; rows and other columns stay, a column named `licenses` is replaced.
    """
    chosen = TEMPLATES if templates is None else templates

    def work():
        wanted = Templates(chosen, likeness)
        return lambda batch: with_columns(batch, {"licenses": wanted.search(batch.column(text_col))})

    return map_texts(docs, text_col, work, with_fields(docs, f"licenses {FOUND}"))


def license_summary(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the licences that its text names, and the notices with their places."""
    found = find_licenses(docs.select(key, text_col), text_col)
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"])))
    return found.select(key, F.size("licenses").cast("long").alias("n_notices"), names.alias("names"), "licenses")
