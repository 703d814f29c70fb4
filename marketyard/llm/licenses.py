"""Finds the licence of every file: from notices in the file, else from licence files in the directories above it.

Lines and blocks of adjacent lines are compared with notices and standard headers of known licences by the cosine of
their TF-IDF vectors, and whole licence files with whole licences. SPDX tags are read as they are.
A file that has no notice takes the licence of the nearest directory above it that holds a licence
file. Everything is joins and aggregates on columns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.columns import col, packed, unpacked
from marketyard.session import checkpoint_dir

_GNU = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_CC = (
    "This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit "
    "http://creativecommons.org/licenses/{short}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
)
#: Usual wordings of licence notices and the telling paragraphs of standard headers, by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", _GNU.format(work="program", name="Affero General Public License", version="3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-4.0", _CC.format(name="Attribution", short="by")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-NC-4.0", _CC.format(name="Attribution-NonCommercial", short="by-nc")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("GPL-2.0", _GNU.format(work="program", name="General Public License", version="2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", _GNU.format(work="program", name="General Public License", version="3")),
    ("LGPL-2.1", _GNU.format(work="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU.format(work="library", name="Lesser General Public License", version="3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
#: Whole licences, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"


_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"


def _terms(text):
    """Words and version numbers in lower case; a trailing point is no part of them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[\p{N}]+)*"), F.lit(0))


def _rarity(texts: list[str]) -> tuple[dict[str, float], float]:
    """The inverse document frequency of every term of the texts, and that of other terms."""
    spread = Counter(t for x in texts for t in set(_plain_terms(x)))
    many = len(texts) + 1.0
    return {t: math.log(many / (n + 1)) + 1 for t, n in spread.items()}, math.log(many) + 1


def _plain_terms(text: str) -> list[str]:
    """The same terms as ``_terms``, for known texts."""
    return re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())


def _doubles(rows: list[list[float]]):
    """The numbers of all rows as one constant array; a single text keeps the plan small."""
    return F.split(F.lit(" ".join(str(x) for row in rows for x in row)), " ").cast("array<double>")


def _bind(value, use):
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class _Matcher:
    """Compares texts with known ones by the cosine of their TF-IDF vectors, each text within its own row."""

    def __init__(self, known: list[tuple[str, str]], least: float):
        self.least, self.licences = least, [x for x, _ in known]
        self.rarity, self.unseen = _rarity([x for _, x in known])
        self.terms = list(self.rarity)
        vectors = []
        for _, text in known:
            raw = {t: (math.log(n) + 1) * self.rarity[t] for t, n in Counter(_plain_terms(text)).items()}
            length = math.sqrt(sum(x * x for x in raw.values()))
            vectors.append([raw.get(t, 0.0) / length for t in self.terms])
        #: For every term its weight in each known text.
        self.weights = [list(x) for x in zip(*vectors)]

    def _places(self, held):
        """The places of known terms, counted from 1."""
        return F.transform(held, lambda t: F.array_position(F.lit(self.terms), t).cast("int"))

    def _of_term(self, rows: list[list[float]], place):
        """The numbers of the term at a place, counted from 1."""
        width = len(self.licences)
        return F.slice(_doubles(rows), (place - 1) * width + 1, F.lit(width))

    def may_match(self, text):
        """Whether a text, or any part of it, can reach the least cosine.

        A cosine is at most the length of the part of the known text's vector whose terms the text holds.
        """
        shares, limit = [[x * x for x in row] for row in self.weights], self.least**2 - 1e-9
        # Two quicker bounds come first: how many terms it takes at least, and the largest share of each in any text.
        fewest = min(int(np.searchsorted(np.cumsum(sorted(x, reverse=True)), limit)) + 1 for x in zip(*shares))

        def by_place(places):
            most = F.aggregate(places, F.lit(0.0), lambda total, i: total + F.element_at(_doubles([[max(x) for x in shares]]), i))
            none = _doubles([[0.0] * len(self.licences)])
            sums = F.aggregate(places, none, lambda total, i: F.zip_with(total, self._of_term(shares, i), lambda x, y: x + y))
            return F.when(most < limit, False).otherwise(F.array_max(sums) >= limit)

        def by_term(held):
            return F.when(F.size(held) < fewest, False).otherwise(_bind(self._places(held), by_place))

        return _bind(F.array_intersect(_terms(text), F.lit(self.terms)), by_term)

    def closest(self, text):
        """The score and licence of the known text with the highest cosine; null below the least one."""
        rarities, none = _doubles([list(self.rarity.values())]), _doubles([[0.0] * len(self.licences)])

        def counted(words, starts, held, places):
            """Each distinct word's place among the known terms, 0 if it is none, and its weight."""

            def entry(start, k):
                place = F.coalesce(F.get(places, F.array_position(held, F.get(words, start)).cast("int") - 1), F.lit(0))
                times = F.log((F.get(starts, k + 1) - start).cast("double")) + 1
                return _bind(place, lambda i: F.struct(i.alias("place"), (times * F.when(i > 0, F.get(rarities, i - 1)).otherwise(self.unseen)).alias("weight")))

            return F.transform(F.slice(starts, F.lit(1), F.size(starts) - 1), entry)

        def best(entries):
            length = F.sqrt(F.aggregate(entries, F.lit(0.0), lambda total, x: total + x["weight"] * x["weight"]))
            shared = F.filter(entries, lambda x: x["place"] > 0)
            dots = F.aggregate(shared, none, lambda total, x: F.zip_with(total, self._of_term(self.weights, x["place"]), lambda y, w: y + w * x["weight"]))
            # Rounded, so that equally good licences tie whatever order their sums were made in.
            cosines = _bind(length, lambda length: F.transform(dots, lambda x: F.round(x / length, 9)))
            named = F.zip_with(cosines, F.lit(self.licences), lambda x, name: F.struct(x.alias("score"), name.alias("license")))
            return _bind(F.array_max(named), lambda top: F.when(top["score"] >= self.least, top))

        def from_words(words):
            # A word starts where it differs from the one before it; the end of the list closes the last one.
            starts = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1)))
            # The few known terms that the text holds are looked up once; its words are then sought among those only.
            held = F.array_intersect(words, F.lit(self.terms))
            found = _bind(held, lambda held: F.struct(held.alias("held"), self._places(held).alias("places")))
            parts = F.struct(starts.alias("starts"), found.alias("found"))
            return _bind(parts, lambda x: _bind(counted(words, x["starts"], x["found"]["held"], x["found"]["places"]), best))

        return _bind(F.array_sort(_terms(text)), lambda words: F.when(F.size(words) > 0, from_words(words)))


def _passages(text):
    """The lines of a text and its blocks of adjacent lines, without comment marks.

    Blocks end at blank lines, at the end of a comment, and where code follows a line comment.
    """
    text = F.regexp_replace(text, r"\r\n?|\*+/|-->", "\n")
    text = F.regexp_replace(text, r"(?m)^([ \t]*(?://|#|;|%|--).*)\n(?=[ \t]*[^\s/#;%-])", "$1\n\n")
    text = F.regexp_replace(text, r"(?m)^[ \t]*(?:/\*+|//+|[#*;%]+|--+|<!--|dnl\b)[ \t]*", "")
    return F.array_union(F.split(text, r"\n+"), F.split(text, r"\n[ \t]*\n\s*"))


def _tagged(text):
    """The identifier in a text's SPDX tags, the last by name if there are several; exceptions are left out."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), " ")
    names = F.regexp_extract_all(F.regexp_replace(tags, r"\bWITH\s+\S+", " "), F.lit(r"[A-Za-z0-9][A-Za-z0-9.+-]*"), F.lit(0))
    names = F.transform(names, lambda x: F.regexp_replace(x, r"(-only|-or-later|\+)?-*$", ""))
    return F.array_max(F.filter(names, lambda x: ~x.isin("AND", "OR", "")))


def scan_licenses(files: DataFrame, least: float = 0.6, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Add each file's licence to the input rows.

    The new columns, which replace input ones of the same names, are ``license`` (SPDX identifier), ``score`` (cosine of the
    notice that shows it, 1 for an SPDX tag), and ``licensed_by``: the file's own path, or the directory whose licence file
    applies. All are null if nothing is found. The best notice counts; on a tie, the last identifier by name.
    Paths use slashes; a null path has no directory above it, and a null text no notice. Rows that
    repeat a path share its licence.
    """
    path = col(path_col).cast("string")
    checkpoint_dir(files.sparkSession)
    file_name = F.regexp_extract("path", r"[^/]*$", 0)
    notices = _Matcher(NOTICES, least)
    whole = _Matcher([(x.stem, x.read_text(encoding="utf-8")) for x in sorted(TEXTS.glob("*.txt"))], least)
    text = F.col("text")
    noticed = F.transform(F.filter(_passages(text), notices.may_match), notices.closest)
    licence = F.when(file_name.rlike(LICENCE_FILE) & whole.may_match(text), whole.closest(text))
    tag = F.when(text.contains("SPDX-License-Identifier:"), _tagged(text))
    tag = F.when(tag.isNotNull(), F.struct(F.lit(1.0).alias("score"), tag.alias("license")))
    marks = F.concat(F.when(notices.may_match(text), noticed).otherwise(F.array()), F.array(licence, tag))
    own = files.select(path.alias("path"), col(text_col).cast("string").alias("text")).where("path IS NOT NULL AND text IS NOT NULL")
    # The outer form keeps Spark from computing the array a second time in a filter of its own.
    own = own.select("path", F.explode_outer(marks).alias("own")).where("own IS NOT NULL")
    own = own.groupBy("path").agg(F.max("own").alias("own")).checkpoint()

    def directory(of):
        return F.regexp_replace(of, r"/?[^/]*$", "")

    holders = own.where(file_name.rlike(LICENCE_FILE))
    holders = holders.groupBy(directory(F.col("path")).alias("above")).agg(F.max("own").alias("given"))
    places = files.where(path.isNotNull()).select(directory(path).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = places.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(holders, "above")
    nearest = nearest.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))

    rows = packed(files, None, path=path, directory=directory(path)).join(own, "path", "left").join(nearest, "directory", "left")
    found = F.coalesce("own", "nearest.given")
    by = F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above"))
    return unpacked(rows, files.columns, license=found["license"], score=found["score"], licensed_by=by)
