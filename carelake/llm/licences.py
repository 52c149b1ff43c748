"""Which licence every file of a source tree is under.

A file's own licence is the template most similar to one of its lines, sentences or paragraphs, by
the cosine of sparse TF-IDF vectors; comment marks, line breaks and denied licences are taken out first.
Where two licences' wordings are close, the words that tell them apart decide.  An SPDX identifier names
the licence outright.  Reserved rights count where no licence is named, since licences' own notices often
begin with them.  Files without a licence take that of the nearest folder above them with a licence file,
found by joining each folder's ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.shared import stored

RESERVED = "All-Rights-Reserved"
_GNU = [("GPL-2.0", "General", 2), ("GPL-3.0", "General", 3), ("LGPL-2.1", "Lesser General", 2.1),
        ("LGPL-3.0", "Lesser General", 3), ("AGPL-3.0", "Affero General", 3)]
_CREATIVE = [("CC-BY-4.0", "BY", "Attribution"), ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial"),
             ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike")]
# Usual wording of notices, titles and file headers, and of the licences' own sentences.
TEMPLATES = [
    (RESERVED, "All rights reserved."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(name, f"Licensed under CC {short} 4.0.") for name, short, _ in _CREATIVE],
    *[(name, f"This work is licensed under a Creative Commons {long} 4.0 International License.") for name, _, long in _CREATIVE],
    *[(name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in _GNU],
    *[(name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} Public License as published by the Free Software Foundation, either version {version} of the "
             "License, or (at your option) any later version.") for name, kind, version in _GNU],
]
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"
LEAST_SIMILARITY = 0.8
# Columns that a scan returns; columns of these names in its input are replaced.
FOUND = ["licence", "similarity", "passage", "licence_from"]

# Templates of different licences from this similarity on are told apart by the words that only one of them has.
CLOSE_TEMPLATES = 0.7
# A template of fewer words than this has to be there in full.
SHORT_TEMPLATE = 4

_TERM = re.compile(r"\w(?:[\w.+-]*[\w+])?")
_VERSION = re.compile(r"v?\.?(\d+(?:\.[1-9]\d*)?)(?:\.0)?")
_COMMENT = re.compile(r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--)[ \t]*|[ \t]*(?:\*+/|-->)[ \t]*$")
_DENIED = re.compile(r"(?i)\b(?:not|never|no\s+longer|\w+n['’]t)\s+(?:\w+\s+){0,3}under\b(?:[^.!?]|\.(?=\S))*")
_SENTENCE_END = re.compile(r"(?<=[.;!?])\s+")
_SPDX = re.compile(r"SPDX-License-Identifier:\s*\(?([\w.-]+\w)")


def _terms(text: str) -> Counter:
    """The text's words in lower case; version numbers without v and .0."""
    return Counter(m[1] if (m := _VERSION.fullmatch(t)) else t for t in _TERM.findall(text))


def _plain(text: str) -> str:
    """Lower case, with "licence" spelled as in the templates."""
    return text.lower().replace("licence", "license")


class LicenceMatcher:
    """Finds the most similar template in a text.

    A passage has to hold a template's longest word, all words that a close template of another licence
    lacks, and none of that template's own words.
    """

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self._least, self._names = least, {name for name, _ in templates}
        terms = [_terms(_plain(text)) for _, text in templates]
        seen = Counter(t for own in terms for t in own)
        self._idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in seen.items()}
        self._rare = math.log(1 + len(terms)) + 1
        units, self._templates = [self._unit(own) for own in terms], []
        for (name, _), unit in zip(templates, units):
            rivals = [u for (other, _), u in zip(templates, units) if other != name and _likeness(u, unit) >= CLOSE_TEMPLATES]
            asked = {t for rival in rivals for t in unit.keys() - rival.keys()} | {max(unit, key=lambda t: (len(t), t))}
            banned = {t for rival in rivals for t in rival.keys() - unit.keys()}
            self._templates.append((name, unit, set(unit) if len(unit) < SHORT_TEMPLATE else asked, banned))
        self._needed = sorted({max(unit, key=lambda t: (len(t), t)) for unit in units})

    def _unit(self, terms: Counter) -> dict[str, float]:
        weights = {t: n * self._idf.get(t, self._rare) for t, n in terms.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def _identifier(self, text: str) -> tuple[str, str] | None:
        """The licence that an SPDX line names, and the line."""
        found = _SPDX.search(text)
        if not found:
            return None
        name = re.sub(r"-(only|or-later)$", "", found[1])
        return next((n for n in self._names if n.lower() == name.lower()), name), found[0]

    def best(self, text: str | None) -> tuple[str | None, float | None, str | None]:
        """(licence, similarity, passage) of the whole text's best passage, or nulls below the least similarity."""
        lower = _plain(text or "")
        if not any(word in lower for word in self._needed):
            return None, None, None
        if named := self._identifier(text):
            return named[0], 1.0, named[1]
        found = (False, 0.0, None, None)
        for paragraph in re.split(r"\n\s*\n", _DENIED.sub(" ", _COMMENT.sub("", text))):
            if not any(word in _plain(paragraph) for word in self._needed):
                continue
            joined = " ".join(paragraph.split())
            for passage in dict.fromkeys((*paragraph.split("\n"), *_SENTENCE_END.split(joined), joined)):
                plain = _plain(passage)
                if not any(word in plain for word in self._needed):
                    continue
                unit = self._unit(_terms(plain))
                for name, template, asked, banned in self._templates:
                    if asked <= unit.keys() and not banned & unit.keys():
                        likeness, grants = _likeness(template, unit), name != RESERVED
                        if likeness >= self._least and (grants, likeness - 1e-12) > found[:2]:
                            found = grants, likeness, name, passage
        return (found[2], found[1], found[3]) if found[2] else (None, None, None)


def _likeness(a: dict[str, float], b: dict[str, float]) -> float:
    """Cosine of two sparse unit vectors."""
    return sum(w * b[t] for t, w in a.items() if t in b)


def with_own_licence(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                     least: float = LEAST_SIMILARITY) -> DataFrame:
    """Add `_own`: struct (licence, similarity, passage) of the whole `text`, with nulls where no template is close."""

    @F.pandas_udf("licence string, similarity double, passage string")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        best = LicenceMatcher(templates, least).best
        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["licence", "similarity", "passage"])

    return files.withColumn("_own", match(F.col("text")))


def _folder(path: Column) -> Column:
    """The path's folder without a slash at its end; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  least: float = LEAST_SIMILARITY) -> DataFrame:
    """Per row of `files` (path, text): its other columns, and licence, similarity, passage and licence_from.

    licence_from is the file's own path or that of the licence file it inherits from; of several in one
    folder the most similar one counts, then the first by path.  All four are null where neither the file
    nor a folder above it has a licence.  A null path inherits nothing; null and empty texts have no own
    licence; an empty table gives no rows.
    """
    kept = [c for c in files.columns if c not in ("text", *FOUND)]
    own = stored(with_own_licence(files.select(*kept, "text"), templates, least).select(*kept, "_own"), "licences")
    given = own.where(F.col("_own.licence").isNotNull() & F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    order = Window.partitionBy("ancestor").orderBy(F.col("_own.similarity").desc(), "path")
    given = (given.select(_folder(F.col("path")).alias("ancestor"), "path", "_own")
             .withColumn("n", F.row_number().over(order)).where("n = 1")
             .select("ancestor", F.struct("_own.licence", "_own.similarity", "_own.passage", "path").alias("_given")))
    # Each folder once, however many files it holds; then every folder above it.
    folders = own.where("path is not null").select(_folder(F.col("path")).alias("_folder")).distinct()
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (folders.withColumn("ancestor", F.explode(F.array_distinct(above))).join(given, "ancestor")
               .groupBy("_folder").agg(F.max_by("_given", F.length("ancestor")).alias("_given")))
    found = own.withColumn("_folder", _folder(F.col("path"))).join(nearest, "_folder", "left")
    mine = F.col("_own.licence").isNotNull()
    return found.select(*kept, *[F.when(mine, F.col(f"_own.{c}")).otherwise(F.col(f"_given.{c}")).alias(c)
                                 for c in FOUND[:3]],
                        F.when(mine, F.col("path")).otherwise(F.col("_given.path")).alias("licence_from"))
