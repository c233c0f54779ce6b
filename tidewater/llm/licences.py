"""Licence scans: which licence a text, or a passage in it, states.

Text is normalised (lower case, words of letters and digits) and compared with licence
templates by the Dice coefficient of their word bigrams.  Two sets can only be as similar
as their sizes allow, so a template whose size is out of bounds is never compared.

Lines, paragraphs and the whole text are compared, and for notices inside longer passages
also windows of each template's length.  A window starts only at a bigram of its template,
and only where enough of them follow.

Some licences differ in a single word, so similarity alone would take one for another.  A
passage must therefore state the version of the template and the same conditions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import table

MIN_DICE = 0.8
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")

# Notices and short licence texts, by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
        'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND "
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY "
        "AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
                        "License."),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                        "License."),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0-1.0": (
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
}

# Words of the longest passage that any template above can match, with room to spare.
LONGEST = 2 * max(len(text.split()) for texts in TEMPLATES.values() for text in texts)


# Words that change a licence, and the short forms of some.
CONDITIONS = {"affero": "affero", "lesser": "lesser", "nc": "nc", "noncommercial": "nc", "nd": "nd", "noderivatives": "nd",
              "noderivs": "nd", "sa": "sa", "sharealike": "sa"}
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")


def terms(words: list[str]) -> tuple[set[str], set[str]]:
    """The conditions and the versions that a passage names; a whole number is a version after that word only."""
    parts = [part for word in words for part in word.split("-")]
    versions = {found[1] for before, part in zip(["", *parts], parts)
                if (found := VERSION.fullmatch(part)) and ("." in part or before in ("version", "v"))}
    return {CONDITIONS[part] for part in parts if part in CONDITIONS}, versions


def agree(words: list[str], template: tuple[set[str], set[str]]) -> bool:
    """Whether a passage names the template's versions and exactly its conditions."""
    conditions, versions = terms(words)
    return conditions == template[0] and versions >= template[1]


def bigrams(words: list[str]) -> Counter[tuple[str, str]]:
    """The bigrams of a list of words, repeats counted."""
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    """Twice the shared bigrams over all bigrams of both."""
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


@cache
def _all_templates() -> list[tuple[str, Counter, tuple[set[str], set[str]]]]:
    """Every template's licence, bigrams and terms."""
    return [(name, bigrams(words), terms(words)) for name, texts in TEMPLATES.items() for text in texts
            if (words := WORD.findall(text.lower()))]


@cache
def _templates_with() -> dict[tuple[str, str], list[int]]:
    """The numbers of the templates that hold a bigram."""
    found = defaultdict(list)
    for number, (_, pairs, _) in enumerate(_all_templates()):
        for pair in pairs:
            found[pair].append(number)
    return dict(found)


@cache
def _templates(size: int, least: float) -> list[tuple[str, Counter, tuple[set[str], set[str]]]]:
    """The templates that a passage of ``size`` bigrams can match: those of similar size."""
    return [template for template in _all_templates()
            if 2 * min(size, template[1].total()) >= least * (size + template[1].total())]


def best_licence(words: list[str], least: float = MIN_DICE) -> tuple[str, float] | None:
    """The closest template's licence and its similarity, if that is at least ``least``; ties go by name."""
    candidates = _templates(len(words) - 1, least) if 1 < len(words) <= LONGEST else []
    pairs = bigrams(words) if candidates else Counter()
    close = [(-score, name) for name, template, own in candidates
             if (score := dice(pairs, template)) >= least and agree(words, own)]
    return (min(close)[1], -min(close)[0]) if close else None


def _windows(words: list[str], places: list[int], least: float) -> Iterator[tuple[float, int, int, str]]:
    """``(similarity, start, end, licence)`` of the windows that match; ``places`` has the known bigrams."""
    hits = defaultdict(list)
    for place in places:
        for number in _templates_with()[words[place], words[place + 1]]:
            hits[number].append(place)
    for number, starts in hits.items():
        name, template, own = _all_templates()[number]
        size = template.total()
        needed = max(math.ceil(least * size - 1e-9), 1)
        for start, last in zip(starts, starts[needed - 1:]):
            if last - start < size:
                end = min(start + size + 1, len(words))
                score = dice(bigrams(words[start:end]), template)
                if score >= least and agree(words[start:end], own):
                    yield score, start, end, name


def licences_in(text: str | None, least: float = MIN_DICE) -> list[dict]:
    """Licences that a text or any passage in it states, each with its best similarity, by name.

    Of similar licences that match the same words, only the closest counts.
    """
    lines = [WORD.findall(line) for line in (text or "").lower().split("\n")]
    words = [w for line in lines for w in line]
    known = _templates_with()
    places = [place for place, pair in enumerate(zip(words, words[1:])) if pair in known]
    if not places:
        return []
    spans, end = {(0, len(words))}, 0
    for filled, part in groupby(lines, key=bool):
        first = end
        for line in part:
            spans.add((end, end + len(line)))
            end += len(line)
        if filled:
            spans.add((first, end))
    matches = list(_windows(words, places, least))
    for start, end in spans:
        # Fewer known bigrams than this cannot reach the similarity with any template.
        if bisect_left(places, end - 1) - bisect_left(places, start) >= least / (2 - least) * (end - start - 1) - 1e-9:
            if match := best_licence(words[start:end], least):
                matches.append((match[1], start, end, match[0]))
    found: dict[str, float] = {}
    taken = bytearray(len(words))
    for score, start, end, name in sorted(matches, key=lambda m: (-m[0], m[1] - m[2], m[3], m[1])):
        if 2 * taken.count(1, start, end) <= end - start:
            taken[start:end] = b"\1" * (end - start)
            found[name] = max(score, found.get(name, 0.0))
    return [{"licence": name, "score": score} for name, score in sorted(found.items())]


def licence_column(text: Column, least: float = MIN_DICE) -> Column:
    """``licences_in`` of a text column, as an array of structs."""
    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([licences_in(t, least) for t in texts.to_pylist()], kind)

    return F.arrow_udf(scan, "array<struct<licence:string,score:double>>")(text)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document of ``documents`` states, with its similarity to the template.

    Documents without one, null and empty texts included, give no row; repeated rows give their own.
    """
    docs = table(spark, folder, "documents").select("doc_id", licence_column(F.col("text")).alias("found"))
    return docs.select("doc_id", F.inline("found"))
