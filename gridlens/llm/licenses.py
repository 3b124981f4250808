"""Licence scan: every part of every text compared with licence templates by Dice coefficient.

Texts and templates are normalised (lower case, letters, digits and dots only) and compared by their word
bigrams: twice the shared bigrams divided by both numbers of bigrams. A text's windows are as long as the
template, so a notice is found inside a sentence, over several lines or in the middle of a long text. A Dice
coefficient of `least` needs least / (2 - least) of a template's bigrams. Most texts don't have as many in all, so
most templates are ruled out before any window is looked at.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import let

#: Licence notices and whole licence texts as (SPDX identifier, usual wording).
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
     this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
     "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
     MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
     HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
     ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
     required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
     BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
     governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
     Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
     later version."""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
     promote products derived from this software without specific prior written permission."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


#: What separates normalised words: anything but letters, digits and dots inside numbers.
BETWEEN_WORDS = r"[^a-z0-9.]+|\.(?![0-9])"


def bigrams(wording: str) -> list[str]:
    w = re.sub(BETWEEN_WORDS, " ", wording.lower()).split()
    return [f"{a} {b}" for a, b in zip(w, w[1:])]


def text_bigrams(text: Column) -> Column:
    """The word bigrams of a normalised text in order."""
    w = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " ")), " +")
    return let(w, lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1))))


def scan_licenses(docs: DataFrame, text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """Adds `licenses`: license, dice and word number (from 0) of the best match of every licence found in the text.

    Matches are in order of identifier; of equally good ones the first counts. Texts without a match, empty or
    null have an empty array. An existing column `licenses` is replaced.
    """
    templates = [(name, bigrams(wording)) for name, wording in notices]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("length"),
                               F.array(*map(F.lit, sorted(set(pairs)))).alias("bigrams")) for name, pairs in templates])
    every = F.array(*map(F.lit, sorted({pair for _, pairs in templates for pair in pairs})))

    def candidates(pairs: Column) -> Column:
        return let(F.array_intersect(pairs, every), lambda seen: F.filter(known, lambda k: (
            F.size(F.array_intersect(seen, k["bigrams"])) >= F.size(k["bigrams"]) * (least / (2 - least)) - 1e-9)))

    def best(pairs: Column, k: Column) -> Column:
        # The best window starts with a bigram of the template: else the next one is no worse.
        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.array_contains(k["bigrams"], F.get(pairs, i)))

        def distance(i: Column) -> Column:
            return let(F.slice(pairs, i + 1, k["length"]), lambda window: (
                -2.0 * F.size(F.array_intersect(window, k["bigrams"]))
                / (F.size(F.array_distinct(window)) + F.size(k["bigrams"]))))

        return F.array_min(F.transform(starts, lambda i: F.struct(
            k["license"].alias("license"), distance(i).alias("distance"), i.alias("word"))))

    found = let(text_bigrams(F.col(text)), lambda pairs: F.transform(candidates(pairs), lambda k: best(pairs, k)))
    near = F.array_sort(F.filter(found, lambda m: m["distance"] <= -least))
    first = let(near, lambda m: F.filter(m, lambda x, i: (i == 0) | (F.get(m, i - 1)["license"] != x["license"])))
    return docs.withColumn("licenses", F.transform(first, lambda m: F.struct(
        m["license"].alias("license"), (-m["distance"]).alias("dice"), m["word"].alias("word"))))
