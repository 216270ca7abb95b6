"""Licence scans: texts, paragraphs and lines that are, as a whole, a known licence statement.

Texts are brought to one canonical form (case, punctuation, copyright lines
and equivalent spellings do not count) and hash-joined to the digests of the
known statements in the same form.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifier: names in use.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0-only": ["GNU General Public License, Version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, Version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, Version 2.1", "LGPL v2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, Version 3", "LGPL v3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, Version 3", "AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "Unlicense": ["Unlicense"],
}
SUBJECTS = ["", "This work is ", "This file is ", "This text is ", "This document is ", "This software is ", "This project is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "made available under ", "available under "]
ARTICLES = ["", "the ", "a ", "the terms of the "]

# Titles that may stand above a licence's text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License"],
}
# Wordings in use for the same place of a licence's text; the first is the one in its file.
WORDINGS = {
    "BSD-2-Clause": [["COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR", "COPYRIGHT HOLDERS OR"]],
    "BSD-3-Clause": [
        ["COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR", "COPYRIGHT HOLDERS OR"],
        ["the copyright holder nor", "the copyright holders nor", "the author nor", "the University nor"],
    ],
    "ISC": [["and/or distribute", "and distribute"]],
}
STREET = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
STREETS = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"]
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Paragraphs that stand at the top of files under a licence.
APACHE_TERMS = 'you may not use this file except in compliance with the License. You may obtain a copy of the License at'
GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = [("GPL", "2", "2.0"), ("GPL", "3", "3.0"), ("LGPL", "2.1", "2.1"), ("LGPL", "3", "3.0"), ("AGPL", "3", "3.0")]

# Equivalent spellings, each with the form that stands for both.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "noncommercial": "non commercial",
    "sharealike": "share alike",
    "noderivatives": "no derivatives",
    "noderivs": "no derivatives",
    "whilst": "while",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}


# How much longer than its canonical form a text can be by spelling alone.
LONGEST_RATIO = max(len(a) / len(b) for a, b in SPELLINGS.items())

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|\d{4})|(?:\(c\)|©)\s*\d|all rights reserved)[^\n]*$"


def known_statements(spark: SparkSession) -> DataFrame:
    """``license_id, text``: the licences' full texts, file headers, SPDX lines, and every common way to state one in a sentence."""
    names = spark.createDataFrame([(k, n) for k, names in NAMES.items() for n in names], "license_id string, name string")
    wording = F.array(*[F.lit(s + v + a) for s in SUBJECTS for v in VERBS for a in ARTICLES])
    sentences = names.withColumn("start", F.explode(wording)).select("license_id", F.concat("start", "name").alias("text"))
    return sentences.union(spark.createDataFrame(full_texts() + file_headers() + spdx_lines(), "license_id string, text string"))


def full_texts() -> list[tuple[str, str]]:
    """Every licence text of the package in its common forms: with a title, without numbers or appendix, older wordings."""
    out = set()
    for file in files("crawlframe.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = {text}
        for first, *others in WORDINGS.get(name, []):
            forms |= {f.replace(first, other) for f in forms for other in others}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^\d\. ", "", f) for f in forms}
        if STREET.search(text):
            forms = {STREET.sub(street, text) for street in STREETS}
        if END_OF_TERMS in text:
            forms |= {f[: f.index(END_OF_TERMS) + len(END_OF_TERMS)] for f in forms} | {f[: f.index(END_OF_TERMS)] for f in forms}
            # The line to be filled in is a copyright line once it is.
            forms |= {re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", f) for f in forms}
        out |= {(name, f) for f in forms} | {(name, f"{title}\n\n{f}") for f in forms for title in TITLES.get(name, [])}
    return sorted(out)


def file_headers() -> list[tuple[str, str]]:
    asf = f'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}'
    donated = (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this "
        "work for additional information regarding copyright ownership. "
    )
    out = [("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}'), ("Apache-2.0", donated + asf)]
    out.append(("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."))
    for kind, version, number in GNU_VERSIONS:
        for subject in ("program", "library", "file", "software"):
            for mark in (":", "; "):
                start = f"This {subject} is free software{mark} you can redistribute it and/or modify it under the terms of the {GNU_NAMES[kind]} as published by the Free Software Foundation"
                out += [(f"{kind}-{number}-or-later", f"{start}{how} version {version} of the License, or (at your option) any later version.") for how in (", either", "; either")]
                out += [(f"{kind}-{number}-only", f"{start}{how} version {version} of the License.") for how in (",", ";")]
    return sorted(set(out))


def spdx_lines() -> list[tuple[str, str]]:
    """Identifier lines for one licence, or for two joined by OR or AND, which name both."""
    gnu = [f"{kind}-{number}" for kind, _, number in GNU_VERSIONS]
    ids = {name: name for name in NAMES} | {f"{g}-or-later": f"{g}-or-later" for g in gnu} | {g: f"{g}-only" for g in gnu}
    mark = "SPDX-License-Identifier: "
    pairs = [(ids[x], f"{mark}{a} {word} {b}") for a, b in permutations(ids, 2) for word in ("OR", "AND") for x in (a, b)]
    return [(license_id, mark + name) for name, license_id in ids.items()] + pairs


def plain(text: Column) -> Column:
    """The text in lower case without punctuation, its lines kept apart; copyright lines become empty."""
    lower = F.lower(text)
    # The plus of an identifier such as GPL-2.0+ is no mere punctuation.
    lower = F.when(lower.contains("spdx-license-identifier"), F.regexp_replace(lower, r"(gpl-\d\.\d)\+", "$1-or-later")).otherwise(lower)
    named = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©") | lower.contains("all rights reserved")
    out = F.when(named, F.regexp_replace(lower, COPYRIGHT_LINE, "")).otherwise(lower)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def one_spelling(text: Column) -> Column:
    for spelling, same in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", same)
    return text


def digest(text: Column) -> Column:
    """The digest of a plain text in its canonical spelling, however it is wrapped into lines."""
    return F.sha2(F.encode(F.btrim(F.regexp_replace(one_spelling(text), r"\s+", " ")), "UTF-8"), 256)


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences stated in each document: id, ``license_id``, ``whole_text``, ``n_lines``.

    ``known`` has ``license_id, text``, one row per known text.  A document
    matches with its whole text, a whole line or a whole paragraph of several
    lines; ``whole_text`` says whether the first, ``n_lines`` counts the
    others.  What a matching whole text says of other licences does not count.
    Null and empty texts match nothing; rows that share an id count as one
    document.
    """
    statements = known.select("license_id", F.btrim(F.regexp_replace(plain(F.col("text")), r"\s+", " ")).alias("text"))
    digests = statements.select("license_id", digest(F.col("text")).alias("digest")).distinct()
    spelled = one_spelling(F.col("text"))
    longest, openings = statements.agg(F.max(F.length(spelled)), F.collect_set(F.substring_index(spelled, " ", 1))).first()
    openings += [a for a, b in SPELLINGS.items() if b.split()[0] in openings]
    given = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), plain(F.col(text_col)).alias("text"))
    unit = lambda x, whole: F.struct(F.btrim(F.regexp_replace(x, r"\s+", " ")).alias("unit"), F.lit(whole).alias("whole"))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(F.btrim(x).alias("unit"), F.lit(False).alias("whole")))
    paragraphs = F.filter(F.transform(F.split("text", r"\n *\n"), lambda x: F.btrim(x, F.lit(" \n"))), lambda x: x.contains("\n"))
    units = given.select("id", F.inline(F.concat(F.array(unit(F.col("text"), True)), lines, F.transform(paragraphs, lambda x: unit(x, False)))))
    # A text that is longer or starts with another word cannot be equal to a known one in canonical form.
    likely = units.where(F.length("unit").between(1, int((longest or 0) * LONGEST_RATIO) + 1) & F.substring_index("unit", " ", 1).isin(openings))
    found = likely.select("id", "whole", digest(F.col("unit")).alias("digest")).join(digests, "digest")
    counted = found.groupBy("id", "license_id").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
    stated = counted.groupBy("id").agg(F.bool_or("whole_text").alias("any_whole"), F.collect_list(F.struct("license_id", "whole_text", "n_lines")).alias("all"))
    each = stated.select(F.col("id").alias(id_col), F.inline(F.expr("filter(all, x -> x.whole_text or not any_whole)")))
    return each.select(id_col, "license_id", "whole_text", "n_lines")
