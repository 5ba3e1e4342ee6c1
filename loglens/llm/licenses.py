"""Recognise licence texts by their canonical form.

Licence texts are passed on with other case, punctuation, line breaks, spellings and
copyright holders. The canonical form drops these, so equal forms mean the same
licence. Short notices are looked up by the digest of a whole line, block or document;
longer texts are found at any place. All steps are SQL functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents

#: Known licence texts and notices: (SPDX id, text). Copyright lines are left out.
KNOWN = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-or-later", """redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."""),
    ("GPL-3.0-or-later", """redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("LGPL-2.1-or-later", """redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published
by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."""),
    ("LGPL-3.0-or-later", """redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published
by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""),
)
#: Folder of the full texts of further licences, each named by its SPDX id, without title and appendix.
TEXTS = Path(__file__).with_name("license_texts")
#: Known texts of so many words are found at any place of a document.
LONG_WORDS = 15
#: Spellings taken as equal: (pattern, form kept).
SPELLINGS = ((r"\blicence", "license"), (r"\bsub license", "sublicense"), (r"\bnon ?commercial", "noncommercial"),
             (r"\bwhilst\b", "while"), (r"\bper cent\b", "percent"), (r"\bcopyright (holder|owner)s?\b", "copyright holder"))
#: A copyright statement at the start of a line, up to the line's end or a notice that follows it.
_COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:(?i:copyright)[ \t:]+(?i:\(c\)|©|(?!(?:holder|owner|notice|licen[cs]e|law|statement|"
    r"interest|disclaimer|and|or|in|to|of|on|for|is|as|by)s?\b)(?-i:[\p{Lu}\p{N}\[<{]))|©|(?i:\(c\)[ \t]*(?:copyright|[0-9\[<{])))"
    r"[^\n]*?(?=(?i:\b(?:all rights reserved|(?:this \w+ is )?(?:licen[cs]ed|released) under|spdx-license-identifier|"
    r"permission (?:is hereby|to use)|redistribution and use))|$)")
#: Names of holders inside licence texts, list numbers and the model notice in a licence's appendix: (pattern, form kept).
_VARIABLE = (
    (r"\b(?:[0-9a-c] )?(redistributions (?:of source|in binary)|neither the names? of)\b", "$1"),
    (r"\bneither the names? of .{1,200}? (may be used to endorse)\b", "neither the name of $1"),
    (r"\b(is provided by) .{1,200}? (as is)\b", "$1 $2"),
    (r"\b(in no event shall) .{1,200}? (be liable)\b", "$1 $2"),
    (r"\bwhat it does this (?:program|library) is free software you can redistribute\b", "what it does"))


def canonical(text: Column) -> Column:
    """Words in lower case between single spaces, line by line, without copyright statements."""
    text = F.regexp_replace(text, _COPYRIGHT, "")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")

    def respell(form: Column) -> Column:
        changed = form
        for pattern, kept in SPELLINGS:
            changed = F.regexp_replace(changed, pattern, kept)
        return F.when(form.rlike("|".join(pattern for pattern, _ in SPELLINGS)), changed).otherwise(form)

    return F.transform(F.array(text), respell)[0]  # the lambda's argument is worked out once


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _flowing(form: Column) -> Column:
    """A canonical form as one line between spaces, without the parts that differ from holder to holder."""
    def fixed(line: Column) -> Column:
        changed = line
        for pattern, kept in (*SPELLINGS, *_VARIABLE):  # a spelling may have stood across a line's end
            changed = F.regexp_replace(changed, pattern, kept)
        return F.when(line.contains(" as is ") | line.contains(" free software "), changed).otherwise(line)

    return F.transform(F.array(F.concat(F.lit(" "), _joined(form), F.lit(" "))), fixed)[0]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of ``KNOWN`` and the files in ``TEXTS``."""
    known = [*KNOWN, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in known))
    return spark.range(1).select(F.inline(rows))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, scope) for every known licence text in ``docs`` (doc_id, text).

    A known text of ``LONG_WORDS`` words or more can stand anywhere: it makes up the whole
    document (scope ``text``) or lies between other words (``part``), and its licence is
    named once a document. A shorter one must make up the whole document, a whole block
    between blank lines (``block``) or a whole line (``line``); the widest scope is named.
    Texts without a match, null and empty texts give no row; repeated rows repeat theirs.
    """
    forms = known.where("license is not null and text is not null").select(
        "license", canonical(F.col("text")).alias("form"))
    is_long = F.size(F.split(_joined(F.col("form")), " ")) >= LONG_WORDS
    digests = forms.where(~is_long).select("license", F.sha2(_joined(F.col("form")), 256).alias("digest")).distinct()
    long_texts = forms.where(is_long).select("license", _flowing(F.col("form")).alias("words")).agg(
        F.collect_set(F.struct("license", "words")).alias("known"))
    form = docs.where("text is not null").select("doc_id", canonical(F.col("text")).alias("form"))

    def units(scope: str, parts: Column) -> Column:
        cleaned = F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")
        return F.transform(F.array_distinct(cleaned), lambda p: F.struct(p.alias("unit"), F.lit(scope).alias("scope")))

    parts = F.concat(
        units("text", F.array(_joined(F.col("form")))),
        units("block", F.transform(F.split("form", r"\n *\n"), _joined)),
        units("line", F.split("form", "\n")))
    single = F.expr("filter(parts, (p, i) -> i = 0 or p.unit <> parts[0].unit)")
    found = form.select("doc_id", parts.alias("parts")).select("doc_id", F.inline(single)).select(
        "doc_id", "scope", F.sha2("unit", 256).alias("digest"))
    short = found.join(digests, "digest").select("doc_id", "license", "scope")

    def inside(k: Column) -> Column:
        return F.col("words").contains(k["words"])

    hits = form.select("doc_id", _flowing(F.col("form")).alias("words")).crossJoin(F.broadcast(long_texts)).select(
        "doc_id", "words", F.filter("known", inside).alias("hits")).where(F.size("hits") > 0)
    whole = F.transform(F.filter("hits", lambda k: k["words"] == F.col("words")), lambda k: k["license"])
    names = F.array_distinct(F.transform("hits", lambda k: k["license"]))
    long = hits.select("doc_id", whole.alias("whole"), F.explode(names).alias("license")).select(
        "doc_id", "license", F.when(F.array_contains("whole", F.col("license")), "text").otherwise("part").alias("scope"))
    return short.unionByName(long)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence texts in all documents."""
    return find_licenses(documents(spark, tables_dir), known_licenses(spark))
