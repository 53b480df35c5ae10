"""Licences in texts, found by the digest of a whole text, or a whole line of it, in a canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence ids and the names by which notices call them.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GNU GPL v3", "GPL-3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GNU GPL v2", "GPL-2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is ", "This document is ", "This program is "]
VERBS = ["licensed", "released", "distributed", "available", "published"]

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Full texts, in files named for the licence id and, after a ``_``, a variant of its text.
TEXTS = Path(__file__).with_name("license_texts")
#: Many copies of a licence end here, others go on with advice on how to apply it.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same in licence texts, after case and punctuation are gone.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "noncommercial": "non commercial", "sharealike": "share alike", "https": "http", "v2": "version 2", "v3": "version 3"}


def canonical(text: Column) -> Column:
    """Small letters and digits with single spaces, without copyright lines and title lines, in one spelling."""
    out = F.regexp_replace(text, r"(?im)^[^\w\n]*(copyright\W+(c\W|©|\d{4})|\(c\)(?! (you must|under patent))|©|all rights reserved).*$|^[^\w\n]*(the )?(mit|isc|bsd [23]-clause) licen[sc]e( *\([\w .-]+\))?[^\w\n]*$", " ")
    out = F.concat(F.lit(" "), F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(out, " +", " "))


def full_texts() -> list[tuple[str, str]]:
    """Licence id and text of whole licences, with and without what follows their terms."""
    texts = [("MIT", MIT_TEXT), ("ISC", ISC_TEXT)]
    for path in sorted(TEXTS.glob("*.txt")):
        license, text = path.stem.split("_")[0], path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(TERMS_END)
        texts += [(license, text), *([(license, terms), (license, terms + end)] if end else [])]
    return texts


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of common notices and of whole licences."""
    notices = [
        (license, f"{subject}{verb} under {the}{name}")
        for license, names in NAMES.items() for name in names for subject in SUBJECTS for verb in VERBS for the in ("", "the ", "a ")
    ]
    tags = [(license, f"SPDX-License-Identifier: {license}") for license in NAMES]
    return spark.createDataFrame([*notices, *tags, *full_texts()], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``whole`` (the licence that the whole text is, else null) and ``notices`` (licences that whole lines name, sorted).

    Every row of ``docs`` returns, those without a licence or text too; repeated rows are judged alike,
    and rows that share an id, or have none, each by their own text. ``known`` has ``license`` and ``text``; it is
    sent to all tasks, as it does not grow with the documents.
    """
    digests = known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("value")).withColumn("content", F.sha2("value", 256))
    lines = F.transform(F.split("value", "\n"), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("value").alias("part"))), lines)
    cut = rows.select("id", "content", F.explode(parts).alias("p")).select("id", "content", "p.whole", F.sha2(canonical(F.col("p.part")), 256).alias("digest"))
    found = cut.join(F.broadcast(digests), "digest").groupBy("id", "content").agg(F.max(F.when(F.col("whole"), F.col("license"))).alias("whole"), F.sort_array(F.collect_set("license")).alias("notices"))
    return rows.select("id", "content").join(found.withColumnsRenamed({"id": "found_id", "content": "found_in"}), F.expr("id <=> found_id and content = found_in"), "left").select(
        F.col("id").alias(key), "whole", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
