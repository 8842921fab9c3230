"""Name the licence of each file from its own statements or from the folders above it.

Licence files, headers and single lines that speak of licences are compared as a whole with
templates by the cosine of their TF-IDF vectors: full licence texts, usual headers and one-sentence
statements. SPDX tags name the licence themselves. A file without a statement of its own takes the
licence of the nearest folder above it that has one.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped

MIN_SCORE = 0.5

# Names (SPDX) and usual statements of common licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License. Permission is hereby granted, free of charge, to any person"),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, BSD 3-Clause License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("proprietary", "All rights reserved"),
)
# Usual headers: each licence with each ending, so that only its name and version tell two apart.
_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later "
    "version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. {ending}"
)
_GNU_ENDINGS = (
    "",
    "You should have received a copy of the GNU {name} along with this {work}. If not, see <http://www.gnu.org/licenses/>.",
    "You should have received a copy of the GNU {name} along with this {work}; if not, write to the Free Software "
    "Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2", "program"),
    ("GPL-3.0", "General Public License", "3", "program"),
    ("LGPL-2.0", "Library General Public License", "2", "library"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "Affero General Public License", "3", "program"),
)
_HEADERS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
     "specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
# The Creative Commons licences with conditions share their text; these words tell them apart.
_CC_ELEMENTS = (
    ("CC-BY-4.0", ""),
    ("CC-BY-NC-4.0", "-NonCommercial"),
    ("CC-BY-ND-4.0", "-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "-NonCommercial-NoDerivatives"),
)

_STATEMENT = r"(?i)licen[sc]e|copyright|\(c\)|©|spdx|all rights reserved|public domain|redistribution|permission is hereby|permission to use"
# Lines that name who holds the copyright, and since when, tell nothing about the licence.
_HOLDER = r"(?im)^\W*(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|year|yyyy)[^\n]*$"
# Texts that grant rights often reserve all others; that does not make them proprietary.
_GRANT = r"(?i)redistribut|permission (?:is|to)|hereby grant"
_RESERVED = r"(?i)all rights reserved\.?"
_LICENSE_FILE = r"^(licen[sc]e|copying)"
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)"

# Signs that open a comment line, and lines that hold nothing else.
_MARK = r"(?:#|//|/?\*|--|;|%)"
_BLANK = r"\n(?:[ \t]*(?:[#/*;%-]+[ \t]*)?\n)+"
_COMMENT_ENDS = rf"(?m)^([ \t]*{_MARK}[^\n]*)\n(?=[ \t]*[^\s#/*;%-])"
_COMMENT_BEGINS = rf"(?m)^([ \t]*[^\s#/*;%-][^\n]*)\n(?=[ \t]*{_MARK})"

# How a licence is stated, the surest way first.
_BY_TAG, _BY_FILE, _BY_BLOCK, _BY_LINE = range(4)


def _terms(text: Column) -> Column:
    """Words and numbers; dots and hyphens belong to them only inside."""
    between = r"(?:[^\p{L}\p{N}.-]|[.-](?![\p{L}\p{N}])|(?<![\p{L}\p{N}])[.-])+"
    return F.filter(F.split(F.lower(text), between, -1), lambda t: t != "")


def _blocks(text: Column) -> Column:
    """Runs of neighbouring paragraphs that each speak of licences, as headers and notices do."""
    marked = F.transform(F.split(text, _BLANK, -1), lambda p: F.when(p.rlike(_STATEMENT), p).otherwise(F.lit("\x00")))
    return F.filter(F.split(F.array_join(marked, "\n"), "\x00", -1), lambda block: block.rlike(_STATEMENT))


def _passages(path: Column, text: Column) -> Column:
    """What is compared as a whole: a licence text, blocks with and without the code around them, and lines."""
    apart = F.regexp_replace(F.regexp_replace(text, _COMMENT_ENDS, "$1\n\n"), _COMMENT_BEGINS, "$1\n\n")
    blocks = _blocks(text)
    spoken = F.aggregate(blocks, F.lit(0), lambda n, block: n + F.length(block))
    is_license = F.lower(F.regexp_extract(path, "([^/]*)$", 1)).rlike(_LICENSE_FILE) | (spoken * 2 >= F.length(text))
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    unreserved = F.when(text.rlike(_GRANT), F.regexp_replace(text, _RESERVED, "")).otherwise(text)
    lines = F.filter(F.split(unreserved, "\n", -1), lambda line: line.rlike(_STATEMENT))
    ranked = lambda texts, rank: F.transform(F.array_distinct(texts), lambda t: F.struct(F.lit(rank).alias("rank"), t.alias("passage")))
    unnamed = lambda texts: F.transform(texts, lambda t: F.regexp_replace(t, _HOLDER, ""))
    return F.concat(
        ranked(unnamed(whole), _BY_FILE), ranked(unnamed(F.concat(blocks, _blocks(apart))), _BY_BLOCK), ranked(lines, _BY_LINE)
    )


def _tagged(text: Column) -> Column:
    """The licence that SPDX tags name; all of several tags hold. Null without a tag."""
    tags = F.transform(
        F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)),
        lambda tag: F.regexp_replace(F.regexp_replace(tag, r"(?i)-only\b|-or-later\b|\+", ""), r"^\(([^()]*)\)$", "$1"),
    )
    tags = F.array_distinct(tags)
    several = F.transform(tags, lambda tag: F.when(tag.rlike("(?i) OR "), F.concat(F.lit("("), tag, F.lit(")"))).otherwise(tag))
    return F.when(F.size(tags) == 1, tags[0]).when(F.size(tags) > 1, F.array_join(several, " AND "))


def _vectors(rows: DataFrame, weights: DataFrame, rare: Column, key: str) -> DataFrame:
    """Normalised TF-IDF weights of the terms in `terms`; terms that no template has are weighed alike."""
    counted = rows.select(key, F.explode("terms").alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    # There is a weight for each term of the templates, a list as short as they are.
    weighed = counted.join(F.broadcast(weights), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", rare))
    lengths = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    return join_grouped(weighed, lengths, key).select(key, "term", (F.col("w") / F.col("length")).alias("w"))


def scan(files: DataFrame, templates: DataFrame) -> DataFrame:
    """The licence of each file: path, license, score, stated_in (the path that states it).

    `files` has path and text, `templates` has license and text. An SPDX tag counts before all else.
    Next comes the whole text, if the file is called LICENSE, LICENCE or COPYING or speaks mostly of
    licences, then whole headers and notices, then single lines. The best template counts if its
    cosine is at least `MIN_SCORE`; ties go to the first name. A file called LICENSE, LICENCE or
    COPYING speaks for its folder and all folders below it, the nearest one first. Null texts state
    nothing; files without any licence have nulls; repeated paths are taken together; rows with a
    null path are left out; further columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n")
    speaks = text.rlike(_STATEMENT)
    found = cut_lineage(
        files.where("path IS NOT NULL").select(
            "path",
            F.when(speaks, _tagged(text)).alias("tag"),
            F.when(speaks, F.transform(_passages(F.col("path"), text), lambda p: p.withField("key", F.md5(p["passage"])))).alias("passages"),
        )
    )
    # A passage is compared once, however many files repeat it.
    passages = (
        found.select(F.inline("passages")).select("key", "passage").dropDuplicates(["key"])
        .select("key", _terms(F.col("passage")).alias("terms"))
    )

    known = templates.select("license", F.md5("text").alias("template"), _terms(F.regexp_replace("text", _HOLDER, "")).alias("terms")).distinct()
    total = known.select("license").distinct().count()
    # Terms of all licences weigh next to nothing, so common words make no text look like a licence.
    weights = known.select("license", F.explode("terms").alias("term")).distinct().groupBy("term").agg(
        F.log((1 + F.lit(total)) / F.count("*")).alias("idf")
    )
    rare = F.log(F.lit(1.0 + total))
    template_terms = _vectors(known.dropDuplicates(["template"]), weights, rare, "template").withColumnRenamed("w", "tw")
    best = (
        _vectors(passages, weights, rare, "key").join(F.broadcast(template_terms), "term")
        .groupBy("key", "template").agg(F.sum(F.col("w") * F.col("tw")).alias("score"))
        .where(F.col("score") >= MIN_SCORE)
        .join(F.broadcast(known.select("template", "license")), "template")
        .groupBy("key").agg(F.min(F.struct((-F.round("score", 9)).alias("order"), "license")).alias("best"))
    )
    compared = join_grouped(found.select("path", F.inline("passages")).select("path", "rank", "key"), best, "key")
    tagged = found.where("tag IS NOT NULL").select("path", F.lit(_BY_TAG).alias("rank"), F.lit(-1.0).alias("order"), F.col("tag").alias("license"))
    stated = (
        compared.select("path", "rank", "best.order", "best.license").unionByName(tagged)
        .groupBy("path").agg(F.min(F.struct("rank", "order", "license")).alias("best"))
        .select("path", F.col("best.license").alias("license"), (-F.col("best.order")).alias("score"))
    )

    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    folders = (
        stated.where(F.lower(F.regexp_extract("path", "([^/]*)$", 1)).rlike(_LICENSE_FILE))
        .groupBy(folder(F.col("path")).alias("folder"))
        .agg(F.min(F.struct((-F.col("score")).alias("order"), "license", "path")).alias("above"))
    )
    paths = found.select("path").distinct().join(stated, "path", "left")
    parts = F.split(folder(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("folder")))
    inherited = (
        join_grouped(paths.where("license IS NULL").select("path", F.inline(above)), folders, "folder")
        .groupBy("path").agg(F.max(F.struct("depth", "above")).alias("nearest"))
        .select("path", "nearest.above")
    )
    return paths.join(inherited, "path", "left").select(
        "path",
        F.coalesce("license", "above.license").alias("license"),
        F.coalesce("score", -F.col("above.order")).alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("stated_in"),
    )


def common_templates(spark: SparkSession) -> DataFrame:
    """Full texts, headers and statements of common licences: license, text."""
    folder = resources.files("dossier.llm") / "license_texts"
    full = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in folder.iterdir()}
    share_alike = full["CC-BY-SA-4.0"]
    variants = [
        (name, share_alike.replace("BY-SA", "").replace("-ShareAlike", elements).replace("ShareAlike", elements.lstrip("-")))
        for name, elements in _CC_ELEMENTS
    ]
    headers = [
        (license, _GNU_HEADER.replace("{ending}", ending).format(name=name, version=version, work=work))
        for license, name, version, usual in _GNU_LICENSES
        for ending in _GNU_ENDINGS
        for work in dict.fromkeys((usual, "program"))
    ]
    variants.append(("BSD-3-Clause", f"{full['BSD-2-Clause']} {_BSD_NAMES}"))
    # Short licences are often copied without their title.
    untitled = [(name, text.split("\n", 1)[1]) for name, text in full.items() if len(text) < 2000 and "icense" in text.split("\n", 1)[0]]
    rows = [*TEMPLATES, *_HEADERS, *headers, *sorted(full.items()), *variants, *untitled]
    return spark.createDataFrame(rows, "license string, text string")
