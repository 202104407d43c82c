"""Finding the licence of each file of a source tree.

Lines, header blocks and whole licence files are compared with notices, standard headers and full
licence texts by the cosine of their TF-IDF vectors; SPDX identifiers are read as stated.  A file
without a notice of its own inherits from the licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.session import cut_lineage

#: Notices by which common licences are declared.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} "
    "as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the "
    "GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU_NAMES = {
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}
_APACHE_REST = (
    'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
    "http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_END = (
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
_APACHE = f'Licensed under the Apache License, Version 2.0 (the "License"); {_APACHE_REST}'
_APACHE_FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed "
    "with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, "
    f'Version 2.0 (the "License"); {_APACHE_REST}'
)
#: Standard headers of source files, and the titles of licence texts that differ in little else.
HEADERS = [
    *((name, _GNU.format(*words)) for name, words in _GNU_NAMES.items()),
    *((name, (_GNU + _GNU_REST).format(*words)) for name, words in _GNU_NAMES.items()),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + _APACHE_END),
    ("Apache-2.0", _APACHE_FOUNDATION),
    ("Apache-2.0", _APACHE_FOUNDATION + _APACHE_END),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International Public License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"),
]
#: Licences that source files hold in full.
SHORT = ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
#: Every header, title and short licence has one of these.
HEADER_WORDS = r"(?i)licen[cs]e|redistribut|permission"
#: Ends of blocks: lines without letters or digits, and lines that are no comment.
_BLANK, _CODE = r"\n[^\p{L}\p{N}\n]*(?=\n)", r"\n(?![ \t]*(?:#|//|/?\*|--|;|%))[^\n]*"
_COMMENT = r"(/\*[\s\S]*?\*/|<!--[\s\S]*?-->)"
_SPDX = r"SPDX-License-Identifier:[ \t]*\(*([\w.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)"
#: Least cosine of a match, and the names of files that speak for their directory.
MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: Words that nearly every English line has; matching lines are not searched by these.
COMMON_WORDS = frozenset("a and by in is of or terms the this to under with work".split())
_TERM = r"[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*"


def _terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.[^\W_]+)*", text.lower())


def full_texts() -> list[tuple[str, str]]:
    """Name and text of each licence that is known in full."""
    files = resources.files("movielake.llm.license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def template_weights(templates: list[tuple[str, str]]) -> tuple[dict[str, float], list[tuple[str, int, float]]]:
    """Inverse document frequency of each term, and unit-length vectors as (term, template number, weight)."""
    counts = [Counter(_terms(text)) for _, text in templates]
    spread = Counter(term for terms in counts for term in terms)
    idf = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in spread.items()}
    rows = []
    for number, terms in enumerate(counts):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        rows += [(t, number, n * idf[t] / norm) for t, n in terms.items()]
    return idf, rows


def signature_terms(weights: list[tuple[str, int, float]], least: float) -> list[str]:
    """Terms of which every text with a cosine of ``least`` to some template has at least one.

    Of each template, terms whose vector is shorter than ``least`` can be left out: a text with
    no other terms in common stays below it.  Common words go first, then light terms.
    """
    vectors: dict[int, list[tuple[float, str]]] = {}
    for term, number, weight in weights:
        vectors.setdefault(number, []).append((weight, term))
    kept = set()
    for vector in vectors.values():
        light = 0.0
        for weight, term in sorted(vector, key=lambda v: (v[1] not in COMMON_WORDS, v)):
            light += weight * weight
            if light >= least * least - 1e-9:
                kept.add(term)
    return sorted(kept)


def _is_one_of(words: list[str]) -> Callable[[Column], Column]:
    return lambda term: term.isin(words)


def _square_sum(terms: Column) -> Column:
    """Sum of the squared number of occurrences of each distinct term."""
    start = F.struct(F.lit(0).cast("long").alias("term"), F.lit(0.0).alias("run"), F.lit(0.0).alias("total"))

    def add(state: Column, term: Column) -> Column:
        run = F.when(state["term"] == term, state["run"]).otherwise(0.0)
        return F.struct(term.alias("term"), (run + 1).alias("run"), (state["total"] + 2 * run + 1).alias("total"))

    return F.aggregate(F.sort_array(F.transform(terms, lambda term: F.xxhash64(term))), start, add, lambda state: state["total"])


def _folder(path: Column) -> Column:
    return F.when(F.instr(path, "/") > 0, F.regexp_replace(path, "/[^/]*$", "")).otherwise(F.lit(""))


def scan_licenses(files: DataFrame, templates: dict[str, str] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``doc_id, path, license, score, origin, license_path`` for each row of ``files(doc_id, path, text)``.

    Lines are compared with notices, comments and paragraphs with headers and short licences, and
    a licence file as a whole with notices and full texts.  ``templates`` (name to text, a few
    hundred at most) replace all of these.  An SPDX identifier counts as a full match and is
    given as stated, but for GNU's ``-only`` and ``-or-later``.  The best match wins, ties going
    to the first licence by name.  ``origin`` is ``own``, ``inherited`` or ``none``.  A null text
    has no notice, a null path no directory; of several licence files in one directory the best
    match speaks for it.  Rows that repeat ``doc_id`` and ``path`` share their matches.  Paths
    are separated by ``/``.
    """
    if templates is None:
        texts = full_texts()
        compared = {"line": list(TEMPLATES.items()), "block": HEADERS + [t for t in texts if t[0] in SHORT], "file": texts}
    else:
        compared = dict.fromkeys(("line", "block", "file"), list(templates.items()))
    weighed = {kind: template_weights(known) for kind, known in compared.items()}
    words = [(kind, term, idf) for kind, (found, _) in weighed.items() for term, idf in found.items()]
    weights = [(kind, t, n, compared[kind][n][0], w) for kind, (_, found) in weighed.items() for t, n, w in found]
    unknown = F.create_map(*(F.lit(x) for kind, known in compared.items() for x in (kind, math.log(1 + len(known)) + 1)))
    spark = files.sparkSession
    vocabulary = F.broadcast(spark.createDataFrame(words, "kind string, term string, idf double"))
    vectors = F.broadcast(spark.createDataFrame(weights, "kind string, term string, template int, license string, weight double"))
    wanted = "|".join(re.escape(t) for t in signature_terms(weighed["line"][1], min_cosine)) or r"$^\b"
    signature = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{wanted})(?![\p{{L}}\p{{N}}])"
    header = HEADER_WORDS if templates is None else signature

    rows = files.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text")
    )
    name = F.element_at(F.split("path", "/"), -1)
    speaks = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(signature))
    blocks = F.concat(F.split("text", _BLANK), F.split("text", _CODE), F.regexp_extract_all("text", F.lit(_COMMENT)))
    blocks = F.filter(blocks, lambda block: block.rlike(header))
    whole = F.when(speaks, F.array("text")).otherwise(F.array().cast("array<string>"))

    def passages_of(kind: str, found: Column) -> Column:
        return F.transform(F.array_distinct(found), lambda passage: F.struct(F.lit(kind).alias("kind"), passage.alias("passage")))

    parts = (
        rows.filter(F.col("text").rlike(signature) | F.col("text").rlike(header) | (speaks & F.col("text").isNotNull()))
        .select(
            F.struct("doc_id", "path", speaks.alias("speaks")).alias("file"),
            F.explode(F.concat(passages_of("line", F.concat(lines, whole)), passages_of("block", blocks), passages_of("file", whole))).alias("part"),
        )
        .select("file", "part.kind", "part.passage")
        .select("file", "kind", F.xxhash64("passage").alias("passage"), F.regexp_extract_all(F.lower("passage"), F.lit(f"({_TERM})")).alias("terms"))
    )
    known = F.lit(None)
    for kind, (found, _) in weighed.items():
        known = F.when(F.col("kind") == kind, F.filter("terms", _is_one_of(list(found)))).otherwise(known)
    parts = parts.select("file", "kind", "passage", "terms", known.alias("known"))
    others = (_square_sum(F.col("terms")) - _square_sum(F.col("known"))) * unknown[F.col("kind")] ** 2
    parts = parts.select("file", "kind", "passage", "known", others.alias("others"))
    # Even a template of just the known terms is no closer than their share of the passage's length.
    heaviest = F.create_map(*(F.lit(x) for kind, (found, _) in weighed.items() for x in (kind, max(found.values(), default=0.0) ** 2)))
    least = (min_cosine - 1e-6) ** 2
    parts = parts.filter(_square_sum(F.col("known")) * heaviest[F.col("kind")] * (1 - least) >= F.col("others") * least)
    parts = cut_lineage(parts)

    key = ["kind", "passage"]
    terms = parts.select(*key, "known", "others").distinct().select(*key, "others", F.explode("known").alias("term"))
    terms = terms.groupBy(*key, "others", "term").count().join(vocabulary, ["kind", "term"]).withColumn("value", F.col("count") * F.col("idf"))
    norms = terms.groupBy(*key).agg(F.sqrt(F.sum(F.col("value") * F.col("value")) + F.first("others")).alias("norm"))
    cosines = terms.join(vectors, ["kind", "term"]).groupBy(*key, "template", "license").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    cosines = cosines.join(norms, key).select(*key, "license", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
    cosines = parts.select("file", *key).join(cosines.filter(F.col("score") >= min_cosine), key).select("file", "license", "score")
    stated = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?<=GPL-\d\.\d)(-only|-or-later|\+)", "")
    stated = rows.filter(F.contains("text", F.lit("SPDX-License-Identifier:"))).select(
        F.struct("doc_id", "path", speaks.alias("speaks")).alias("file"), stated.alias("license"), F.lit(1.0).alias("score")
    )
    cosines = cosines.unionByName(stated.filter("license NOT IN ('', 'NONE', 'NOASSERTION')"))
    best = F.min(F.struct((-F.col("score")).alias("minus"), F.col("license"))).alias("best")
    own = cosines.filter(F.col("score") >= min_cosine).groupBy("file").agg(best)
    own = cut_lineage(own.select("file.*", F.col("best.license").alias("license"), (-F.col("best.minus")).alias("score")))

    nearest = F.min(F.struct((-F.col("score")).alias("minus"), F.col("license"), F.col("path"))).alias("above")
    spoken = own.filter("speaks AND path IS NOT NULL").groupBy(_folder(F.col("path")).alias("above_folder")).agg(nearest)
    result = rows.select("doc_id", "path", _folder(F.col("path")).alias("folder"))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("above_folder")))
    inherited = (
        result.filter("folder IS NOT NULL").select("folder").distinct()
        .select("folder", F.inline(ancestors))
        .join(spoken, "above_folder")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "above")).alias("found"))
        .select("folder", F.col("found.above").alias("above"))
    )
    own = own.drop("speaks").withColumnsRenamed({"doc_id": "own_id", "path": "own_path"})
    return (
        result.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
        .join(inherited, "folder", "left")
        .select(
            "doc_id",
            "path",
            F.coalesce("license", "above.license").alias("license"),
            F.coalesce("score", -F.col("above.minus")).alias("score"),
            F.when(F.col("license").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited").otherwise("none").alias("origin"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("license_path"),
        )
    )
