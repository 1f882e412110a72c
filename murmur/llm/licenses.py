"""Licence of each file: its own notice, or that of the nearest directory above it.

Texts are compared with licences by the cosine of their TF-IDF vectors: a whole text with full licence texts, the paragraphs
of its leading comment with these and with standard file headers, and each line with short notices.
A file without a notice of its own takes the licence of the licence file (LICENSE, COPYING and the like)
in its directory or the nearest one above.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.6

# Long texts have many usual words in common, so they must be more alike.
MIN_LONG_COSINE = 0.8
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)([.-].*)?$"
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")

# Usual one-line notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": ["Released under the 3-clause BSD license.", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0.", "CC0 1.0 Universal public domain dedication"],
}

COMMENT = re.compile(r"\s*(?:#|//|/?\*|--|;|%|<!--|\"\"\"|''\')")
COPYRIGHT = re.compile(r"(?im)^\W*(?:copyright\b|\(c\)|\u00a9|all rights reserved).*$")

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
Free Software Foundation; either version {1} of the License, or (at your option) any later version. This program is distributed in the hope
that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program; if not, """
GNU_ENDS = ["see <https://www.gnu.org/licenses/>.",
            "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."]
GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
       "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
       "AGPL-3.0": ("Affero General Public License", "3")}


def long_templates() -> dict[str, list[str]]:
    """Full licence texts and standard file headers, by SPDX identifier."""
    found = defaultdict(list)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    # The Affero text is that of the GPL with another name throughout and one other section.
    found["AGPL-3.0"].append(found["GPL-3.0"][0].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"))
    found["Apache-2.0"].append(APACHE_HEADER)
    found["MPL-2.0"].append(MPL_HEADER)
    for name, (title, version) in GNU.items():
        found[name] += [GNU_HEADER.format(title, version) + end for end in GNU_ENDS]
    return dict(found)


def leading_paragraphs(text: str) -> list[str]:
    """The comment that a text begins with, and each run of up to 12 of its paragraphs."""
    paragraphs, inside = [[]], False
    for line in text.lstrip().split("\n"):
        inside = (inside or "/*" in line or "<!--" in line) and "*/" not in line and "-->" not in line
        if not inside and not COMMENT.match(line) and "*/" not in line and "-->" not in line:
            break
        if WORD.search(line):
            paragraphs[-1].append(line)
        elif paragraphs[-1]:
            paragraphs.append([])
    # Standard headers have few paragraphs; a full licence text fills the comment.
    runs = [paragraphs[a:b] for a in range(len(paragraphs)) for b in range(a + 1, min(a + 12, len(paragraphs)) + 1)]
    return ["\n".join(line for lines in run for line in lines) for run in [paragraphs, *runs]]


class NoticeMatcher:
    """Cosines of texts to long templates and of lines to notices.  ``weights`` has the inverse document frequency of the notices' words.

    Words outside the notices get the greatest weight, that of a word in no file.
    """

    def __init__(self, notices: dict[str, list[str]], templates: dict[str, list[str]], weights: dict[str, float],
                 unseen: float, min_cosine: float):
        self.weights, self.unseen, self.min_cosine = weights, unseen, min_cosine
        self.vectors = [(name, self.vector(text)) for name, texts in notices.items() for text in texts]
        self.templates = [(name, self.vector(COPYRIGHT.sub("", text))) for name, texts in templates.items() for text in texts]
        # A line's cosine to a notice is at most the share of the notice's length that lies in words
        # they have in common, so a line must hold one of these words to reach the threshold.
        self.needed = set()
        for _, vector in self.vectors:
            spare, total = min_cosine ** 2, 0.0
            for word in sorted(vector, key=lambda w: (vector[w], w)):
                total += vector[word] ** 2
                if total >= spare:
                    self.needed.add(word)

    def vector(self, text: str) -> dict[str, float]:
        found = {w: (1 + math.log(n)) * self.weights.get(w, self.unseen) for w, n in Counter(WORD.findall(text.lower())).items()}
        length = math.sqrt(sum(x * x for x in found.values())) or 1.0
        return {w: x / length for w, x in found.items()}

    def best_template(self, text: str) -> tuple[float, str]:
        vector = self.vector(COPYRIGHT.sub("", text))
        return max(((sum(x * template.get(w, 0.0) for w, x in vector.items()), name) for name, template in self.templates), default=(0.0, ""))

    def best(self, text: str | None) -> tuple[str | None, float]:
        text = text or ""
        words = set(WORD.findall(text.lower()))
        # Every template has one of these words.
        if not words.isdisjoint(("license", "licenses", "copyright", "warranty")):
            top = max(map(self.best_template, [text, *leading_paragraphs(text)]))
            if top[0] >= MIN_LONG_COSINE:
                return top[1], top[0]
        top = (0.0, "")
        for line in [] if self.needed.isdisjoint(words) else text.lower().split("\n"):
            if not self.needed.isdisjoint(WORD.findall(line)):
                vector = self.vector(line)
                for name, notice in self.vectors:
                    top = max(top, (sum(x * vector.get(w, 0.0) for w, x in notice.items()), name))
        return (top[1], top[0]) if top[0] >= self.min_cosine else (None, 0.0)


def own_licenses(files: DataFrame, notices: dict[str, list[str]], templates: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """``files`` with license and similarity of the best template or notice in column text."""
    words = sorted({w for texts in [*notices.values(), *templates.values()] for t in texts for w in WORD.findall(t.lower())})

    @F.pandas_udf("array<string>")
    def notice_words(texts: pd.Series) -> pd.Series:
        known = frozenset(words)
        return pd.Series([sorted(known.intersection(WORD.findall((t or "").lower()))) for t in texts], dtype=object)

    total = files.count()
    held = defaultdict(int, files.select(F.explode(notice_words("text")).alias("w")).groupBy("w").count().collect())
    weights = {w: math.log((1 + total) / (1 + held[w])) + 1 for w in words}
    matcher = NoticeMatcher(notices, templates, weights, math.log(1 + total) + 1, min_cosine)

    @F.pandas_udf("license string, similarity double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.best(t) for t in texts], columns=["license", "similarity"])

    return files.withColumn("_found", match("text")).select("*", "_found.*").drop("_found", "text")


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", notices: dict[str, list[str]] | None = None,
         min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path_col, license, similarity, inherited_from) for each row of ``files``.

    ``inherited_from`` is the directory whose licence file decided, null for a file's own notice.  Files without
    either have a null license.  Null texts hold no notice, null paths inherit nothing, repeated rows stay, and of several
    licence files in one directory the one most like its notice counts.
    """
    path = F.col("path")
    found = own_licenses(files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")), notices or NOTICES,
                         {} if notices else long_templates(), min_cosine)
    found = found.withColumn("folder", F.regexp_replace(path, r"/?[^/]*$", ""))
    named = found.filter(F.col("license").isNotNull() & F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE))
    governed = named.groupBy(F.col("folder").alias("above")).agg(
        F.max_by("license", F.struct("similarity", "license")).alias("given"))
    # Each directory once, with every directory above it; the longest match is the nearest.
    parts = F.split("folder", "/")
    above = found.filter("license is null and path is not null").select("folder").distinct().select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = above.distinct().join(governed, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "given"), F.length("above")).alias("from"))
    missing = F.col("license").isNull() & path.isNotNull()
    return found.join(nearest, "folder", "left").select(
        path.alias(path_col), F.when(missing, F.col("from.given")).otherwise(F.col("license")).alias("license"), "similarity",
        F.when(missing, F.col("from.above")).alias("inherited_from"))
