"""Licence scans by canonical digests.

A text and a known licence are the same when their canonical forms are: lower
case, no copyright lines, one spelling for equivalent words, and no
punctuation. Digests of whole texts, and of each of their lines, are joined
with those of the known licences.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equivalent spellings, after lower-casing and removal of punctuation.
SPELLINGS = {
    r"\b(licen[cs]e[ds]?|released|distributed|available|provided) under (the )?(terms of )?(the )?": "under ",
    r"\b(this|the) (work|project|program|software|document|file|code|text) is ": "",
    r"\blicence": "license",
    r"\b(version|ver|v) ?(?=[0-9])": "v",
    r"\bgnu general public license\b": "gpl",
    r"\bcreative commons\b": "cc",
    r"\bnon commercial\b": "noncommercial",
    r"\b(?<=v[0-9]) 0\b": "",
}
# Not lines of a licence's own text that begin with such a word, as they may wherever it is wrapped.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}(©\n]*(copyright\b(?![\",.;-]|$| +(notice|holder|owner|interest|law|licen[cs]e|statement|permission|treaty|doctrine|disclaimer|resulting|including|line|also|on|or|and|are|if|the (software|library))\b"
    r"| +(notice|holder|owner|interest|law|statement|doctrine)s)|\(c\)(?!$| +(you|under|representations|the)\b)|©).*$"
)

# Words that no spelling brings into a text: a text without them can't turn into a licence that has one.
LASTING_WORDS = ("license", "licence", "permission", "redistribution", "under ")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

# Licence texts and the notices that stand for them, by SPDX identifier.
KNOWN = [
    ("MIT", MIT), ("MIT", "MIT License\n" + MIT), ("MIT", "Released under the MIT License."),
    ("ISC", ISC), ("ISC", "ISC License\n" + ISC), ("ISC", "Released under the ISC License."),
    ("Apache-2.0", APACHE_NOTICE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."), ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without copyright lines and punctuation."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda x: F.trim(x))


def spelled(plain: Column) -> Column:
    """A text of canonical lines with one spelling for equivalent words."""
    one = plain
    for pattern, spelling in SPELLINGS.items():
        one = F.regexp_replace(one, pattern, spelling)
    return F.trim(F.regexp_replace(one, " +", " "))


def has_lasting_words(plain: Column) -> Column:
    """Whether a text of canonical lines may be a licence with one of LASTING_WORDS."""
    return reduce(or_, (plain.contains(x) for x in LASTING_WORDS))


def whole(lines: Column) -> Column:
    """The canonical lines of a text as one."""
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def full_texts() -> list[tuple[str, str]]:
    """The whole licences in the folder licence_texts, which has a folder of wordings for each SPDX identifier."""
    return [(licence.name, text.read_text("utf-8")) for licence in (files("lakeshop.llm") / "licence_texts").iterdir() for text in licence.iterdir()]


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence identifiers by digest: columns licence, digest, lasting (has one of LASTING_WORDS). Without `texts`, KNOWN and the full texts."""
    known = spark.createDataFrame(KNOWN + full_texts() if texts is None else texts, "licence string, text string")
    forms = known.select("licence", spelled(whole(canonical_lines(F.col("text")))).alias("form"))
    return forms.select("licence", F.sha2("form", 256).alias("digest"), has_lasting_words(F.col("form")).alias("lasting")).dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the licences that a line or the whole text states, sorted, and whether the whole text is one.

    Columns: the id, licences array<string>, whole_text boolean. Documents
    without a licence, null and empty ones included, have an empty array. Rows
    with equal ids count as one document. `known` is a list of licences, small
    enough to send to every task. If all of them have lasting words, only texts
    with such words need the equivalent spellings.
    """
    one = F.col("unit.text")
    form = spelled(one) if known.where("not lasting").head(1) else F.when(has_lasting_words(one), spelled(one)).otherwise(one)
    lines = docs.select(F.col(id), canonical_lines(F.col(text)).alias("lines"))
    unit = lambda x, entire: F.struct(x.alias("text"), F.lit(entire).alias("whole"))
    units = F.concat(F.array(unit(whole(F.col("lines")), True)), F.transform("lines", lambda x: unit(x, False)))
    stands = lines.select(id, F.explode(units).alias("unit")).select(id, "unit.whole", F.sha2(form, 256).alias("digest"))
    found = stands.join(F.broadcast(known), "digest")
    stated = found.groupBy(id).agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text"))
    every = docs.select(id).distinct().join(stated, id, "left")
    return every.select(id, F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
