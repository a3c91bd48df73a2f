"""License scans: text compared with license templates by shared word bigrams.

A template and a passage of ``a`` and ``b`` different bigrams can only reach a
Dice coefficient of ``s`` if ``b`` lies between ``a * s / (2 - s)`` and
``a * (2 - s) / s``. Lines therefore meet only templates of a fitting size. Longer notices and full
texts may be wrapped or stand inside other text: there the passage that fits a
template best is found in one pass over the words.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read_documents, small, staged

#: License notices and short license texts as they stand in documents.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}


_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.")
_NO_WARRANTY = {
    "MIT": " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
    "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
    "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
}


def long_templates() -> dict[str, list[str]]:
    """Standard file headers and full license texts."""
    texts = {name: [TEMPLATES[name][-1], TEMPLATES[name][-1] + rest] for name, rest in _NO_WARRANTY.items()}
    for name, kind, version in (("GPL-2.0", "", 2), ("GPL-3.0", "", 3), ("LGPL-3.0", "Lesser ", 3)):
        texts[name] = [_GNU_HEADER.format(kind, version)]
    texts["Apache-2.0"] = [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."]
    texts["MPL-2.0"] = [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/."]
    for file in resources.files("tablekit.llm").joinpath("license_texts").iterdir():
        texts.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return texts


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _bigrams(text: Column) -> Column:
    """The different word pairs of a text in lower case, punctuation aside."""
    return F.array_distinct(_pairs(_words(text)))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = 0.8) -> DataFrame:
    """Find lines that state a license.

    Returns ``doc_id, line_no`` (from 0), ``license`` and its ``dice``
    coefficient for every line that reaches ``similarity`` with a template:
    the best template, of equals the first by name. Null and empty texts have
    none, a template of one word matches nothing. Repeated rows are reported
    once for each.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(n, t) for n, texts in templates.items() for t in texts], "license string, template string")
    sized = known.select("license", _bigrams(F.col("template")).alias("expected")).withColumn("own", F.size("expected")).where("own > 0")
    lowest, highest = F.ceil(F.col("own") * similarity / (2 - similarity) - 1e-9), F.floor(F.col("own") * (2 - similarity) / similarity + 1e-9)
    by_size = sized.where(lowest <= highest).select("license", "expected", "own", F.explode(F.sequence(lowest.cast("int"), highest.cast("int"))).alias("n"))
    lines = (
        docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
        .select("doc_id", "line_no", _bigrams(F.col("line")).alias("pairs")).withColumn("n", F.size("pairs"))
    )
    # The templates are a parameter, a few rows for each; all that fit a line are gathered in the row itself.
    fitting = F.broadcast(by_size.groupBy("n").agg(F.collect_list(F.struct("license", "expected", "own")).alias("fitting")))
    scored = F.transform("fitting", lambda t: F.struct(
        (-2 * F.size(F.array_intersect("pairs", t["expected"])) / (F.col("n") + t["own"])).alias("score"), t["license"].alias("license")))
    return (
        lines.join(fitting, "n").select("doc_id", "line_no", F.array_min(scored).alias("best"))
        .where(F.col("best.score") <= -similarity + 1e-9)
        .select("doc_id", "line_no", "best.license", (-F.col("best.score")).alias("dice"))
    )


def scan_passages(docs: DataFrame, templates: dict[str, list[str]] | None = None, similarity: float = 0.8) -> DataFrame:
    """Find long notices and license texts, wrapped in any way or inside other text.

    Returns rows like ``scan_licenses``; ``line_no`` is where the passage begins.
    Each template is reported once in a text, at its best passage, and of
    those that begin in one line only the best. A pair of words adds
    ``2 - similarity`` to a passage if the template has it, or else takes
    ``similarity`` away, so the passage with the largest sum is the one to measure.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(n, t) for n, texts in (templates or long_templates()).items() for t in texts], "license string, template string"
    ).select("license", _bigrams(F.col("template")).alias("expected")).withColumn("own", F.size("expected")).where("own > 0")
    share = similarity / (2 - similarity)  # of a template's pairs, at least, are in any passage that is similar enough
    known = known.withColumn("template", F.xxhash64("license", "expected"))
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("mark"), F.monotonically_increasing_id().alias("row"))
    hits = docs.select("mark", F.explode_outer(_bigrams(F.col("text"))).alias("pair")).join(
        F.broadcast(known.select("template", "own", F.explode("expected").alias("pair"))), "pair")
    fitting = staged(
        hits.groupBy("mark", "template", "own").count().where(F.col("count") >= F.col("own") * share - 1e-9).select("mark", "template"), "license-texts")
    likely = (
        docs.join(small(fitting), "mark").join(F.broadcast(known.select("template", F.struct("license", "expected", "own").alias("t"))), "template")
        .select("doc_id", "row", "text", "t", _pairs(_words(F.col("text"))).alias("pairs"))
    )
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1).alias("at"), F.lit(0).alias("i"), F.lit(0.0).alias("best"), F.lit(1).alias("low"), F.lit(0).alias("high"))

    def step(x: Column, known: Column) -> Column:
        i, fresh = x["i"] + 1, x["sum"] <= 0
        total = F.when(fresh, F.lit(0.0)).otherwise(x["sum"]) + F.when(known, F.lit(2.0 - similarity)).otherwise(F.lit(-float(similarity)))
        at, better = F.when(fresh, i).otherwise(x["at"]), total > x["best"]
        return F.struct(
            total.alias("sum"), at.alias("at"), i.alias("i"), F.when(better, total).otherwise(x["best"]).alias("best"),
            F.when(better, at).otherwise(x["low"]).alias("low"), F.when(better, i).otherwise(x["high"]).alias("high"))

    found = likely.withColumn("p", F.aggregate(F.transform("pairs", lambda w: F.array_contains("t.expected", w)), start, step))
    passage = F.array_distinct(F.slice("pairs", F.col("p.low"), F.col("p.high") - F.col("p.low") + 1))
    ends = F.transform(F.split("text", "\n"), lambda line: F.size(_words(line)))
    line = F.aggregate(ends, F.struct(F.lit(0).alias("words"), F.lit(0).alias("line")), lambda x, n: F.struct(
        (x["words"] + n).alias("words"), (x["line"] + F.when(x["words"] + n < F.col("p.low"), 1).otherwise(0)).alias("line")))["line"]
    return (
        found.withColumn("passage", passage)
        .withColumn("dice", 2 * F.size(F.array_intersect("passage", "t.expected")) / (F.size("passage") + F.col("t.own")))
        .where(F.col("dice") >= similarity - 1e-9).select("doc_id", "row", line.alias("line_no"), F.col("t.license").alias("license"), "dice")
        .groupBy("row", "line_no").agg(F.first("doc_id").alias("doc_id"), F.min(F.struct((-F.col("dice")).alias("score"), "license")).alias("best"))
        .select("doc_id", "line_no", "best.license", (-F.col("best.score")).alias("dice"))
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The license statements in all documents: short ones by line, long ones wherever they stand."""
    docs = read_documents(spark, root)
    return scan_licenses(docs).union(scan_passages(docs))
