"""Quality rules, mixing, sharding, license scans and preference pairs on small rows made up here."""

import random
import textwrap
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablekit.llm import licenses, mixing, preferences, quality, sharding

DOCS = "doc_id long, text string, source string"


def documents(spark, seed=3, n=60):
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choices(["ka", "lo", "né", "tu#", "ß", "x&y", "m"], k=k))
    rows = []
    for i in range(n):
        text = "\n".join(say(rng.randint(0, 25)) for _ in range(rng.randint(1, 5)))
        if rng.random() < 0.4:
            line = say(12)
            text += "\n" + line + "\n \n" + line + "\t" + line
        rows.append((i, text, rng.choice(["a", "b", "B", "é", None])))
    rows += [(100, None, "a"), (101, "", "a"), (102, " \n ", None), rows[0], (None, "ka lo", "b"), (None, None, None), (103, "z" * 5000, "big")]
    return rows, spark.createDataFrame(rows, DOCS).withColumn("host", F.lit("clash")).withColumn("key", F.lit(1)).repartition(3)


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(runs)
    repeated = {i + j for i, r in enumerate(runs) if n[r] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_python(spark):
    rows, docs = documents(spark)
    got = quality.measures(docs, F.col("doc_id"), F.col("text").alias("was")).select(
        "was", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == measured(r.was), r.was


def test_bad_host_loses_its_documents_and_others_do_not(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{clean} {i}", f"s{i % 4}") for i in range(80)] + [(100 + i, "too short", "bad") for i in range(40)]
    rows += [(200, clean, "bad"), (201, "short", "s1"), (202, "short", "tiny"), (203, clean, "tiny"), (204, clean, None), (205, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in quality.quality_filter(docs).collect()}
    assert kept == set(range(80)) | {203, 204}
    assert quality.quality_filter(docs).columns == docs.columns
    assert quality.quality_filter(docs.limit(0)).count() == 0


def expected_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        over = {s for s in open_ if left * w[s] / sum(w[x] for x in open_) > most * sizes[s]}
        if not over:
            target |= {s: left * w[s] / sum(w[x] for x in open_) for s in open_}
            break
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_meets_every_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 5)
    rows, docs = documents(spark, 4, 300)
    plan = [r.asDict() for r in mixing.mixing_plan(docs).collect()]
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += measured(text)[0]
    target = expected_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert len(plan) == len(rows)
    for r in plan:
        assert r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)
    again = [r.asDict() for r in mixing.mixing_plan(docs.repartition(5)).collect()]
    key = lambda r: str(sorted(r.items(), key=str))
    assert sorted(again, key=key) == sorted(plan, key=key)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += measured(r.text)[0]
    assert {s: n for s, n in words.items() if n} == {s: n for s, n in taken.items() if n}
    assert mixing.mixing_plan(docs.limit(0)).count() == 0 and mixing.mix_documents(docs.limit(0)).count() == 0


def test_every_shard_fits_its_limit(spark):
    rows, docs = documents(spark, 5, 200)
    docs = docs.union(spark.createDataFrame([(7, "same " * 20, "a")] * 60, DOCS).withColumn("host", F.lit("")).withColumn("key", F.lit(1)))
    out = sharding.shard_documents(docs, 1500)
    assert out.columns == [*docs.columns, "shard"]
    shards = defaultdict(list)
    for r in out.collect():
        shards[r.shard].append(len((r.text or "").encode()))
    assert sum(map(len, shards.values())) == len(rows) + 60
    assert all(sum(s) <= 1500 or len(s) == 1 for s in shards.values())
    # A shard only exists because its parent was too large; prefixes don't overlap.
    for a in shards:
        assert not any(b != a and b.startswith(a) for b in shards)
        if a:
            inside = [n for b, s in shards.items() if b.startswith(a[:-1]) for n in s]
            assert sum(inside) > 1500
    assert [r.shard for r in sharding.shard_documents(docs.limit(3), 10**9).collect()] == [""] * 3
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_license_lines(spark):
    rows = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, "released under the M.I.T. license"),
        (3, "RELEASED   under the MIT license!"), (4, None), (5, ""), (6, "This work is licensed under the GNU General Public License, version 3"),
        (7, "the license of a ship"), (3, "RELEASED   under the MIT license!"), (None, "Licensed under CC BY-NC 4.0."),
    ]
    got = sorted(((r.doc_id or 0), r.line_no, r.license) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(0)).repartition(2)).collect())
    assert got == [(0, 0, "CC-BY-NC-4.0"), (1, 1, "Apache-2.0"), (3, 0, "MIT"), (3, 0, "MIT"), (6, 0, "GPL-3.0")]


def test_wrapped_notices_and_full_license_texts(spark):
    texts = licenses.long_templates()
    wrap = lambda s: "\n".join(textwrap.wrap(s, 70))
    rows = [(1, "Intro\n" + wrap(texts["MIT"][1])), (2, "x y z\n\n" + wrap(texts["GPL-3.0"][0]) + "\n\nint main() { return 0; }"),
            (3, "Some words before. " + texts["ISC"][0] + " And a good deal of other words after it. " * 20), (4, texts["GPL-2.0"][1]),
            (5, texts["Apache-2.0"][1]), (6, texts["BSD-3-Clause"][0]), (7, "nothing of the kind " * 200), (8, None)]
    got = {(r.doc_id, r.license) for r in licenses.scan_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(1, "MIT"), (2, "GPL-3.0"), (3, "ISC"), (4, "GPL-2.0"), (5, "Apache-2.0"), (6, "BSD-3-Clause")} <= got
    assert {d for d, _ in got} == {1, 2, 3, 4, 5, 6} and {n for d, n in got if d in (1, 2, 3)} == {"MIT", "GPL-3.0", "ISC"}


def test_dice_is_exact(spark):
    rng = random.Random(2)
    words = ["a", "b", "c", "d"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(300)]
    templates = {f"t{i}": [" ".join(rng.choices(words, k=6))] for i in range(5)}
    pairs = lambda s: {tuple(s.split()[i : i + 2]) for i in range(len(s.split()) - 1)}
    got = {r.line_no: (r.license, round(r.dice, 9)) for r in licenses.scan_licenses(
        spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"), templates, 0.7).collect()}
    expected = {}
    for i, line in enumerate(lines):
        scores = [(-2 * len(pairs(line) & pairs(t[0])) / (len(pairs(line)) + len(pairs(t[0]))), n) for n, t in templates.items()]
        if min(scores)[0] <= -0.7 + 1e-9:
            expected[i] = (min(scores)[1], round(-min(scores)[0], 9))
    assert got == expected


def test_preference_pairs(spark):
    # Chat turns made up for this test.
    turn = "conv_id long, turn int, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "ok"), (1, 3, "assistant", "good"), (2, 0, "user", None), (3, 0, "user", "alone")]
    rejected = [(1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (1, 2, "user", "ok"), (1, 3, "assistant", "bad"), (1, 4, "user", "hm"), (2, 0, "user", ""), (2, 1, "assistant", "x")]
    got = {r.conv_id: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, turn).withColumn("chosen", F.lit(1)), spark.createDataFrame(rejected, turn)).collect()}
    assert set(got) == {1, 2}
    assert got[1].n_common == 3 and got[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nok<|end|>\n"
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [tuple(x) for x in got[1].rejected] == [("<|assistant|>\nbad<|end|>\n", True), ("<|user|>\nhm<|end|>\n", False)]
    assert got[2].n_common == 1 and got[2].chosen == [] and len(got[2].rejected) == 1
    empty = spark.createDataFrame([], turn)
    assert preferences.format_preferences(empty, empty).count() == 0
