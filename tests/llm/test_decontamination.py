"""Phrase search against brute force over texts made up here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.decontamination import contamination, phrase_matches


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(w, length):
    return [tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))] if w else []


@pytest.mark.parametrize("seed,length", [(1, 3), (2, 10), (3, 10)])
def test_hits_match_brute_force(spark, seed, length):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Än", "ß9", "ka", "LO", "mi-tu", "x"] + [f"w{i}" for i in range(40)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice([0, 1, 4, 12, 20]))) for i in range(12)] + [(12, "the of"), (13, None), (12, "the of"), (14, "the of")]
    docs = [(i, say(30) + ",\n" + (rng.choice(items)[1] or "").upper() + "! " + say(rng.randint(0, 30))) for i in range(40)]
    docs += [(50, None), (51, ""), (None, items[3][1]), docs[0], (docs[0][0], "the OF"), (52, "the")]
    got = contamination(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("place", F.lit(1)).repartition(3),
        spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit("clash")), length)
    result = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, list(r.item_ids)) for r in got.collect())
    expected = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, t in items:
            for x in windows(words(t), length):
                for i in range(len(w) - len(x) + 1):
                    if tuple(w[i : i + len(x)]) == x:
                        hit |= set(range(i, i + len(x)))
                        ids.add(str(item))
        expected.append((doc is None, doc or 0, len(w), len(hit), sorted(ids)))
    assert result == sorted(expected)


def test_words_near_each_other_are_reported_apart(spark):
    docs = spark.createDataFrame([(1, "blue green red yellow"), (2, "red x green blue"), (3, "red only")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    _, found = phrase_matches(docs, items, 4)
    assert {(r.k, r.exact) for r in found.collect()} == {(1, False), (2, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0]
