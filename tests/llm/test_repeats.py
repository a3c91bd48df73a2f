"""Passage and string dedup against brute force over rows made up here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.common import text_mark
from tablekit.llm.substring_dedup import remove_repeated_passages
from tablekit.llm.suffix_dedup import remove_earlier_strings


def made_up_rows(seed: int):
    rng = random.Random(seed)
    vocabulary = ["ka", "lo", "mi", "tu", "né", "ß", "r."]
    passage = " ".join(rng.choices(vocabulary, k=30))
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(12)]
    rows += [(20 + i, " ".join(rng.choices(vocabulary, k=5)) + "\n" + passage + "  " + " ".join(rng.choices(vocabulary, k=9))) for i in range(6)]
    rows += [(30, rows[13][1]), (30, rows[13][1]), (31, "a" * 90), (32, "ka \t" * 40), (33, None), (34, ""), (None, passage), (None, None), (35, "x"), (35, passage)]
    rng.shuffle(rows)
    return rows


def brute_words(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = {}
    for w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            seen[key] = seen.get(key, 0) + 1
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {i + j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(length)}
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def brute_bytes(rows, length):
    data = [(float("inf") if d is None else d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, b in data:
        for i in range(len(b) - length + 1):
            s = b[i : i + length]
            first[s] = min(first.get(s, (d, i)), (d, i))
    out = []
    for (doc, _), (d, b) in zip(rows, data):
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if first[b[i : i + length]] < (d, i):
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def key(row):
    return tuple((x is None, x) if not isinstance(x, (bytes, bytearray)) else (False, bytes(x)) for x in row)


@pytest.mark.parametrize("seed,length", [(1, 4), (2, 12), (3, 35)])
def test_passages_match_brute_force(spark, seed, length):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("k", F.lit("clash")).repartition(3)
    got = [tuple(r) for r in remove_repeated_passages(docs, length).collect()]
    assert sorted(got, key=key) == sorted(brute_words(rows, length), key=key)


@pytest.mark.parametrize("seed,length", [(1, 10), (2, 40), (3, 100)])
def test_strings_match_brute_force(spark, seed, length):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(0)).repartition(3)
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_earlier_strings(docs, length).collect()]
    assert sorted(got, key=key) == sorted(brute_bytes(rows, length), key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_earlier_strings(docs).count() == 0


def test_texts_without_id_are_told_apart(spark):
    rows = spark.createDataFrame([(None, f"text {i}") for i in range(200_000)] + [(None, None), (None, "")], "doc_id long, text string")
    assert rows.select(text_mark()).distinct().count() == 200_002
