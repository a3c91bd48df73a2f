"""Near duplicates: the alignment against a plain table, classes against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablekit.llm.near_duplicates import _aligned_in_cells, edits_within, near_duplicate_classes, word_marks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, words, share, vocabulary):
    out = []
    for w in words:
        if rng.random() < share:
            out += rng.choice([[], [rng.choice(vocabulary)], [w, rng.choice(vocabulary)]])
        else:
            out.append(w)
    return out


def test_banded_alignment_matches_the_full_table():
    rng = random.Random(5)
    for _ in range(600):
        a = [rng.randint(0, 3) for _ in range(rng.randint(0, 25))]
        b = edited(rng, a, 0.3, [0, 1, 2, 3]) if rng.random() < 0.7 else [rng.randint(0, 3) for _ in range(rng.randint(0, 25))]
        for most in (0, 1, 3, 8):
            assert edits_within(np.array(a, np.uint32), np.array(b, np.uint32), most) == (distance(a, b) <= most), (a, b, most)


def test_classes_match_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [rng.choices(vocabulary, k=rng.randint(40, 120)) for _ in range(25)]
    for base in texts[:8]:
        texts += [edited(rng, base, 0.06, vocabulary) for _ in range(6)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(200 + i, " ".join(texts[3])) for i in range(5)]
    rows += [(300, None), (301, ""), (302, " "), (303, "a b"), (304, "a  b"), (None, rows[0][1]), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1)).repartition(3)
    got = near_duplicate_classes(docs, 0.8).collect()
    words = {d: t.split() for d, t in rows if d is not None and t and t.strip()}
    root = {d: d for d in words}

    def find(d):
        return d if root[d] == d else find(root[d])

    links = {d: set() for d in words}
    for a in words:
        for b in words:
            if a < b and (words[a] == words[b] or distance(words[a], words[b]) <= 0.2 * max(len(words[a]), len(words[b]))):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert r.class_id == (find(r.doc_id) if r.doc_id in words else r.doc_id)
            assert r.first == (r.class_id == r.doc_id)


def replaced(rng, words, places):
    return [f"new{rng.randint(0, 10**9)}" if i in places else w for i, w in enumerate(words)]


def classes(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    return {r.doc_id: r.class_id for r in near_duplicate_classes(docs, 0.8).collect()}


def test_pairs_in_a_family_that_shares_a_passage(spark):
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(150)]
    texts = [passage + [f"t{n}-{i}" for i in range(50)] for n in range(300)]
    texts += [replaced(rng, t, set(rng.sample(range(200), 24))) for t in texts[:150]]
    got = classes(spark, texts)
    assert [n for n in range(150) if got[300 + n] != n] == []
    assert all(got[n] == n for n in range(300))


def test_pairs_at_the_limit_of_similarity(spark):
    rng = random.Random(12)
    texts = [[f"w{rng.randint(0, 5000)}" for _ in range(200)] for _ in range(200)]
    for n in range(200):
        places = range(4, 200, 5) if n % 2 else rng.sample(range(200), rng.randint(30, 40))
        texts.append(replaced(rng, texts[n], set(places)))
    got = classes(spark, texts)
    assert sum(got[200 + n] == n for n in range(200)) >= 198


def test_marks_never_rule_out_similar_texts():
    rng = random.Random(13)
    for _ in range(200):
        a = [rng.randint(0, 2**32 - 1) for _ in range(rng.randint(1, 60))]
        b = edited(rng, a, 0.2, a) or a
        x, y = word_marks(np.array(a + b, np.uint32), np.array([len(a), len(b)])).view(np.uint64)
        assert int(np.bitwise_count(x ^ y).sum()) <= 2 * distance(a, b) - abs(len(a) - len(b))


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_aligned_in_cells_match_the_full_table(spark):
    rng = random.Random(8)
    start = rng.choices(range(30), k=40)
    texts = [start, start, [7], [7, 7, 7, 7, 7]] + [edited(rng, start, share, range(30)) for share in (0.05, 0.1, 0.15, 0.2, 0.25, 0.3) for _ in range(4)]
    words = spark.createDataFrame([(i, np.array(t, np.uint32).tobytes()) for i, t in enumerate(texts)], "print long, words binary")
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    expected = {(a, b) for a, b in pairs if distance(texts[a], texts[b]) <= int(0.2 * max(len(texts[a]), len(texts[b])) + 1e-9)}
    met = spark.createDataFrame([(a, b, a % 3) for a, b in pairs], "a long, b long, cell long")
    assert {tuple(r) for r in _aligned_in_cells(met, words, 0.8).collect()} == expected
    assert 1 < len(expected) < len(pairs)
