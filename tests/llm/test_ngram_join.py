"""Similar shingle sets: components against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablekit.llm import ngram_join
from tablekit.llm.ngram_join import similar_components


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component of each row by comparing all pairs of different sets."""
    sets = {}
    for i, (_, text) in enumerate(rows):
        sets.setdefault(frozenset(shingles(text)), []).append(i)
    root = {s: s for s in sets}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    known = [s for s in sets if s]
    for i, a in enumerate(known):
        for b in known[:i]:
            if 100 * len(a & b) >= 80 * len(a | b):
                root[find(a)] = find(b)
    least = {}
    for s in known:
        ids = [rows[i][0] for i in sets[s] if rows[i][0] is not None]
        least[find(s)] = min([*ids, *([least[find(s)]] if least.get(find(s)) is not None else [])], default=None)
    return sorted(
        ((d, len(shingles(t)), least[find(frozenset(shingles(t)))] if shingles(t) else d) for d, t in rows), key=str)


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
    return words


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LIST_GROUPS", 20)  # lists of the family below go to several tasks
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [rng.choices(vocabulary, k=rng.randint(5, 150)) for _ in range(60)]
    texts += [passage + rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(40)]  # a shared passage alone is no link
    family = rng.choices(vocabulary, k=150)
    texts += [changed(rng, family, rng.randint(0, 6)) for _ in range(120)]
    for base in texts[:20]:
        texts += [changed(rng, base, rng.randint(0, 3)) for _ in range(3)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, rows[3][1].upper()) for i in range(8)]
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (2003, "one two"), (2004, "One  Two"), (2005, "two one"),
             (None, rows[5][1]), (None, "nowhere else to be seen at all"), (None, None), rows[7], (7, "another text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1)).withColumn("n", F.lit("x")).repartition(3)
    got = similar_components(docs).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_tables_without_rows_or_words(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    got = similar_components(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (2, 0, 2)]


def test_texts_of_one_group_are_compared(spark, monkeypatch):
    """With all frequencies equal, sets of the same size may agree in their whole
    prefix and still differ: a wrong frequency table costs time, not links."""
    monkeypatch.setattr(ngram_join, "shingle_frequencies", lambda docs: np.zeros(1 << ngram_join.FREQUENCY_BITS, np.uint8))
    rng = random.Random(9)
    base = [f"w{i}" for i in range(14)]  # ten shingles, of which three are the prefix
    rows = [(i, " ".join(changed(rng, base, rng.randint(0, 1)))) for i in range(80)]
    got = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_texts_with_a_common_passage_only_are_not_read_in_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "shingle_frequencies", lambda docs: np.zeros(1 << ngram_join.FREQUENCY_BITS, np.uint8))
    compared, linked = [], ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, sets, percent: compared.append(pairs.count()) or linked(pairs, sets, percent))
    passage = [f"p{i}" for i in range(10)]
    rows = [(i, " ".join(passage + [f"w{i}-{j}" for j in range(50)])) for i in range(40)]
    got = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 56, i) for i in range(40)]
    assert sum(compared) == 0
