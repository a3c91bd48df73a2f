import math
import re

import numpy as np
import pytest


def _texts(spark, root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def _java_split(text):
    parts = re.split("[ \t\n\r\f\x0b]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_small(spark):
    from tablekit.functions.text import lower_whitespace_tokens
    # Made-up texts with leading, doubled and trailing separators.
    df = spark.createDataFrame([(" A  b\tC \n",), ("",), (None,), (" \n ",)], "text string")
    got = [r.t for r in df.select(lower_whitespace_tokens("text").alias("t")).collect()]
    assert got == [["", "a", "", "b", "c"], [""], None, []]


def test_word_vectors_are_a_table(spark):
    """Words of one context come close, and a text's vector is the mean of its words'."""
    from tablekit.operators.word_vectors import deal, fit_word_vectors, mean_vectors
    rng = np.random.default_rng(1)
    # Made-up texts over two sets of ten words that never meet.
    rows = [(i, [f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 10, 40)]) for i in range(2000)] + [(2000, []), (None, ["once"])]
    dealt = deal(spark.createDataFrame(rows, "id long, tokens array<string>"), 3)
    model = fit_word_vectors(dealt, 3, 8, 1, seed=1).persist()
    vectors = {r.word: np.array(r.vector) for r in model.collect()}
    assert model.count() == 21 and {r.n for r in model.where("word = 'once'").collect()} == {1}
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    assert all(unit["a0"] @ unit[f"a{i}"] > unit["a0"] @ unit[f"b{j}"] for i in range(10) for j in range(10))
    got = {r.id: r.vector for r in mean_vectors(dealt, model, "id", 8).collect()}
    assert len(got) == len(rows)
    for i, tokens in rows:
        assert np.allclose(got[i], np.mean([vectors[t] for t in tokens], 0) if tokens else 0, atol=1e-6)
    assert {r.word for r in fit_word_vectors(dealt, 3, 8, 2, seed=1).collect()} == set(vectors) - {"once"}


def test_topics_hold_only_the_model_in_memory(spark):
    """Two vocabularies that never meet become two topics, with nothing cached afterwards."""
    from pyspark.ml.linalg import Vectors
    from tablekit.operators.topics import fit_topics
    rows = [(Vectors.sparse(20, {10 * (i % 2) + (i + j) % 10: 30.0 for j in range(6)}),) for i in range(200)]
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    model = fit_topics(spark.createDataFrame([*rows, (Vectors.sparse(20, {}),)], ["f"]), "f", 20, 2, 20, seed=1)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    assert np.allclose(model.topics.sum(1), 1) and model.tokens == 200 * 6 * 30
    first = model.topics[:, :10].sum(1)
    assert sorted(first.round(1)) == [0, 1]
    assert model.log_likelihood / model.tokens > -np.log(20)
