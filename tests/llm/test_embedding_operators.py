"""Hard negatives and whitening against plain NumPy over small tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm.hard_negatives import hard_negatives, packed_scores
from tablekit.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int, slot string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 6))
    out = [(i, [float(x) for x in centres[i % 3] + rng.normal(size=6) * 0.7], int(rng.integers(0, 3)), "x") for i in range(150)]
    # Odd rows: ties, a repeated row, a shared id, absent and broken values, a short vector.
    out += [(500 + i, out[0][1], i % 3, "x") for i in range(8)] + [out[0], (0, out[4][1], 1, "x")]
    out += [(600, None, 1, None), (601, [1.0, None], 1, None), (602, [math.nan] * 6, 1, None), (603, [math.inf] * 6, 1, None),
            (610, out[3][1], None, None), (None, out[5][1], 2, None), (611, [1.5, -0.5], 1, None), (612, [], 0, None)]
    return out


def test_packed_scores_are_exact():
    rng = np.random.default_rng(1)
    for most in (1, 200, 10**6, 10**9, 2**40):
        a, c = (np.floor(rng.uniform(-most, most, (n, 5))) for n in (4, 7))
        want = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in c] for r in a]
        if max(map(abs, sum(want, []))) < 2**62:
            assert packed_scores(a, c).tolist() == want
    assert packed_scores(np.full((1, 3), 1e30), np.full((2, 3), -1e30)).tolist() == [[-(2**62)] * 2]
    assert packed_scores(np.zeros((2, 0)), np.zeros((3, 0))).shape == (2, 3)


def mined(rows):
    usable = [(i if i is not None else 2**63 - 1, [math.floor(256 * np.float32(x)) for x in v], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (a, va, la) in enumerate(usable):
        if a % 10 or a == 2**63 - 1:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(va, v)), i, label) for m, (i, v, label) in enumerate(usable) if m != n))
        for s, p, _ in [e for e in scored if e[2] == la][:5]:
            hard = [e for e in scored if e[2] != la and 30 * -s <= 100 * -e[0] <= 90 * -s][:10]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(hard, 1)]
    return sorted(tuple(None if x == 2**63 - 1 else x for x in r) for r in out)


def test_hard_negatives_match_all_scores(spark, rows, monkeypatch):
    from tablekit.llm import hard_negatives as module

    monkeypatch.setattr(module, "BLOCK_ANCHORS", 9)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives(table, F.coalesce(F.col("vec_id") % 10 == 0, F.lit(False))).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(mined(rows), key=str)
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_whitening_matches_numpy(spark, rows):
    got = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(3), 4).toPandas()
    usable = [(i, v) for i, v, _, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v + [0.0] * (6 - len(v))] for _, v in usable])
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    assert len(got) == 4 * n and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for k in range(1, 5):
        part = got[got["component"] == k]
        want = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        assert np.allclose(part["explained"], values[-k] / values.sum())
        rounded = sorted(np.round(np.abs(part["whitened"]), 7))
        assert np.allclose(rounded, sorted(np.abs(want)), atol=1e-6)
        assert sorted(part["deviation"]) == sorted(((n * x - sums) ** 2).sum(axis=1).tolist())
        one, sign = part[part["vec_id"] == 17]["whitened"].iloc[0], want[17]
        assert np.isclose(part[part["vec_id"] == 20]["whitened"].iloc[0], want[20] * np.sign(one * sign))


def test_whitening_of_constant_and_absent_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_components(spark.createDataFrame([(1, None)], schema)).collect() == []
    got = whitened_components(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)).collect()
    assert len(got) == 6 and all((r.whitened, r.explained, r.deviation) == (0, 0, 0) for r in got)
    got = whitened_components(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)).collect()
    assert [round(r.explained, 9) for r in got if r.vec_id == 0] == [1, 0, 0]  # one direction only
