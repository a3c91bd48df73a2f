import math

import numpy as np
import pytest
from tablekit.plans import trial as TR


def _matrix(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
    return np.array([r.embedding for r in rows], dtype="float64"), [r.vec_id for r in rows]


def test_ks(spark, sf001):
    from tablekit.functions.distributions import kolmogorov_sf
    v = np.sort(TR.trial_values(spark, sf001).toPandas().value.values)
    n = len(v)
    cdf = np.array([0.5 * (1 + math.erf((x - 10) / (3 * math.sqrt(2)))) for x in v])
    uniq, last = np.unique(v, return_index=False), None
    d = max(max(np.arange(1, n + 1) / n - cdf), max(cdf - np.arange(0, n) / n))
    got = TR.trial_value_ks(spark, sf001).first()
    assert got.n == n and got.d == pytest.approx(d, rel=1e-9)
    assert got.p_value == pytest.approx(kolmogorov_sf(math.sqrt(n) * d), rel=1e-9)


def test_kolmogorov_tail_values():
    from tablekit.functions.distributions import kolmogorov_sf
    # Known values of the Kolmogorov distribution: P(K > 1.36) ~ 0.0494, P(K > 1.0) ~ 0.27.
    assert kolmogorov_sf(1.36) == pytest.approx(0.0494, abs=2e-4)
    assert kolmogorov_sf(1.0) == pytest.approx(0.2700, abs=2e-4)


def test_chi2_and_t_tails():
    from tablekit.functions.distributions import chi2_sf, t_two_sided
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(12.591587243743977, 6) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided(1.959963984540054, 1e9) == pytest.approx(0.05, rel=1e-6)


def test_random_normal(spark, sf001):
    a = TR.random_normal_table(spark, sf001).toPandas()
    b = TR.random_normal_table(spark, sf001).toPandas()
    n = spark.read.parquet(f"{sf001}/trial_samples.parquet").count()
    assert len(a) == n and (a.values == b.values).all() and sorted(a.idx) == list(range(n))
    for c in ["x1", "x2", "x3"]:
        assert abs(a[c].mean()) <= 5 / math.sqrt(n) and abs(a[c].var() - 1) <= 0.1
    assert abs(np.corrcoef(a.x1, a.x2)[0, 1]) <= 5 / math.sqrt(n)


def test_tails_match_closed_forms():
    from tablekit.functions.distributions import chi2_sf, normal_values, t_two_sided

    for x in (1e-8, 0.5, 3.0, 40.0, 1200.0):
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-11)
        assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-11)
        assert t_two_sided(x, 1) == pytest.approx(2 / math.pi * math.atan(1 / x), rel=1e-11)
    # With very many degrees of freedom both become normal tails.
    assert chi2_sf(1e12 + math.sqrt(2e12), 1e12) == pytest.approx(math.erfc(math.sqrt(0.5)) / 2, abs=1e-6)
    assert t_two_sided(1.5, 1e12) == pytest.approx(math.erfc(1.5 / math.sqrt(2)), rel=1e-9)
    z = np.linspace(-8, 8, 1001)
    assert normal_values(z) == pytest.approx([math.erfc(-x / math.sqrt(2)) / 2 for x in z], abs=1e-14)
