import math

import pytest

from tablekit.plans import specimens as P

from .conftest import assert_same, duck

CASES = [
    (P.specimen_describe, P.SPECIMEN_DESCRIBE_SQL),
    (P.specimen_vector_summary, P.SPECIMEN_VECTOR_SUMMARY_SQL),
    (P.measurement_pearson, P.MEASUREMENT_PEARSON_SQL),
    (P.measurement_spearman, P.MEASUREMENT_SPEARMAN_SQL),
    (P.specimen_standard_scale, P.SPECIMEN_STANDARD_SCALE_SQL),
    (P.specimen_min_max_scale, P.SPECIMEN_MIN_MAX_SCALE_SQL),
    (P.specimen_normalize, P.SPECIMEN_NORMALIZE_SQL),
    (P.sepal_length_buckets, P.SEPAL_LENGTH_BUCKETS_SQL),
    (P.specimen_impute, P.SPECIMEN_IMPUTE_SQL),
    (P.specimen_polynomial, P.SPECIMEN_POLYNOMIAL_SQL),
    (P.species_index, P.SPECIES_INDEX_SQL),
    (P.petal_binary_curves, P.PETAL_BINARY_CURVES_SQL),
    (P.petal_binary_auc, P.PETAL_BINARY_AUC_SQL),
    (P.petal_best_threshold, P.PETAL_BEST_THRESHOLD_SQL),
    (P.petal_width_regression_metrics, P.PETAL_WIDTH_REGRESSION_METRICS_SQL),
    (P.specimen_schema_merge, P.SPECIMEN_SCHEMA_MERGE_SQL),
    (P.specimens_libsvm_roundtrip, P.SPECIMENS_LIBSVM_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root, sql), rel=1e-7)


def test_monomial_count():
    assert len(P.monomials(4, 3)) == 34


def _labelled_pdf(spark, root):
    return P.labelled(spark, root).toPandas()


def test_chi_square_features(spark, sf001):
    from tablekit.functions.distributions import chi2_sf
    pdf = _labelled_pdf(spark, sf001)
    got = {r.feature: r for r in P.species_chi_square_features(spark, sf001).collect()}
    for c in P.MEASURES:
        tab = pdf.groupby([c, "species"]).size().unstack(fill_value=0)
        n = tab.values.sum()
        exp = tab.sum(1).values[:, None] * tab.sum(0).values[None, :] / n
        stat = ((tab.values - exp) ** 2 / exp).sum()
        dof = (tab.shape[0] - 1) * (tab.shape[1] - 1)
        assert got[c].statistic == pytest.approx(stat, rel=1e-9)
        assert got[c].dof == dof
        assert got[c].p_value == pytest.approx(chi2_sf(stat, dof), rel=1e-9, abs=1e-300)
    sel = P.species_feature_select(spark, sf001).toPandas()
    assert list(sel.pos) == [1, 2] and set(sel.feature) <= set(P.MEASURES)


def test_multiclass_report(spark, sf001):
    pdf = _labelled_pdf(spark, sf001)
    pred = pdf.petal_length.map(lambda v: "arvensis" if v < 2.5 else ("lutescens" if v < 4.9 else "palustris"))
    got = {(r.metric, r.label): r.value for r in P.petal_rule_multiclass_metrics(spark, sf001).collect()}
    classes = sorted(set(pdf.species) | set(pred))
    n = len(pdf)
    assert got[("accuracy", None)] == pytest.approx((pred == pdf.species).mean())
    for c in classes:
        tp = ((pred == c) & (pdf.species == c)).sum()
        prec = tp / (pred == c).sum() if (pred == c).sum() else 0.0
        rec = tp / (pdf.species == c).sum() if (pdf.species == c).sum() else 0.0
        assert got[("precision", c)] == pytest.approx(prec)
        assert got[("recall", c)] == pytest.approx(rec)
        for d in classes:
            assert got[("count", f"{c}>{d}")] == ((pdf.species == c) & (pred == d)).sum()
    assert sum(v for (m, _), v in got.items() if m == "count") == n


def test_stratified_samples(spark, sf001):
    raw = P.raw_specimens(spark, sf001).where("species IS NOT NULL").select(
        "specimen_id", P.species_label().alias("species")).toPandas()
    sizes = raw.groupby("species").size()
    exact = P.species_stratified_sample_exact(spark, sf001).toPandas()
    for s, f in P.SPECIES_RATES.items():
        assert (exact.species == s).sum() == math.ceil(f * sizes.get(s, 0) - 1e-9)
    assert set(exact.species) <= set(P.SPECIES_RATES)
    approx = P.species_stratified_sample(spark, sf001).toPandas()
    for s, f in P.SPECIES_RATES.items():
        n = sizes.get(s, 0)
        k = (approx.species == s).sum()
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_pca(spark, sf001):
    import numpy as np
    pdf = P.measured(spark, sf001).toPandas()[P.MEASURES].values
    vals, vecs = np.linalg.eigh(np.cov(pdf.T))
    order = np.argsort(vals)[::-1]
    got = P.specimen_pca(spark, sf001).orderBy("component").collect()
    for i, r in enumerate(got):
        assert r.explained == pytest.approx(vals[order[i]] / vals.sum(), rel=1e-6)
        assert abs(abs(np.dot(r.loading, vecs[:, order[i]])) - 1) < 1e-6
