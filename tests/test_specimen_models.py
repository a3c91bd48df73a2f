import math

import numpy as np
import pytest

from tablekit.plans import specimen_models as M
from tablekit.plans import specimens as P


def _labelled(spark, root):
    return P.labelled(spark, root).toPandas().sort_values("specimen_id")


@pytest.mark.parametrize("fn,min_acc", [
    (M.specimen_tree_classifier, 0.85), (M.specimen_forest, 0.85), (M.specimen_mlp, 0.7),
    (M.specimen_one_vs_rest, 0.8),
])
def test_classifiers(spark, sf001, fn, min_acc):
    got = fn(spark, sf001).toPandas()
    assert len(got) > 0 and got.specimen_id.is_unique
    assert (got.species == got.predicted).mean() >= min_acc


def test_naive_bayes(spark, sf001):
    got = M.specimen_naive_bayes(spark, sf001).toPandas()
    assert (got.species == got.predicted).mean() > got.species.value_counts(normalize=True).max()


def test_tree_report(spark, sf001):
    rep = M.tree_classifier_report(spark, sf001)
    assert rep.accuracy >= 0.85 and "If (feature" in rep.tree


def test_model_reload(spark, sf001):
    got = M.specimen_model_reload(spark, sf001).toPandas()
    assert len(got) > 0 and (got.prediction == got.reloaded_prediction).all()


def test_cross_validation(spark, sf001):
    got = M.specimen_cross_validation(spark, sf001).toPandas()
    assert len(got) == 6 and got.best.sum() == 1
    assert got.metric.between(0, 1).all()
    assert got.loc[got.best, "metric"].iloc[0] == got.metric.max()


def test_logistic_multinomial(spark, sf001):
    got = M.specimen_logistic_multinomial(spark, sf001).toPandas()
    probs = np.stack(got.probability.values)
    assert probs.shape[1] == 3 and np.allclose(probs.sum(1), 1, atol=1e-9)


def test_clustering(spark, sf001):
    km = M.specimen_kmeans(spark, sf001).toPandas()
    centres = {tuple(c) for c in km.center}
    assert len(centres) == 3
    pts = P.measured(spark, sf001).toPandas().set_index("specimen_id")[P.MEASURES]
    cs = np.array(sorted(centres))
    for _, r in km.sample(50, random_state=1).iterrows():
        d = ((cs - pts.loc[r.specimen_id].values) ** 2).sum(1)
        assert np.isclose(d.min(), ((np.array(r.center) - pts.loc[r.specimen_id].values) ** 2).sum())
    bk = M.specimen_bisecting_kmeans(spark, sf001).toPandas()
    assert bk.cluster.nunique() <= 3
    gm = M.specimen_gaussian_mixture(spark, sf001).toPandas()
    probs = np.stack(gm.probability.values)
    assert np.allclose(probs.sum(1), 1, atol=1e-9) and (probs.argmax(1) == gm.cluster.values).all()


def test_lloyd_matches_numpy(spark, sf001):
    x = _labelled(spark, sf001)[P.MEASURES].values
    c = np.array(M.START_CENTRES, dtype=float)
    while True:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(2)
        a = d.argmin(1)
        new = np.array([x[a == k].mean(0) if (a == k).any() else c[k] for k in range(3)])
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 1e-4:
            break
    got = M.specimen_lloyd_kmeans(spark, sf001).orderBy("cluster").collect()
    for k, r in enumerate(got):
        assert np.allclose(r.center, c[k], rtol=1e-9)
        assert r.size == (a == k).sum()


def test_sgd_and_logistic_match_numpy(spark, sf001):
    m = P.measured(spark, sf001).toPandas()
    x, y = m[M.REGRESSORS].values, m.petal_width.values
    w = np.zeros(3)
    for t in range(1, 101):
        w = w - (0.0001 / math.sqrt(t)) * ((x @ w - y)[:, None] * x).mean(0)
    got = [r.weight for r in M.petal_sgd_regression(spark, sf001).orderBy("slot").collect()]
    assert np.allclose(got, w, rtol=1e-9)
    lab = _labelled(spark, sf001)
    x, yy = lab[P.MEASURES].values, np.where(lab.species == "palustris", 1.0, -1.0)
    w = np.zeros(4)
    for _ in range(5):
        w = w - (((1 / (1 + np.exp(-yy * (x @ w)))) - 1) * yy)[:, None].__mul__(x).sum(0)
    got = [r.weight for r in M.logistic_gradient_descent(spark, sf001).orderBy("slot").collect()]
    assert np.allclose(got, w, rtol=1e-9)


@pytest.mark.parametrize("fn", [M.petal_linear_regression, M.petal_tree_regressor, M.petal_forest_regressor, M.petal_gbt_regressor])
def test_regressors_beat_mean(spark, sf001, fn):
    got = fn(spark, sf001).toPandas()
    train, _ = M._petal_split(spark, sf001)
    mean = train.agg({"label": "avg"}).first()[0]
    assert np.isfinite(got.prediction).all()
    rmse = math.sqrt(((got.prediction - got.label) ** 2).mean())
    assert rmse < math.sqrt(((mean - got.label) ** 2).mean())


def test_glm_and_isotonic(spark, sf001):
    glm = M.petal_glm(spark, sf001).toPandas()
    assert len(glm) == 4 and np.isfinite(glm.coefficient).all()
    s = M.glm_summary(spark, sf001)
    assert s["residual_deviance"] <= s["null_deviance"]
    iso = M.petal_isotonic(spark, sf001).toPandas().sort_values("petal_length")
    assert iso.petal_length.is_unique and iso.fitted.is_monotonic_increasing


def test_palustris(spark, sf001):
    svm = M.palustris_linear_svm(spark, sf001)
    from tablekit.operators.evaluation import binary_areas
    assert binary_areas(svm).first().roc_auc >= 0.9
    gbt = M.palustris_gbt(spark, sf001).toPandas()
    assert (gbt.label == gbt.prediction).mean() >= 0.85


def test_species_absent_from_training_is_still_predicted(spark):
    from tablekit.plans.specimen_models import _score, _species_pipeline, _tree

    schema = "specimen_id long, sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
    train = spark.createDataFrame([(i, 5.0 + i % 2 * 2, 3.0, 1.0 + i % 2 * 4, 0.2, "ab"[i % 2]) for i in range(20)], schema)
    test = spark.createDataFrame([(100, 5.0, 3.0, 1.0, 0.2, "a"), (101, 7.0, 3.0, 5.0, 0.2, "new")], schema)
    model = _species_pipeline(_tree(), index_features=True).fit(train)
    assert {(r.specimen_id, r.species, r.predicted) for r in _score(model, test).collect()} == {(100, "a", "a"), (101, "new", "b")}
