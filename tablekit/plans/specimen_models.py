"""Models trained on plant measurements: classifiers of species, regressors
of petal width, clustering, and the hand-written gradient and Lloyd loops.

Learned models are ``pyspark.ml`` stages; training data and predictions stay
distributed and only model parameters and metrics reach the driver. Label
indexers are always fitted on training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, RFormula, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    IsotonicRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import learning as L
from tablekit.plans.specimens import MEASURES, SEED, labelled, measured
from tablekit.session import fresh_path

REGRESSORS = ["sepal_length", "sepal_width", "petal_length"]
START_CENTRES = [(5.0, 3.0, 1.0, 0.0), (6.0, 3.0, 4.0, 1.0), (7.0, 3.0, 6.0, 2.0)]


def _split(df: DataFrame, train: float, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    a, b = df.randomSplit([train, 1.0 - train], seed=seed)
    return a, b


def _assembler(cols: list[str] = MEASURES, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=out)


def _species_pipeline(classifier, index_features: bool = False) -> Pipeline:
    """Index species (on the rows it is fitted to), assemble measurements,
    classify, and map predictions back to species names."""
    indexer = StringIndexer(inputCol="species", outputCol="label", handleInvalid="skip")
    stages = [indexer]
    if index_features:
        stages += [_assembler(out="raw"), VectorIndexer(inputCol="raw", outputCol="features", maxCategories=4)]
    else:
        stages.append(_assembler())
    stages.append(classifier)
    return Pipeline(stages=stages)


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions as species names. The species index only serves to fit, so a
    row whose own species wasn't in the training part is predicted as well."""
    scored = PipelineModel(model.stages[1:]).transform(rows)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels).transform(scored)


def _species_predictions(classifier, train_share: float, index_features: bool = False, spark=None, root=None) -> DataFrame:
    train, test = _split(labelled(spark, root), train_share)
    model = _species_pipeline(classifier, index_features).fit(train)
    return _score(model, test).select("specimen_id", "species", "predicted")


def accuracy(predictions: DataFrame, truth: str = "species", predicted: str = "predicted") -> float:
    """Share of rows whose prediction equals the truth."""
    return predictions.agg(F.avg((F.col(truth) == F.col(predicted)).cast("double")).alias("a")).first().a


# ------------------------------------------------------------------ classifiers


def _tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED)


@dataclass
class TreeReport:
    predictions: DataFrame
    accuracy: float
    tree: str


def tree_classifier_report(spark: SparkSession, root: str) -> TreeReport:
    """Fit the species tree on 70% and report held-out predictions, accuracy
    and the printed tree."""
    train, test = _split(labelled(spark, root), 0.7)
    model = _species_pipeline(_tree(), index_features=True).fit(train)
    preds = _score(model, test).select("specimen_id", "species", "predicted")
    return TreeReport(preds, accuracy(preds), model.stages[-1].toDebugString)


def specimen_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out species predictions of a Gini decision tree (depth 5, 32 bins)."""
    return _species_predictions(_tree(), 0.7, index_features=True, spark=spark, root=root)


def specimen_model_reload(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted species pipeline and its unfitted form, reload both,
    and score the held-out rows with the original and the reloaded model."""
    train, test = _split(labelled(spark, root), 0.7)
    pipeline = _species_pipeline(_tree(), index_features=True)
    model = pipeline.fit(train)
    fitted_path, unfitted_path = fresh_path(spark, "species-model"), fresh_path(spark, "species-pipeline")
    model.write().overwrite().save(fitted_path)
    pipeline.write().overwrite().save(unfitted_path)
    reloaded = PipelineModel.load(fitted_path)
    Pipeline.load(unfitted_path)
    original = _score(model, test).select("specimen_id", F.col("predicted").alias("prediction"))
    again = _score(reloaded, test).select("specimen_id", F.col("predicted").alias("reloaded_prediction"))
    return original.join(again, "specimen_id")


def specimen_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """3-fold cross-validated choice of regularisation and elastic-net mixing
    for multinomial logistic regression, by weighted F1, on 70% of specimens."""
    train, _ = _split(labelled(spark, root), 0.7)
    lr = LogisticRegression(maxIter=50, family="multinomial")
    pipeline = _species_pipeline(lr, index_features=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 0.5]).addGrid(lr.elasticNetParam, [0.2, 0.8]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, seed=SEED, parallelism=6)
    fitted = cv.fit(train)
    metrics = list(fitted.avgMetrics)
    best = int(np.argmax(metrics))
    rows = [
        (float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m), i == best)
        for i, (pm, m) in enumerate(zip(grid, metrics))
    ]
    return spark.createDataFrame(rows, "reg double, elastic_net double, metric double, best boolean")


def cross_validation_holdout_accuracy(spark: SparkSession, root: str) -> float:
    """Held-out accuracy of the best cross-validated setting refitted on all
    training rows (the cross validator refits it)."""
    train, test = _split(labelled(spark, root), 0.7)
    lr = LogisticRegression(maxIter=50, family="multinomial")
    pipeline = _species_pipeline(lr, index_features=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 0.5]).addGrid(lr.elasticNetParam, [0.2, 0.8]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3, seed=SEED, parallelism=6)
    best = cv.fit(train).bestModel
    return accuracy(_score(best, test))


def specimen_logistic_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of an elastic-net multinomial logistic regression
    (10 iterations, reg 0.3, mixing 0.8) fitted on all labelled specimens."""
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial")
    data = labelled(spark, root)
    model = _species_pipeline(lr).fit(data)
    scored = _score(model, data)
    return scored.select("specimen_id", "predicted", vector_to_array("probability").alias("probability"))


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient matrix rows and intercepts of the multinomial model."""
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial")
    model = _species_pipeline(lr).fit(labelled(spark, root))
    fitted = model.stages[-1]
    coef = fitted.coefficientMatrix.toArray()
    rows = [(lab, [float(x) for x in coef[i]], float(fitted.interceptVector[i])) for i, lab in enumerate(model.stages[0].labels)]
    return spark.createDataFrame(rows, "species string, coefficients array<double>, intercept double")


def specimen_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on 70%; held-out predictions."""
    return _species_predictions(NaiveBayes(smoothing=1.0, modelType="multinomial"), 0.7, spark=spark, root=root)


def specimen_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 10 trees, depth 5, on 70%; held-out predictions."""
    rf = RandomForestClassifier(numTrees=10, maxDepth=5, featureSubsetStrategy="auto", seed=SEED)
    return _species_predictions(rf, 0.7, spark=spark, root=root)


def specimen_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network 4-5-4-k (k species), block 128, 100 iterations,
    on 60%; held-out predictions."""
    train, test = _split(labelled(spark, root), 0.6)
    classes = StringIndexer(inputCol="species", outputCol="label").fit(train).labels
    mlp = MultilayerPerceptronClassifier(
        layers=[4, 5, 4, len(classes)], blockSize=128, maxIter=100, seed=SEED, featuresCol="scaled"
    )
    # Standardised inputs keep the sigmoid units out of saturation.
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    stages = _species_pipeline(mlp).getStages()
    model = Pipeline(stages=[*stages[:-1], scaler, stages[-1]]).fit(train)
    return _score(model, test).select("specimen_id", "species", "predicted")


def specimen_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """One binary logistic model per species, highest score wins; 80/20."""
    return _species_predictions(OneVsRest(classifier=LogisticRegression(maxIter=100)), 0.8, spark=spark, root=root)


# ------------------------------------------------------------------ clustering


def _centre_lookup(centres: list[list[float]], idx: F.Column) -> F.Column:
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.element_at(table, idx + 1)


def specimen_kmeans(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """k-means (k = 3, at most 20 iterations, seeded): cluster and centre per specimen."""
    data = _assembler().transform(labelled(spark, root))
    model = KMeans(k=k, maxIter=20, seed=SEED).fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    out = model.transform(data)
    return out.select("specimen_id", F.col("prediction").alias("cluster"), _centre_lookup(centres, F.col("prediction")).alias("center"))


def kmeans_cost(spark: SparkSession, root: str, k: int = 3) -> float:
    data = _assembler().transform(labelled(spark, root))
    return KMeans(k=k, maxIter=20, seed=SEED).fit(data).summary.trainingCost


def specimen_bisecting_kmeans(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Bisecting k-means (k = 3, seeded); each centre is the mean of the
    specimens assigned to it (a k-row table joined back)."""
    data = _assembler().transform(labelled(spark, root))
    out = BisectingKMeans(k=k, seed=SEED).fit(data).transform(data).withColumnRenamed("prediction", "cluster")
    means = out.groupBy("cluster").agg(F.array(*[F.avg(c) for c in MEASURES]).alias("center"))
    return out.join(F.broadcast(means), "cluster").select("specimen_id", "cluster", "center")


def specimen_gaussian_mixture(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Three-component Gaussian mixture: most probable component and the
    component probabilities per specimen."""
    data = _assembler().transform(labelled(spark, root))
    model = GaussianMixture(k=k, seed=SEED).fit(data)
    out = model.transform(data)
    return out.select("specimen_id", F.col("prediction").alias("cluster"), vector_to_array("probability").alias("probability"))


def gaussian_mixture_parameters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Weights, means and covariance matrices (row-major) of the mixture."""
    data = _assembler().transform(labelled(spark, root))
    model = GaussianMixture(k=k, seed=SEED).fit(data)
    rows = [
        (i, float(w), [float(x) for x in g.mean], [float(x) for x in g.cov.toArray().ravel()])
        for i, (w, g) in enumerate(zip(model.weights, model.gaussians))
    ]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")


def specimen_lloyd_kmeans(spark: SparkSession, root: str, tol: float = 1e-4) -> DataFrame:
    """Lloyd's k-means from fixed start centres until the summed squared
    centre movement is at most ``tol``; final centres and last-round sizes."""
    centres, sizes, _ = L.lloyd_kmeans(labelled(spark, root), MEASURES, START_CENTRES, tol)
    rows = [(i, [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(centres, sizes))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size long")


# ------------------------------------------------------------------ regression


def _petal_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    data = _assembler(REGRESSORS).transform(measured(spark, root)).withColumn("label", F.col("petal_width"))
    return _split(data, 0.8)


def _regression_predictions(estimator, spark: SparkSession, root: str) -> DataFrame:
    train, test = _petal_split(spark, root)
    model = estimator.fit(train)
    return model.transform(test).select("specimen_id", "label", "prediction")


def petal_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net linear regression of petal width (10 iterations, reg 0.3,
    mixing 0.8) on 80%; held-out predictions."""
    return _regression_predictions(LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8), spark, root)


def linear_regression_summary(spark: SparkSession, root: str) -> dict:
    """Coefficients, intercept, RMSE, R squared and loss history of the fit."""
    train, _ = _petal_split(spark, root)
    m = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    s = m.summary
    return {
        "coefficients": list(m.coefficients),
        "intercept": m.intercept,
        "rmse": s.rootMeanSquaredError,
        "r2": s.r2,
        "loss_history": list(s.objectiveHistory),
    }


def petal_glm(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian GLM with identity link and reg 0.3 of petal width on all
    measured specimens: one row per term with its coefficient."""
    data = _assembler(REGRESSORS).transform(measured(spark, root)).withColumn("label", F.col("petal_width"))
    m = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=0.3).fit(data)
    rows = [(c, float(v)) for c, v in zip(REGRESSORS, m.coefficients)] + [("intercept", float(m.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def glm_summary(spark: SparkSession, root: str) -> dict:
    """Dispersion, null and residual deviance, degrees of freedom and AIC."""
    data = _assembler(REGRESSORS).transform(measured(spark, root)).withColumn("label", F.col("petal_width"))
    s = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=0.3).fit(data).summary
    return {
        "dispersion": s.dispersion,
        "null_deviance": s.nullDeviance,
        "residual_deviance": s.deviance,
        "residual_dof": s.residualDegreeOfFreedom,
        "null_dof": s.residualDegreeOfFreedomNull,
        "aic": s.aic,
    }


def petal_tree_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Regression tree (variance, depth 5, 32 bins) of petal width; 80/20."""
    return _regression_predictions(DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=SEED), spark, root)


def petal_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 10 depth-5 regression trees; 80/20."""
    return _regression_predictions(RandomForestRegressor(numTrees=10, maxDepth=5, seed=SEED), spark, root)


def petal_gbt_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted regression trees (10 iterations, squared loss, depth 5); 80/20."""
    return _regression_predictions(GBTRegressor(maxIter=10, maxDepth=5, lossType="squared", seed=SEED), spark, root)


def petal_isotonic(spark: SparkSession, root: str) -> DataFrame:
    """Non-decreasing least-squares fit of petal width on petal length, at
    each distinct petal length (equal lengths pooled first)."""
    data = measured(spark, root).select(
        F.col("petal_length").alias("features"), F.col("petal_width").alias("label")
    )
    model = IsotonicRegression(featuresCol="features", labelCol="label").fit(data)
    points = data.select(F.col("features")).distinct()
    return model.transform(points).select(F.col("features").alias("petal_length"), F.col("prediction").alias("fitted"))


def petal_sgd_regression(spark: SparkSession, root: str, steps: int = 100, step0: float = 0.0001) -> DataFrame:
    """100 full-batch gradient steps (step 0.0001 / sqrt(t), no intercept)
    of petal width on three measurements, from one pass of normal statistics."""
    xx, xy, n = L.normal_statistics(measured(spark, root), REGRESSORS, "petal_width")
    w = L.least_squares_gd(xx, xy, n, steps, step0)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def logistic_gradient_descent(spark: SparkSession, root: str, steps: int = 5) -> DataFrame:
    """Five summed-gradient logistic steps for palustris (labels +-1)."""
    data = labelled(spark, root).withColumn("y", F.when(F.col("species") == "palustris", 1.0).otherwise(-1.0))
    w = L.logistic_summed_gd(data, MEASURES, "y", steps)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def _palustris_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    data = _assembler().transform(labelled(spark, root)).withColumn(
        "label", (F.col("species") == "palustris").cast("double")
    )
    return _split(data, 0.8)


def palustris_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM (10 iterations, reg 0.1) for palustris; held-out raw margins."""
    train, test = _palustris_split(spark, root)
    model = LinearSVC(maxIter=10, regParam=0.1).fit(train)
    return model.transform(test).select(
        "specimen_id", "label", vector_to_array("rawPrediction")[1].alias("score")
    )


def palustris_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Boosted classification trees (10 iterations) for palustris; held-out labels."""
    train, test = _palustris_split(spark, root)
    model = GBTClassifier(maxIter=10, seed=SEED).fit(train)
    return model.transform(test).select("specimen_id", "label", "prediction")


def linear_effects(df: DataFrame, formula: str) -> DataFrame:
    """Least-squares estimate and standard error of each term of an R formula.

    Text columns become 0/1 terms named ``column=value``; the alphabetically
    first value is the base.
    """
    design = RFormula(formula=formula, stringIndexerOrderType="alphabetDesc").fit(df).transform(df)
    texts = [name for name, kind in df.dtypes if kind == "string"]
    model = LinearRegression(solver="normal").fit(design)
    groups = design.schema["features"].metadata["ml_attr"]["attrs"].values()
    names = [a["name"] for a in sorted((a for g in groups for a in g), key=lambda a: a["idx"])]
    for text in texts:
        names = [f"{text}={n[len(text) + 1:]}" if n.startswith(f"{text}_") else n for n in names]
    values = zip([*names, "intercept"], [*model.coefficients, model.intercept], model.summary.coefficientStandardErrors)
    return df.sparkSession.createDataFrame(
        [(n, float(c), float(e)) for n, c, e in values], "term string, coefficient double, std_error double")


def species_effect_model(spark: SparkSession, root: str) -> DataFrame:
    """How petal width depends on species, sepal length and petal length."""
    return linear_effects(labelled(spark, root), "petal_width ~ species + sepal_length + petal_length")
