"""Pipeline stages and learners of this library's own. They take the same
parameters, fit, transform, save and load as those of ``pyspark.ml``."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UnitConverter(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Bring rows recorded in a smaller unit to the common one.

    A row whose greatest value in ``inputCols`` exceeds ``limit`` has all of them
    divided by ``factor``; the column ``flagCol`` says so. Nulls stay null.
    """

    limit = Param(Params._dummy(), "limit", "greatest value that the common unit allows", TypeConverters.toFloat)
    factor = Param(Params._dummy(), "factor", "how many of the smaller unit make one", TypeConverters.toFloat)
    flagCol = Param(Params._dummy(), "flagCol", "name of the column that tells converted rows", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, limit: float = 20.0, factor: float = 10.0, flagCol: str = "converted"):
        super().__init__()
        self._setDefault(limit=20.0, factor=10.0, flagCol="converted")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        wrong = [c for c in columns if dataset.schema[c].dataType.typeName() not in ("double", "float")]
        if wrong:
            raise TypeError(f"not floating-point columns: {', '.join(wrong)}")
        # greatest() needs two columns and skips nulls
        over = F.coalesce(F.greatest(*columns, F.lit(None).cast("double")) > self.getOrDefault(self.limit), F.lit(False))
        flag = self.getOrDefault(self.flagCol)
        flagged = dataset.withColumn(flag, over)
        return flagged.withColumns({c: F.when(F.col(flag), F.col(c) / self.getOrDefault(self.factor)).otherwise(F.col(c)) for c in columns})


class _RatingColumns(HasPredictionCol):
    userCol = Param(Params._dummy(), "userCol", "column of user ids", TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "column of item ids", TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "column of ratings", TypeConverters.toString)

    def _names(self) -> tuple[str, str, str]:
        return tuple(self.getOrDefault(p) for p in (self.userCol, self.itemCol, self.ratingCol))


class RatingBaseline(Estimator, _RatingColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean rating, each item's mean distance from it, and each user's
    mean distance from both."""

    @keyword_only
    def __init__(self, *, userCol: str = "user", itemCol: str = "item", ratingCol: str = "rating", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(userCol="user", itemCol="item", ratingCol="rating", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RatingBaselineModel:
        user, item, rating = self._names()
        size, mean = dataset.agg(F.count(rating), F.avg(rating)).first()
        apart = F.col(rating) - F.lit(mean)
        items = dataset.groupBy(item).agg(F.avg(apart).alias("item_offset"))
        # Sums and counts by item and user: the offset of an item is joined once for each pair, not each rating.
        pairs = dataset.groupBy(user, item).agg(F.sum(apart).alias("s"), F.count(rating).alias("n")).join(items, item)
        users = pairs.groupBy(user).agg((F.sum(F.col("s") - F.col("n") * F.col("item_offset")) / F.sum("n")).alias("user_offset"))
        return self._copyValues(RatingBaselineModel(size, mean, items, users))


class RatingBaselineModel(Model, _RatingColumns, MLReadable, MLWritable):
    """Predicts mean + item offset + user offset; unknown items and users have offset 0.
    ``mean`` is null, and so are predictions, if there were no ratings to learn from."""

    def __init__(self, size: int, mean: float | None, items: DataFrame, users: DataFrame):
        super().__init__()
        self._setDefault(userCol="user", itemCol="item", ratingCol="rating", predictionCol="prediction")
        self.size, self.mean, self.items, self.users = size, mean, items, users

    def _transform(self, dataset: DataFrame) -> DataFrame:
        user, item, _ = self._names()
        known = dataset.join(self.items, item, "left").join(self.users, user, "left")
        guess = F.lit(self.mean).cast("double") + F.coalesce("item_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
        return known.select(*(dataset[c] for c in dataset.columns), guess.alias(self.getPredictionCol()))

    def write(self) -> MLWriter:
        return _BaselineWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BaselineReader()


class _BaselineWriter(MLWriter):
    def __init__(self, model: RatingBaselineModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sc, {"size": m.size, "mean": m.mean})
        m.items.write.parquet(f"{path}/items")
        m.users.write.parquet(f"{path}/users")


class _BaselineReader(MLReader):
    def load(self, path: str) -> RatingBaselineModel:
        spark = SparkSession.active()
        about = DefaultParamsReader.loadMetadata(path, spark)
        model = RatingBaselineModel(about["size"], about["mean"], spark.read.parquet(f"{path}/items"), spark.read.parquet(f"{path}/users"))
        model._resetUid(about["uid"])
        DefaultParamsReader.getAndSetParams(model, about)
        return model
