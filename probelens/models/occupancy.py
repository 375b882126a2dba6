"""Occupancy models: least squares and a random forest on standardised features.

The linear model is MLlib's normal-equation solver without penalty (distributed
moments, a small solve on the driver). The forest has 100 bootstrapped trees, every
feature tried at each split and no depth limit. Metrics are computed in one aggregation
per (model, split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.models.features import PopulationScaler
from probelens.models.forest import Forest, Settings
from probelens.session import work_path

N_TREES = 100
MAX_DEPTH = 2**31 - 1  # no limit
MAX_BINS = 32
SEED = 42


def assembler(features: Sequence[str], prefix: str = "scaled_") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}{c}" for c in features], outputCol="features")


def linear_regression(label: str) -> LinearRegression:
    return LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )


def random_forest(label: str, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED) -> Settings:
    return Settings(label, N_TREES, max_depth, max_bins, seed)


def fit_scaler(prepared: DataFrame, features: Sequence[str]) -> PipelineModel:
    """The fitted scaler and feature assembler, as one reusable pipeline stage list."""
    return Pipeline(stages=[PopulationScaler(features), assembler(features)]).fit(prepared)


def fit_linear(scaled: DataFrame, label: str) -> LinearRegressionModel:
    return linear_regression(label).fit(scaled)


def fit_forest(scaled: DataFrame, label: str, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> Forest:
    """A forest kept in a work folder; save it to keep it elsewhere."""
    return Forest.grow(random_forest(label, max_depth, max_bins), scaled, work_path(scaled.sparkSession, "forest"))


def linear_coefficients(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    """One row per term: the intercept, then each feature's coefficient."""
    values = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))] + [(f, float(c)) for f, c in zip(features, values)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.abs(y - p))


def rmse(y: Column, p: Column) -> Column:
    return F.sqrt(F.avg(F.pow(y - p, 2)))


def r2(y: Column, p: Column) -> Column:
    """1 - SSE / SST around the group's own label mean; 1 or 0 for constant labels."""
    sse = F.sum(F.pow(y - p, 2))
    sst = F.var_pop(y) * F.count(y)
    return (
        F.when(F.count(y) < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def metrics(scored: DataFrame, label: str, by: Sequence[str] = (), prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R2 of ``prediction`` against ``label``, per ``by`` group."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), mae(y, p).alias("mae"), rmse(y, p).alias("rmse"), r2(y, p).alias("r2")
    )


def feature_importance(spark: SparkSession, forest: Forest, features: Sequence[str]) -> DataFrame:
    """The forest's impurity importances (normalised per tree, averaged), in feature order."""
    rows = [(f, i + 1, value) for i, (f, value) in enumerate(zip(features, forest.importances(), strict=True))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")
