"""The occupancy training job and the jobs that use its models.

``train_occupancy`` prepares five features (NULL/NaN -> 0), standardises them over all
rows, splits rows 80/20 with a seeded exact split, fits least squares and a 100-tree
forest on the train rows, evaluates both on both splits, and saves the scaler and the
forest side by side. The linear model is not saved.

Fitted models are kept in a model store folder keyed by a checksum of the training
rows' content, so jobs that score with "the model trained on this table" load it
instead of fitting it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.models import features as feat
from probelens.models import occupancy as occ
from probelens.models.forest import Forest
from probelens.schema import TRAINING_FEATURES, TRAINING_LABEL
from probelens.session import checkpoint_root, path_exists, work_path

FRAME_KEY = ("capture_file", "line_no")


@dataclass
class TrainedModels:
    """Fitted scaler stages, both models and the scaled rows with their split."""

    scaler: PipelineModel
    linear: LinearRegressionModel
    forest: Forest
    scaled: DataFrame
    features: list[str]
    label: str


def prepare_rows(
    df: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    label: str = TRAINING_LABEL,
    key: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Key columns, features and label as doubles with NULL/NaN as 0, plus ``row_key``."""
    selected = feat.select_features(df, features, label, keep=key)
    filled = feat.fill_missing_zero(selected, [*features, label])
    return feat.with_row_key(filled, key)


def fit_models(
    prepared: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    label: str = TRAINING_LABEL,
    seed: int = feat.SEED,
    max_depth: int = occ.MAX_DEPTH,
    max_bins: int = occ.MAX_BINS,
    model_path: str | None = None,
) -> TrainedModels:
    """Split, scale (over all rows), and fit both models on the train rows.

    The forest is kept where ``save_models`` puts it under ``model_path``, else in a work folder.

    The scaled rows are checkpointed once to the shared checkpoint folder: both fits
    and the evaluation read them, and the lineage back to the raw scan is cut.
    """
    checkpoint_root(prepared.sparkSession)
    split = feat.train_test_split(prepared, seed=seed)
    scaler = occ.fit_scaler(split, features)
    scaled = scaler.transform(split).checkpoint()
    train = scaled.where(F.col("split") == "train")
    linear = occ.fit_linear(train, label)
    forest_path = _forest_path(model_path or work_path(train.sparkSession, "models"))
    forest = Forest.grow(occ.random_forest(label, max_depth, max_bins, seed), train, forest_path)
    return TrainedModels(scaler, linear, forest, scaled, list(features), label)


def scored_rows(models: TrainedModels) -> DataFrame:
    """Every scaled row scored by both models: model, split, label, prediction."""
    keep = ["split", models.label, "prediction"]
    lin = models.linear.transform(models.scaled).select(F.lit("linear").alias("model"), *keep)
    rf = models.forest.transform(models.scaled).select(F.lit("random_forest").alias("model"), *keep)
    return lin.unionByName(rf)


def evaluate(models: TrainedModels) -> DataFrame:
    """MAE, RMSE and R2 per model and split, each split around its own label mean."""
    return occ.metrics(scored_rows(models), models.label, by=["model", "split"]).select(
        "model", "split", "n_rows", "mae", "rmse", "r2"
    )


@dataclass
class SavedModels:
    """What is saved and later loaded for scoring: the scaler stages and the forest."""

    scaler: PipelineModel
    forest: Forest


def _forest_path(path: str) -> str:
    return f"{path}/forest"


def save_models(models: TrainedModels, path: str) -> None:
    """Save the scaler and forest to ``path``, replacing what is there."""
    if models.forest.path != _forest_path(path):
        models.forest.write().overwrite().save(_forest_path(path))
    models.scaler.write().overwrite().save(f"{path}/scaler")


def load_models(spark: SparkSession, path: str) -> SavedModels:
    return SavedModels(PipelineModel.load(f"{path}/scaler"), Forest.load(_forest_path(path)))


def score(models: SavedModels | TrainedModels, df: DataFrame, features: Sequence[str] = TRAINING_FEATURES,
          key: Sequence[str] = FRAME_KEY) -> DataFrame:
    """Prepare ``df`` as for training (NULL/NaN -> 0) and score it with fitted or saved models."""
    feat.require_columns(df, features)
    prepared = df.select(*key, *[feat.zero_if_missing(F.col(c).cast("double")).alias(c) for c in features])
    return models.forest.transform(models.scaler.transform(prepared)).select(*key, "prediction")


def content_checksum(df: DataFrame) -> str:
    """A checksum of a table's rows, independent of order and partitioning."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.sum(h).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return f"n{row['n']}s{row['s']}".replace("-", "m")


def model_store_path(spark: SparkSession, df: DataFrame, tag: str) -> str:
    """Where the models trained on ``df`` live in the shared model store."""
    return f"{checkpoint_root(spark)}/probelens/model-store/{tag}-{content_checksum(df)}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether whole models were saved at ``path`` (the scaler is saved last)."""
    return path_exists(spark, f"{path}/scaler/metadata")


def models_for(spark: SparkSession, frames: DataFrame, path: str) -> TrainedModels:
    """Models trained on ``frames``: loaded from ``path`` when stored there, else fitted and saved.

    A stored forest is reused with freshly computed split and scaled rows (both are
    deterministic); only the cheap linear model is refitted.
    """
    prepared = prepare_rows(frames)
    if not is_stored(spark, path):
        models = fit_models(prepared, model_path=path)
        save_models(models, path)
        return models
    stored = load_models(spark, path)
    split = feat.train_test_split(prepared)
    scaled = stored.scaler.transform(split).checkpoint()
    linear = occ.fit_linear(scaled.where(F.col("split") == "train"), TRAINING_LABEL)
    return TrainedModels(stored.scaler, linear, stored.forest, scaled, list(TRAINING_FEATURES), TRAINING_LABEL)


def save_and_reload(models: TrainedModels, frames: DataFrame, path: str, key: Sequence[str] = FRAME_KEY) -> DataFrame:
    """Save scaler and forest to ``path``, load them back, and score ``frames`` with both.

    Returns key columns with ``before`` (fitted model) and ``after`` (reloaded model).
    """
    save_models(models, path)
    reloaded = load_models(models.scaled.sparkSession, path)
    keyed = frames.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    before = score(models, keyed, key=[*key, "_row"]).withColumnRenamed("prediction", "before")
    after = score(reloaded, keyed, key=["_row"]).withColumnRenamed("prediction", "after")
    return before.join(after, "_row").select(*key, "before", "after")


@dataclass
class TrainingRun:
    models: TrainedModels
    evaluation: DataFrame
    importances: DataFrame
    model_path: str


def train_occupancy(
    spark: SparkSession,
    frames: DataFrame,
    model_path: str,
    features: Sequence[str] = TRAINING_FEATURES,
    label: str = TRAINING_LABEL,
    key: Sequence[str] = FRAME_KEY,
    max_depth: int = occ.MAX_DEPTH,
) -> TrainingRun:
    """The whole training job; saves scaler and forest to ``model_path``.

    The evaluation and the forest's feature importances are also written next to the
    model (``<model_path>_evaluation``, ``<model_path>_importances``).
    """
    prepared = prepare_rows(frames, features, label, key)
    models = fit_models(prepared, features, label, max_depth=max_depth, model_path=model_path)
    save_models(models, model_path)
    evaluation = evaluate(models)
    importances = occ.feature_importance(spark, models.forest, features)
    evaluation.write.mode("overwrite").parquet(f"{model_path}_evaluation")
    importances.write.mode("overwrite").parquet(f"{model_path}_importances")
    return TrainingRun(models, spark.read.parquet(f"{model_path}_evaluation"), importances, model_path)
