"""Feature preparation for the occupancy models.

Features are cast to double, NULL and NaN become 0, and each feature is standardised
with its mean and population standard deviation over all rows. The split into train
and test rows is exact: the ceil(test_fraction * n) rows with the smallest seeded hash
of their key are the test rows, independent of partitioning and row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.operators.copies import key_text, with_copy_numbers
from probelens.schema import TRAINING_FEATURES, TRAINING_LABEL

SEED = 42
TEST_FRACTION = 0.2


class MissingColumnsError(ValueError):
    """Raised when model input lacks feature or label columns; names every absent one."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise MissingColumnsError(f"the model input has no column named {', '.join(absent)}")


def select_features(
    df: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    label: str = TRAINING_LABEL,
    keep: Sequence[str] = ("capture_file", "line_no"),
) -> DataFrame:
    """``keep`` columns, then the features and the label as doubles (values unchanged)."""
    require_columns(df, [*features, label])
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in [*features, label]])


def zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def fill_missing_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL and NaN become 0 in ``columns``; other values and columns are unchanged."""
    return df.select(*[zero_if_missing(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def _sql_double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)"


class PopulationScaler(Estimator):
    """Standardise columns by their mean and population standard deviation.

    Fitting runs one aggregate; the fitted model is a ``SQLTransformer`` holding the
    constants, so it is saved and loaded with the rest of a ``PipelineModel``. A
    constant column is scaled by 1. Scaled values go to ``<prefix><name>`` columns.
    """

    def __init__(self, columns: Sequence[str], prefix: str = "scaled_") -> None:
        super().__init__()
        self.columns = list(columns)
        self.prefix = prefix

    def _fit(self, dataset: DataFrame) -> Model:
        aggs = []
        for c in self.columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        terms = []
        for c in self.columns:
            m = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
            s = row[f"s_{c}"]
            s = 1.0 if s is None or s == 0 or math.isnan(s) else s
            terms.append(f"({c} - {_sql_double(m)}) / {_sql_double(s)} AS {self.prefix}{c}")
        return SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__")


def standardize_features(df: DataFrame, features: Sequence[str] = TRAINING_FEATURES) -> DataFrame:
    """``df`` with each feature replaced by its standardised value."""
    model = PopulationScaler(features).fit(df)
    scaled = model.transform(df)
    return scaled.select(*[F.col(f"scaled_{c}").alias(c) if c in features else F.col(c) for c in df.columns])


def with_row_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``row_key``: the ``key`` columns as text plus a copy number for repeated rows.

    Repeated rows (equal in every column, as copies of a capture line are) are separate
    rows for the split; they are told apart by a copy number. Copies are counted and
    regenerated in spread-out chunks, so a large group of copies never lands in one task.
    """
    numbered = with_copy_numbers(df, number_column="_copy")
    return numbered.withColumn("row_key", key_text(key, "_copy")).drop("_copy")


def split_hash(seed: int = SEED) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_key")))


def train_test_split(
    df: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION, prefix_digits: int = 5
) -> DataFrame:
    """Add ``split`` = 'test' for exactly ceil(test_fraction * n) rows, else 'train'.

    ``df`` must carry a unique ``row_key`` (see :func:`with_row_key`). The test rows are
    those with the smallest md5 of seed and key. To find the cut without a global sort,
    rows are counted per hash prefix (at most 16**prefix_digits groups), the prefix
    holding the cut is located with a running sum over those counts, and only that
    prefix's rows are ordered. Two scalars reach the driver.
    """
    hashed = df.withColumn("_h", split_hash(seed))
    n = hashed.count()
    target = math.ceil(Fraction(str(test_fraction)) * n)
    if target == 0:
        return hashed.withColumn("split", F.lit("train")).drop("_h")
    prefix = F.substring(F.col("_h"), 1, prefix_digits)
    per_prefix = hashed.groupBy(prefix.alias("p")).agg(F.count(F.lit(1)).alias("c"))
    running = per_prefix.withColumn("cum", F.sum("c").over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, 0)))
    cut = running.where(F.col("cum") >= target).orderBy("p").first()
    need = target - (cut["cum"] - cut["c"])
    inside = hashed.where(prefix == F.lit(cut["p"])).select("_h").orderBy("_h").limit(need)
    threshold = inside.agg(F.max("_h")).first()[0]
    return hashed.withColumn("split", F.when(F.col("_h") <= F.lit(threshold), "test").otherwise("train")).drop("_h")
