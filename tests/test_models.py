import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelens.models import features as feat
from probelens.models import occupancy as occ
from probelens.plans import training


def test_population_scaler_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = sorted(feat.standardize_features(df, ["x", "c"]).collect())
    assert [round(r.x, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in out] == [0.0, 0.0, 0.0]


def test_missing_columns_named(spark):
    df = spark.createDataFrame([(1.0,)], "rssi double")
    with pytest.raises(feat.MissingColumnsError) as err:
        feat.select_features(df, keep=())
    for name in ("n_devices", "ch_freq", "idx", "seq_num", "occupancy"):
        assert name in str(err.value)


def _split_of(spark, n, parts=None, seed=42):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(n)], "capture_file string, line_no long")
    if parts:
        df = df.repartition(parts)
    keyed = feat.with_row_key(df, ["capture_file", "line_no"])
    return {(r.capture_file, r.line_no): r.split for r in feat.train_test_split(keyed, seed=seed).collect()}


def test_split_is_exact_and_partition_independent(spark):
    s11 = _split_of(spark, 11)
    assert sum(v == "test" for v in s11.values()) == 3
    s = _split_of(spark, 1000)
    assert sum(v == "test" for v in s.values()) == 200
    assert s == _split_of(spark, 1000, parts=7)
    assert s != _split_of(spark, 1000, seed=7)
    assert sum(v == "test" for v in _split_of(spark, 15).values()) == 3


def test_split_separates_repeated_rows(spark):
    df = spark.createDataFrame([("f", 1)] * 4 + [("f", 2)], "capture_file string, line_no long")
    keyed = feat.with_row_key(df, ["capture_file", "line_no"])
    out = feat.train_test_split(keyed).collect()
    assert len(out) == 5 and sum(r.split == "test" for r in out) == 1


def test_metric_example_and_constant_labels(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "y double, prediction double")
    m = occ.metrics(df, "y").first()
    assert (m.mae, round(m.rmse, 6), round(m.r2, 6)) == (1.0, 1.224745, 0.571429)
    exact = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, prediction double")
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, prediction double")
    one = spark.createDataFrame([(2.0, 3.0)], "y double, prediction double")
    assert occ.metrics(exact, "y").first().r2 == 1.0
    assert occ.metrics(off, "y").first().r2 == 0.0
    assert occ.metrics(one, "y").first().r2 is None


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up training rows: occupancy driven mostly by n_devices, plus noise.
    rng = np.random.default_rng(3)
    n = 400
    nd = rng.integers(0, 30, n)
    rows = []
    for i in range(n):
        occ_ = float(max(0, round(nd[i] * 0.5 + rng.normal(0, 1))))
        rows.append(("f", i, int(nd[i]), float(rng.integers(-90, -20)), int(rng.choice([2412, 2437, 5180])),
                     int(rng.integers(0, 500)), None if i % 7 == 0 else int(rng.integers(0, 4096)), occ_))
    return spark.createDataFrame(
        rows, "capture_file string, line_no long, n_devices long, rssi double, ch_freq long, idx long, seq_num long, "
        "occupancy double")


def test_linear_fit_matches_lstsq(spark, synthetic):
    prepared = training.prepare_rows(synthetic)
    scaled = occ.fit_scaler(prepared, feat_list()).transform(prepared)
    model = occ.fit_linear(scaled, "occupancy")
    pdf = scaled.select(*[f"scaled_{c}" for c in feat_list()], "occupancy").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.iloc[:, :5].to_numpy()])
    coef, *_ = np.linalg.lstsq(x, pdf["occupancy"].to_numpy(), rcond=None)
    assert np.allclose([model.intercept, *model.coefficients.toArray()], coef, atol=1e-8)


def feat_list():
    return ["n_devices", "rssi", "ch_freq", "idx", "seq_num"]


def test_forest_laws_and_reload(spark, synthetic, scratch):
    models = training.fit_models(training.prepare_rows(synthetic))
    scored = models.forest.transform(models.scaled)
    train = scored.where("split = 'train'")
    lo, hi = train.agg(F.min("occupancy"), F.max("occupancy")).first()
    p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    mean = train.agg(F.avg("occupancy")).first()[0]
    rmse_forest = occ.metrics(train, "occupancy").first().rmse
    rmse_mean = math.sqrt(train.agg(F.avg(F.pow(F.col("occupancy") - mean, 2))).first()[0])
    assert rmse_forest < rmse_mean
    imp = occ.feature_importance(spark, models.forest, feat_list()).orderBy("position").collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    assert max(imp, key=lambda r: r.importance).feature == "n_devices"
    evaluation = {(r.model, r.split): r for r in training.evaluate(models).collect()}
    assert evaluation[("linear", "test")].n_rows == 80
    for r in evaluation.values():
        assert 0 <= r.mae <= r.rmse
    assert 0 <= evaluation[("linear", "train")].r2 <= 1
    compared = training.save_and_reload(models, synthetic, os.path.join(scratch, "model"))
    assert compared.where(F.col("before") != F.col("after")).count() == 0
    assert compared.count() == synthetic.count()


def test_model_store_reuses_saved_forest(spark, synthetic, scratch):
    path = os.path.join(scratch, "store")
    fitted = training.models_for(spark, synthetic, path)
    loaded = training.models_for(spark, synthetic, path)
    a = {(r.capture_file, r.line_no): r.prediction for r in fitted.forest.transform(fitted.scaled).collect()}
    b = {(r.capture_file, r.line_no): r.prediction for r in loaded.forest.transform(loaded.scaled).collect()}
    assert a == b
    scored = training.score(training.load_models(spark, path), synthetic)
    assert scored.count() == synthetic.count()
    lo, hi = fitted.scaled.where("split = 'train'").agg(F.min("occupancy"), F.max("occupancy")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_whole_table_least_squares_laws(spark, sf0001):
    from probelens.plans import jobs

    model, scaled = jobs._whole_table_linear(spark, sf0001)
    resid = model.transform(scaled).withColumn("r", F.col("occupancy") - F.col("prediction"))
    sums = resid.agg(F.sum("r"), *[F.sum(F.col("r") * F.col(f"scaled_{c}")) for c in feat_list()]).first()
    scale = resid.agg(F.sum(F.abs("occupancy"))).first()[0]
    assert all(abs(v) <= 1e-6 * scale for v in sums)
    coefficients = jobs.fit_linear_regression(spark, sf0001).collect()
    assert [r.term for r in coefficients] == ["intercept", *feat_list()]
