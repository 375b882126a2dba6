"""Jobs over a folder holding the Parquet probe tables.

Every function takes a SparkSession and the folder holding ``probe_frames``,
``capture_files`` and ``excluded_macs`` and returns the job's result as a DataFrame.
Jobs that write tables put them in a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.functions import fingerprint_hash, fingerprint_key, parse_capture_time
from probelens.models import features as feat
from probelens.models import occupancy as occ
from probelens.operators import (
    approx, buckets, cleaning, devices, distribution, exclusions, fingerprint_choice, pseudonyms, quality, rooms,
)
from probelens.plans import etl, tables, training
from probelens.plans import rooms as room_models
from probelens.schema import TRAINING_FEATURES, TRAINING_LABEL
from probelens.session import checkpoint_root, work_path
from probelens.sources import csv_export
from probelens.sources.tables import read_capture_files, read_excluded_macs, read_probe_frames, read_sensor_placements

BUCKET_FEATURES = ["unique_devices", "total_requests", "avg_rssi", "std_rssi"]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_probe_frames(spark, folder), read_excluded_macs(spark, folder)


def _fingerprinted(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.fingerprinted_clean_probes(frames, macs)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.clean_probes(frames, macs)


# Cleaning steps.

def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    frames = read_probe_frames(spark, folder)
    return frames.select("capture_file", "line_no", F.col("datetime").alias("raw"),
                         parse_capture_time(F.col("datetime")).alias("datetime"))


def drop_null_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_null_timestamp(read_probe_frames(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_keep_first(cleaning.drop_null_timestamp(read_probe_frames(spark, folder)))


def filter_rssi_range(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_rssi_range(read_probe_frames(spark, folder))


def rssi_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rssi_zscore(cleaning.filter_rssi_range(read_probe_frames(spark, folder)))


def exclude_macs(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.exclude_macs(frames, macs)


def clean_probes(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.clean_probes(frames, macs, ordered=True)


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.sort_by_time(cleaning.clean_probes(frames, macs, by_time=True))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return cleaning.cleaning_funnel(frames, macs)


# Fingerprints.

def fingerprint_key_table(spark: SparkSession, folder: str) -> DataFrame:
    frames = read_probe_frames(spark, folder)
    return frames.select("capture_file", "line_no", fingerprint_key(frames).alias("fingerprint_key"))


def fingerprint_hash_table(spark: SparkSession, folder: str) -> DataFrame:
    frames = read_probe_frames(spark, folder)
    keys = frames.select(fingerprint_key(frames).alias("fingerprint_key")).distinct()
    return keys.withColumn("fingerprint", fingerprint_hash(F.col("fingerprint_key")))


def add_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.add_fingerprint(read_probe_frames(spark, folder))


# Bucket tables.

def occupancy_features(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.occupancy_features(_fingerprinted(spark, folder))


def occupancy_features_5min(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.occupancy_features(_fingerprinted(spark, folder), "5 minutes")


def occupancy_features_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.occupancy_features(_fingerprinted(spark, folder), "1 hour")


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy_features(spark, folder).orderBy("datetime").limit(5)


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.time_bucket(_clean(spark, folder))


def bucket_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_table(_fingerprinted(spark, folder), ["unique_devices"])


def bucket_total_requests(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_table(_fingerprinted(spark, folder), ["total_requests"])


def bucket_avg_rssi(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_table(_fingerprinted(spark, folder), ["avg_rssi"])


def bucket_std_rssi(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_table(_fingerprinted(spark, folder), ["std_rssi"])


def bucket_avg_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_table(_fingerprinted(spark, folder), ["occupancy"])


def drop_unlabelled_buckets(spark: SparkSession, folder: str) -> DataFrame:
    table = buckets.bucket_table(_fingerprinted(spark, folder), ["total_requests", "occupancy"])
    return buckets.drop_unlabelled(table)


def hourly_device_activity(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.hourly_device_activity(_fingerprinted(spark, folder))


def sliding_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.sliding_unique_devices(_fingerprinted(spark, folder))


def randomized_share_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.randomized_share_by_bucket(_clean(spark, folder))


def vendor_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.vendor_activity_hourly(_fingerprinted(spark, folder))


def channel_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.channel_activity_hourly(_clean(spark, folder))


def label_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.label_coverage_daily(_clean(spark, folder))


def occupancy_device_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.occupancy_device_correlation(occupancy_features(spark, folder))


def daily_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.daily_unique_devices(_fingerprinted(spark, folder))


def occupancy_features_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.occupancy_features_by_sensor(_fingerprinted(spark, folder), read_capture_files(spark, folder))


# Distributions.

def rssi_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.rssi_histogram(_clean(spark, folder))


def rssi_kde(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.rssi_kde(_clean(spark, folder))


def approx_rssi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_rssi_quantiles(_clean(spark, folder))


# Devices.

def fingerprints_per_mac(spark: SparkSession, folder: str) -> DataFrame:
    return devices.fingerprints_per_mac(_fingerprinted(spark, folder))


def macs_per_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return devices.macs_per_fingerprint(_fingerprinted(spark, folder))


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return devices.device_sessions(_clean(spark, folder))


def daily_dwell_summary(spark: SparkSession, folder: str) -> DataFrame:
    return devices.daily_dwell_summary(devices.device_sessions(_clean(spark, folder)))


def top_devices(spark: SparkSession, folder: str) -> DataFrame:
    return devices.top_devices(_clean(spark, folder))


def device_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return devices.device_identity_components(_fingerprinted(spark, folder))


def choose_fingerprint_fields(spark: SparkSession, folder: str) -> DataFrame:
    """How well each choice of frame fields counts people, and the best one."""
    frames, macs = _inputs(spark, folder)
    # Fields are shortened first, because cleaning moves the rows.
    return fingerprint_choice.choose_fingerprint_fields(cleaning.clean_probes(fingerprint_choice.with_short_fields(frames), macs))


def suggest_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Senders heard about as often in empty rooms as in occupied ones."""
    return exclusions.suggest_exclusions(_clean(spark, folder), read_capture_files(spark, folder))


# Quality reports.

def probe_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.probe_quality_profile(read_probe_frames(spark, folder))


def capture_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return quality.capture_file_summary(frames, read_capture_files(spark, folder), cleaning.clean_probes(frames, macs))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys_report(cleaning.drop_null_timestamp(read_probe_frames(spark, folder)))


def excluded_mac_traffic(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return quality.excluded_mac_traffic(frames, macs)


def validate_capture_headers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_capture_headers(read_capture_files(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(cleaning.drop_null_timestamp(read_probe_frames(spark, folder)))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sensor_outages(_clean(spark, folder), read_capture_files(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    return quality.load_summary(frames, cleaning.clean_probes(frames, macs))


# Approximate summaries.

def approx_unique_devices_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_devices_by_bucket(_fingerprinted(spark, folder))


def approx_daily_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_unique_devices(_fingerprinted(spark, folder))


def approx_top_devices(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_devices(_clean(spark, folder))


# Model preparation and training.

def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.select_features(read_probe_frames(spark, folder))


def fill_missing_zero(spark: SparkSession, folder: str) -> DataFrame:
    selected = feat.select_features(read_probe_frames(spark, folder))
    return feat.fill_missing_zero(selected, [*TRAINING_FEATURES, TRAINING_LABEL])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.standardize_features(fill_missing_zero(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    prepared = training.prepare_rows(read_probe_frames(spark, folder))
    return feat.train_test_split(prepared).select("capture_file", "line_no", "split")


def _whole_table_linear(spark: SparkSession, folder: str):
    prepared = training.prepare_rows(read_probe_frames(spark, folder))
    scaler = occ.fit_scaler(prepared, TRAINING_FEATURES)
    scaled = scaler.transform(prepared).checkpoint()
    return occ.fit_linear(scaled, TRAINING_LABEL), scaled


def fit_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _whole_table_linear(spark, folder)
    return occ.linear_coefficients(spark, model, TRAINING_FEATURES)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    model, scaled = _whole_table_linear(spark, folder)
    return model.transform(scaled).select("capture_file", "line_no", TRAINING_LABEL, "prediction")


def _linear_metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return occ.metrics(predict(spark, folder), TRAINING_LABEL).select(name)


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    return _linear_metric(spark, folder, "mae")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return _linear_metric(spark, folder, "rmse")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    return _linear_metric(spark, folder, "r2")


def train_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and save the occupancy models; the saved pipeline goes to the model store."""
    frames = read_probe_frames(spark, folder)
    path = training.model_store_path(spark, frames, "occupancy")
    run = training.train_occupancy(spark, frames, path)
    return run.evaluation.select("model", "split", "mae", "rmse", "r2")


def _stored_models(spark: SparkSession, folder: str) -> training.TrainedModels:
    frames = read_probe_frames(spark, folder)
    return training.models_for(spark, frames, training.model_store_path(spark, frames, "occupancy"))


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    models = _stored_models(spark, folder)
    return models.forest.transform(models.scaled).select("capture_file", "line_no", "split", TRAINING_LABEL, "prediction")


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    return training.evaluate(_stored_models(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return occ.feature_importance(spark, _stored_models(spark, folder).forest, TRAINING_FEATURES)


def sink_model(spark: SparkSession, folder: str) -> DataFrame:
    models = _stored_models(spark, folder)
    return training.save_and_reload(models, read_probe_frames(spark, folder), work_path(spark, "sink_model"))


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    frames = read_probe_frames(spark, folder)
    path = training.model_store_path(spark, frames, "occupancy")
    if not training.is_stored(spark, path):
        training.models_for(spark, frames, path)
    return training.score(training.load_models(spark, path), frames)


def train_on_bucket_features(spark: SparkSession, folder: str) -> DataFrame:
    table = occupancy_features(spark, folder)
    prepared = training.prepare_rows(table, BUCKET_FEATURES, TRAINING_LABEL, key=["datetime"])
    return training.evaluate(training.fit_models(prepared, BUCKET_FEATURES, TRAINING_LABEL))


# Whole cleaning job, exports and maintained tables.

def probe_etl(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    out = etl.probe_etl(spark, frames, macs, work_path(spark, "probe_etl"), input_path=folder)
    return out.rows


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    rows = cleaning.add_fingerprint(cleaning.clean_probes(frames, macs, by_time=True))
    path = work_path(spark, "sink_csv")
    csv_export.write_probe_csv(rows, path)
    return csv_export.read_probe_csv(spark, path, rows.schema)


def quarantine_rejected_probes(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    path = work_path(spark, "quarantine")
    cleaning.quarantine_rejected_probes(frames, macs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_anonymous_probes(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Write the cleaned rows with daily pseudonyms for senders, and return the written table.

    Pass the same ``secret`` again to publish further portions with the same pseudonyms. Without one, a
    random secret is drawn and forgotten, so that nobody can ever undo the pseudonyms.
    """
    path = work_path(spark, "anonymous_probes")
    drawn = secrets.token_bytes(32) if secret is None else secret
    pseudonyms.anonymous_probes(_clean(spark, folder), drawn).write.parquet(path)
    return spark.read.parquet(path)


def write_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.write_daily_partitions(_fingerprinted(spark, folder), work_path(spark, "daily_partitions"))


def merge_cleaned_probes(spark: SparkSession, folder: str) -> DataFrame:
    frames, macs = _inputs(spark, folder)
    base = work_path(spark, "merge_cleaned_probes")
    return tables.merge_cleaned_probes(spark, frames, macs, f"{base}/table", f"{base}/keys")


def upsert_device_registry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.upsert_device_registry(spark, _clean(spark, folder), work_path(spark, "device_registry"))


def hourly_occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.hourly_occupancy_profile(occupancy_features(spark, folder))


# Rooms.

def sensor_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Which room each sensor stands in, and from when to when."""
    return rooms.sensor_rooms(read_sensor_placements(spark, folder))


def _room_features(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    rows = rooms.rows_in_rooms(
        _fingerprinted(spark, folder), read_capture_files(spark, folder), read_sensor_placements(spark, folder)
    )
    return rooms.room_features(rows).checkpoint()


def room_model_path(spark: SparkSession, folder: str) -> str:
    """Where the room estimates' model for these tables is stored."""
    tables_read = (read_capture_files, read_excluded_macs, read_sensor_placements)
    small = "-".join(training.content_checksum(read(spark, folder)) for read in tables_read)
    return training.model_store_path(spark, read_probe_frames(spark, folder), f"rooms-{small}")


def estimate_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """People in each room every 10 minutes: counted, and estimated by a forest that is saved."""
    return room_models.estimate_occupancy(_room_features(spark, folder), room_model_path(spark, folder))


def select_occupancy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of both models on later times than they learned from; the better one is saved."""
    return room_models.compare_models(_room_features(spark, folder), work_path(spark, "chosen_room_model"))


def forecast_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """People in each room an hour ahead; the errors on later times are written beside the model."""
    path = work_path(spark, "room_forecast")
    forecast = room_models.forecast_occupancy(_room_features(spark, folder), f"{path}/model").checkpoint()
    room_models.forecast_errors(forecast).write.parquet(f"{path}/errors")
    return forecast
