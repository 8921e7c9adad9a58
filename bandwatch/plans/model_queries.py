"""Learning jobs: an hour-of-day baseline per sensor, sensor profile clusters, and alert forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from bandwatch.operators import models as M
from bandwatch.operators import readings as R
from bandwatch.operators import windows as W
from bandwatch.operators.bands import bands_for_join, rule_bands
from bandwatch.session import materialize
from bandwatch.sources import tables as T


def _timed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of known sensors whose event time is at most an hour after sending."""
    readings = R.plausible_time(R.flatten_readings(T.read_records(spark, tables_dir)))
    return readings.where(F.col("sensor_id").isNotNull())


def sensor_anomaly_model(spark: SparkSession, tables_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """Learn each sensor's usual temperature and humidity per UTC hour of day from the earlier readings,
    and score the later ones by how far they stray (standard scores; is_anomaly above 4)."""
    readings = materialize(
        _timed_readings(spark, tables_dir).select("partition", "offset", "sensor_id", "event_time", "temperature", "humidity"),
        "anomaly_readings",
    )
    cut = M.time_cut(readings, train_fraction)
    earlier = readings.where(F.unix_micros("event_time") < F.lit(cut))
    later = readings.where(F.unix_micros("event_time") >= F.lit(cut))
    return M.score_readings(later, M.hourly_baseline(earlier))


CLUSTER_SCHEMA = "sensor_id STRING, cluster INT, readings BIGINT, t_mean DOUBLE, h_mean DOUBLE"
FORECAST_SCHEMA = "start TIMESTAMP, code STRING, message STRING, probability DOUBLE, predicted BOOLEAN, actual BOOLEAN"


def sensor_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Sensors grouped by their daily temperature and humidity profile (k-means on 48 hourly means).

    With fewer sensors than ``k`` each sensor is its own group; with none the result is empty.
    """
    profiles = M.sensor_profiles(_timed_readings(spark, tables_dir)).persist()
    n = profiles.count()
    if n == 0:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    if n == 1:  # nothing to tell apart
        return profiles.select("sensor_id", F.lit(0).alias("cluster"), "readings", "t_mean", "h_mean")
    return M.cluster_profiles(profiles, k=min(k, n))


def alert_forecast(spark: SparkSession, tables_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """Predict from each window's means whether each rule fires in the next window.

    A logistic regression learns from the earlier windows; the later windows get
    probability, predicted and actual (whether the next window did alert; null for the
    newest windows, whose prediction is the warning).
    """
    readings = R.flatten_readings(T.read_records(spark, tables_dir))
    plausible = R.plausible_time(readings)
    means = materialize(W.window_means(plausible), "window_means")
    bands = bands_for_join(rule_bands(T.read_rules(spark, tables_dir)))
    examples = M.forecast_examples(means, bands).persist()
    cut = examples.agg(F.percentile_approx("s", train_fraction, 10_000)).first()[0]
    train = examples.where((F.col("s") < F.lit(cut)) & F.col("label").isNotNull())
    if cut is None or train.select("label").distinct().count() < 2:
        # Nothing to learn from: no earlier windows, or rules that always or never fired.
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = M.fit_forecast(train)
    scored = model.transform(examples.where(F.col("s") >= F.lit(cut)))
    return scored.select(
        "start",
        "code",
        "message",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("boolean").alias("predicted"),
        F.col("label").cast("boolean").alias("actual"),
    )
