"""Per-sensor and fleet-wide analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.payload import bytes_to_text, event_time, parse_device_fields, parse_payload
from bandwatch.operators import episodes as E
from bandwatch.operators import readings as R
from bandwatch.operators import sensors as S
from bandwatch.operators import sketches as K
from bandwatch.plans.alert_queries import threshold_alerts
from bandwatch.plans.record_queries import write_by_date
from bandwatch.session import new_run_dir
from bandwatch.sources import tables as T


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flatten_readings(T.read_records(spark, tables_dir))


def _plausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of known sensors whose event time is at most an hour after the record time."""
    readings = R.plausible_time(_readings(spark, tables_dir))
    return readings.where(readings.sensor_id.isNotNull())


def hourly_sensor_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC hour: count, min, max and mean of both metrics, written laid out by date."""
    return write_by_date(S.hourly_rollup(_readings(spark, tables_dir)), new_run_dir(spark, "hourly_rollup"), "hour", "date")


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's activity sessions, split by 5 minutes of silence."""
    return S.sessions(_plausible(spark, tables_dir))


def silent_sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than 10 minutes in which a sensor sent nothing."""
    return S.silent_gaps(_plausible(spark, tables_dir))


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sensor name with first and last reading, counts and active days."""
    return S.inventory(_plausible(spark, tables_dir))


def top_hot_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten sensors with the highest mean temperature."""
    return S.top_hot_daily(_readings(spark, tables_dir))


def sensor_temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean temperature."""
    return S.temperature_outliers(_readings(spark, tables_dir))


def moving_average_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's temperature smoothed over its last ten readings."""
    return S.moving_average(_readings(spark, tables_dir))


def rapid_change_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose temperature jumped by 8 degrees or more within 2 minutes."""
    return S.rapid_changes(_readings(spark, tables_dir))


def approx_distinct_sensors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sensors reporting per UTC hour."""
    return K.distinct_sensors_hourly(_readings(spark, tables_dir))


def approx_temperature_percentiles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of temperature per UTC hour."""
    return K.temperature_percentiles_hourly(_readings(spark, tables_dir))


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that send at least 1 % of all readings."""
    return K.heavy_hitters(_readings(spark, tables_dir))


def reading_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent sample of readings drawn within each sensor."""
    return K.stratified_sample(_readings(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive alerting windows of the same rule, merged into episodes."""
    return E.alert_episodes(threshold_alerts(spark, tables_dir))


def sensor_battery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, battery voltage and firmware from the optional payload fields, flagging low batteries."""
    records = T.read_records(spark, tables_dir)
    text = bytes_to_text("value")
    rows = records.select(
        "partition", "offset", F.col("timestamp").alias("record_time"),
        parse_payload(text).alias("p"), parse_device_fields(text).alias("d"),
    ).select(
        "partition", "offset", "record_time", F.col("p.sensor_id").alias("sensor_id"),
        event_time(F.col("p.timestamp")).alias("event_time"), F.col("d.battery").alias("battery"), F.col("d.fw").alias("fw"),
    )
    plausible = R.plausible_time(rows).where(F.col("sensor_id").isNotNull())
    return S.battery_report(plausible)
