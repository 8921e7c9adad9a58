"""Jobs around the building-wide alert: from the input tables to windows, bands and alerts.

Each function takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import utc_date
from bandwatch.operators import alerts as A
from bandwatch.operators import bands as B
from bandwatch.operators import live_replay as L
from bandwatch.operators import readings as R
from bandwatch.operators import windows as W
from bandwatch.session import new_run_dir
from bandwatch.sources import tables as T
from bandwatch.sources.landing import read_landing_folder
from bandwatch.sources.rules_csv import load_rules_csv

# The fixed clock used when alert JSON must be reproducible.
FIXED_ALERT_CLOCK = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def readings_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flatten_readings(T.read_records(spark, tables_dir))


def readings_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lines_to_readings(T.read_landed_lines(spark, tables_dir))


def window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and humidity over all sensors for every 60 s window sliding every 30 s."""
    return W.window_means(readings_from_records(spark, tables_dir))


def sliding_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed reading with the two windows that hold it."""
    readings = readings_from_records(spark, tables_dir).select("partition", "offset", "event_time")
    return W.assign_windows(readings)


def tumbling_minute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building-wide means per calendar minute."""
    return W.minute_means(readings_from_records(spark, tables_dir))


def window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, sensors and metric values behind each sliding window."""
    return W.window_coverage(readings_from_records(spark, tables_dir))


def rule_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule rows reshaped into bands; rules that can never fire are left out."""
    return B.rule_bands(T.read_rules(spark, tables_dir))


def rule_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule row with whether it can fire and why not."""
    return B.rule_validation(T.read_rules(spark, tables_dir))


def window_rule_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's means paired with every rule row, untested."""
    return B.pair_with_rules(window_means(spark, tables_dir), T.read_rules(spark, tables_dir))


def complete_window_rule_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window and rule pairs in which no column is null."""
    return B.complete_pairs(window_rule_pairs(spark, tables_dir))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per window and enabled rule row whose band holds the window's mean."""
    return A.threshold_alerts(readings_from_records(spark, tables_dir), T.read_rules(spark, tables_dir))


def temperature_band_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the temperature rules only (codes 103 and 104)."""
    return B.alerts_for_codes(threshold_alerts(spark, tables_dir), ["103", "104"])


def humidity_band_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the humidity rules only (codes 101 and 102)."""
    return B.alerts_for_codes(threshold_alerts(spark, tables_dir), ["101", "102"])


def alert_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with their published JSON, stamped with a fixed clock so the text is reproducible."""
    stamped = A.stamp_emission(threshold_alerts(spark, tables_dir), FIXED_ALERT_CLOCK)
    return A.with_alert_json(stamped).select(*A.ALERT_COLUMNS, "value")


def alert_emission_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts stamped with the processing time of the run that emits them."""
    return A.stamp_emission(threshold_alerts(spark, tables_dir))


def _publish_batch(spark: SparkSession, alerts: DataFrame, name: str) -> DataFrame:
    """Stamp, encode and write alerts to a fresh folder standing in for the alert topic; return what was written."""
    out = new_run_dir(spark, name)
    A.with_alert_json(A.stamp_emission(alerts)).select(*A.PUBLISHED_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job as one batch: topic records in, one published JSON alert per matching window and rule out."""
    return _publish_batch(spark, threshold_alerts(spark, tables_dir), "sensor_alerts")


def file_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job fed by JSON lines landed by gateways; every landed line counts once per occurrence."""
    alerts = A.threshold_alerts(readings_from_files(spark, tables_dir), T.read_rules(spark, tables_dir))
    return _publish_batch(spark, alerts, "file_sensor_alerts").select(*A.ALERT_COLUMNS)


def all_sources_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the readings of the topic and the landed files together."""
    cols = ["sensor_id", "event_time", "temperature", "humidity"]
    readings = readings_from_records(spark, tables_dir).select(*cols).unionByName(
        readings_from_files(spark, tables_dir).select(*cols)
    )
    return A.threshold_alerts(readings, T.read_rules(spark, tables_dir))


def band_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many windows would alert for each whole-number threshold of each metric."""
    return B.band_sweep(window_means(spark, tables_dir))


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per rule and UTC day of the window start."""
    return (
        threshold_alerts(spark, tables_dir)
        .groupBy(utc_date("start").alias("day"), "code", "message")
        .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("start").alias("windows"))
    )


def per_sensor_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's own means per sliding window."""
    return W.sensor_window_means(readings_from_records(spark, tables_dir))


def per_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to each sensor's own window means."""
    return A.sensor_alerts(readings_from_records(spark, tables_dir), T.read_rules(spark, tables_dir))


def room_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to each room's own sliding-window means, for sensors whose names give site and room.

    A building-wide mean blends rooms kept at very different conditions (a cold
    room and an office); per-room means show which room crossed a band.
    """
    means = W.room_window_means(W.with_room(readings_from_records(spark, tables_dir)))
    bands = B.rule_bands(T.read_rules(spark, tables_dir))
    return B.match_bands(means, bands, keep=["site", "room", "start", "end", "t_avg", "h_avg"])


def _closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.live_window_means(R.plausible_time(readings_from_records(spark, tables_dir)))


def alert_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its window's end the live stream published each alert, looking for records every 10 s."""
    return L.delivery_latency(_closed_windows(spark, tables_dir), rule_bands(spark, tables_dir))


def late_alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that the live stream missed or raised without ground because readings came too late."""
    return L.alert_corrections(_closed_windows(spark, tables_dir), rule_bands(spark, tables_dir))


def publish_alerts(records: DataFrame, rules_csv: str, alerts_folder: str) -> DataFrame:
    """The whole job as one batch over topic records: rules loaded from the CSV file by header, all text;
    each alert's JSON published, with its columns, to ``alerts_folder``; returns what was published."""
    spark = records.sparkSession
    rules = load_rules_csv(spark, rules_csv)
    A.alert_pipeline(records, rules).write.parquet(alerts_folder)
    return spark.read.parquet(alerts_folder).select(*A.PUBLISHED_COLUMNS)


def publish_landed_alerts(spark: SparkSession, landing_folder: str, rules_csv: str, alerts_folder: str, glob: str = "*.jsonl") -> DataFrame:
    """The alert job fed by the landing folder read as JSON lines with the fixed schema, rules from the CSV file.

    Every line counts once per occurrence, whatever file it sits in, so repeated
    lines and files landed twice all count. Returns the alert columns published.
    """
    readings = R.lines_to_readings(read_landing_folder(spark, landing_folder, glob))
    rules = load_rules_csv(spark, rules_csv)
    alerts = A.threshold_alerts(readings, rules)
    A.with_alert_json(A.stamp_emission(alerts)).select(*A.PUBLISHED_COLUMNS).write.parquet(alerts_folder)
    return spark.read.parquet(alerts_folder).select(*A.ALERT_COLUMNS)
