"""The alert job's steps as DataFrame transforms that work on tables and streams alike."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.alert_json import alert_value
from bandwatch.operators.bands import match_bands, rule_bands
from bandwatch.operators.readings import flatten_readings
from bandwatch.operators.windows import sensor_window_means, window_means
from bandwatch.settings import DEFAULT_SETTINGS, AlertSettings

ALERT_COLUMNS = ["start", "end", "t_avg", "h_avg", "code", "message"]
STAMPED_COLUMNS = ALERT_COLUMNS + ["timestamp"]
PUBLISHED_COLUMNS = STAMPED_COLUMNS + ["value"]


def threshold_alerts(readings: DataFrame, rules: DataFrame, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Building-wide sliding-window means matched against the rule bands.

    One row per (window, enabled rule row) whose metric mean lies in the band;
    alerts are never merged, so a lasting condition repeats every slide.
    """
    means = window_means(readings, settings.windows)
    bands = rule_bands(rules, settings.code_metrics)
    return match_bands(means, bands, max_broadcast_bands=settings.max_broadcast_bands)


def sensor_alerts(readings: DataFrame, rules: DataFrame, settings: AlertSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rules applied to each sensor's own window means."""
    means = sensor_window_means(readings, settings.windows)
    bands = rule_bands(rules, settings.code_metrics)
    return match_bands(
        means, bands, keep=["sensor_id", "start", "end", "t_avg", "h_avg"], max_broadcast_bands=settings.max_broadcast_bands
    )


def stamp_emission(alerts: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Add ``timestamp``: the processing time of the run or micro-batch, or a fixed clock.

    ``current_timestamp`` is evaluated once per query (per micro-batch on a
    stream), so every row emitted together carries the same time.
    """
    ts = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return alerts.withColumn("timestamp", ts)


def with_alert_json(stamped: DataFrame) -> DataFrame:
    """Add ``value``, the alert's JSON text as published."""
    return stamped.withColumn("value", alert_value())


def alert_pipeline(
    records: DataFrame, rules: DataFrame, settings: AlertSettings = DEFAULT_SETTINGS, clock: dt.datetime | None = None
) -> DataFrame:
    """The whole job: topic records in, published alerts out.

    Records are decoded and parsed into readings, averaged over sliding event-time
    windows (under a watermark when ``records`` is a stream), matched against the
    rule bands, stamped with the emission time and encoded as JSON. Columns:
    start, end, t_avg, h_avg, code, message, timestamp, value.
    """
    alerts = threshold_alerts(flatten_readings(records), rules, settings)
    return with_alert_json(stamp_emission(alerts, clock)).select(*PUBLISHED_COLUMNS)
