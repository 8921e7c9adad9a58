"""Jobs that look at the fleet through the device registry, over topic records and gateway files together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.functions.payload import bytes_to_text, event_time, parse_device_fields, parse_payload, text_field
from bandwatch.operators import bands as B
from bandwatch.operators import devices as D
from bandwatch.operators import readings as R
from bandwatch.operators import reliability as L
from bandwatch.operators import windows as W
from bandwatch.sources import tables as T


def _fleet_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload of both sources as (text, record_time); a landed line's time is its file's."""
    records = T.read_records(spark, tables_dir).select(bytes_to_text("value").alias("text"), F.col("timestamp").alias("record_time"))
    lines = T.read_landed_lines(spark, tables_dir).select(F.col("value").alias("text"), F.col("file_mtime").alias("record_time"))
    return records.unionByName(lines)


def _fleet_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _fleet_texts(spark, tables_dir).select("record_time", parse_payload("text").alias("p"))
    return parsed.select("record_time", "p.sensor_id", event_time("p.timestamp").alias("event_time"), "p.temperature", "p.humidity")


def device_registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices that never sent anything, and senders that are unregistered or misspell their name."""
    return D.registry_audit(_fleet_readings(spark, tables_dir), T.read_devices(spark, tables_dir))


def fleet_room_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules applied to the sliding means of each room that the registry knows, over all its devices."""
    placed = D.place_readings(_fleet_readings(spark, tables_dir), T.read_devices(spark, tables_dir))
    bands = B.rule_bands(T.read_rules(spark, tables_dir))
    return B.match_bands(W.room_window_means(placed), bands, keep=["site", "room", "start", "end", "t_avg", "h_avg"])


def low_battery_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose latest battery voltage is under their own threshold, with the place to send someone to."""
    texts = _fleet_texts(spark, tables_dir).where(F.contains("text", F.lit("battery")))
    parsed = texts.select("record_time", parse_payload("text").alias("p"), parse_device_fields("text").alias("d"))
    readings = parsed.select("record_time", "p.sensor_id", event_time("p.timestamp").alias("event_time"), "d.battery")
    return D.low_batteries(R.plausible_time(readings), T.read_devices(spark, tables_dir))


def sensor_calibration_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's daily mean temperature beside its room neighbours', to find miscalibrated ones."""
    return D.calibration_drift(R.plausible_time(_fleet_readings(spark, tables_dir)), T.read_devices(spark, tables_dir))


def single_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building-wide alerts that would not have been raised without one of the sensors."""
    return L.hinging_alerts(R.flatten_readings(T.read_records(spark, tables_dir)), B.rule_bands(T.read_rules(spark, tables_dir)))


def room_blind_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which no rule could fire for a registered room, since its temperature or humidity was missing."""
    return L.blind_periods(R.plausible_time(_fleet_readings(spark, tables_dir)), T.read_devices(spark, tables_dir))


def firmware_fault_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of faulty readings by the firmware that the device ran at the time."""
    parsed = _fleet_texts(spark, tables_dir).select("record_time", parse_payload("text").alias("p"), text_field("text", "fw").alias("fw"))
    readings = parsed.select("record_time", "p.sensor_id", event_time("p.timestamp").alias("event_time"), "p.temperature", "p.humidity", "fw")
    return L.firmware_faults(R.plausible_time(readings))
