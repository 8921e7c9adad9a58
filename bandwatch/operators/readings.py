"""From topic records and landed lines to the reading time series.

All steps are narrow projections: no shuffle, and only the columns a caller keeps
are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.payload import bytes_to_text, event_time, parse_payload
from bandwatch.functions.timeparts import MICROS_PER_SECOND, micros_apart

READING_COLUMNS = ["partition", "offset", "sensor_id", "ts_seconds", "event_time", "temperature", "humidity", "record_time"]


def decode_records(records: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text, record metadata kept. The key keeps its JSON quotes."""
    return records.select(
        bytes_to_text("key").alias("key_text"),
        bytes_to_text("value").alias("value_text"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def parse_records(records: DataFrame) -> DataFrame:
    """partition, offset and the four payload fields of every record."""
    p = parse_payload(bytes_to_text("value"))
    return records.select("partition", "offset", p.alias("p")).select("partition", "offset", "p.*")


def flatten_readings(records: DataFrame) -> DataFrame:
    """One flat reading per record, retries and resends kept.

    ``event_time`` comes from the payload only; the record's own time is kept apart
    as ``record_time`` and is never a fallback.
    """
    p = parse_payload(bytes_to_text("value"))
    return records.select(
        "partition",
        "offset",
        p.getField("sensor_id").alias("sensor_id"),
        p.getField("timestamp").alias("ts_seconds"),
        event_time(p.getField("timestamp")).alias("event_time"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
        F.col("timestamp").alias("record_time"),
    )


def lines_to_readings(lines: DataFrame) -> DataFrame:
    """Landed JSON lines to readings, with the file path and landing time kept.

    Blank lines, comment lines and padding parse like any other text: lines that
    are not a JSON object give all-null fields.
    """
    p = parse_payload(F.col("value"))
    return lines.select(
        "file_path",
        "file_mtime",
        p.getField("sensor_id").alias("sensor_id"),
        p.getField("timestamp").alias("ts_seconds"),
        event_time(p.getField("timestamp")).alias("event_time"),
        p.getField("temperature").alias("temperature"),
        p.getField("humidity").alias("humidity"),
    )


def time_is_plausible(max_ahead_seconds: int = 3600, record_time: str = "record_time") -> Column:
    """True if ``event_time`` is known and at most ``max_ahead_seconds`` after the record time."""
    ahead = micros_apart(F.unix_micros("event_time"), F.unix_micros(record_time))
    return F.col("event_time").isNotNull() & (ahead <= F.lit(max_ahead_seconds * MICROS_PER_SECOND))


def plausible_time(readings: DataFrame, max_ahead_seconds: int = 3600) -> DataFrame:
    """Readings whose event time is known and at most ``max_ahead_seconds`` after the record time."""
    return readings.where(time_is_plausible(max_ahead_seconds))


def implausible_time(readings: DataFrame, max_ahead_seconds: int = 3600) -> DataFrame:
    """The complement of ``plausible_time``: no event time, or one too far after the record time."""
    return readings.where(~time_is_plausible(max_ahead_seconds))


def encode_readings(readings: DataFrame, unique: Column | None = None) -> DataFrame:
    """Readings as topic records in the device wire format.

    value: UTF-8 JSON with exactly sensor_id, timestamp, temperature, humidity in
    that order, nulls written out; key: a fresh random UUID inside JSON double
    quotes (38 bytes), as the devices' producers send. With ``unique``, a text that tells every reading from all
    others, the UUID follows from it instead, so a reading published again keeps its key.
    """
    body = F.struct(
        F.col("sensor_id").alias("sensor_id"),
        F.col("ts_seconds").alias("timestamp"),
        F.col("temperature").alias("temperature"),
        F.col("humidity").alias("humidity"),
    )
    uuid = F.uuid() if unique is None else F.regexp_replace(F.md5(unique), r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    key = F.concat(F.lit('"'), uuid, F.lit('"'))
    # devices send a non-finite time as a bare token; Spark writes it as text, which would read back as null
    value = F.regexp_replace(F.to_json(body, {"ignoreNullFields": "false"}), r'"timestamp":"(NaN|-?Infinity)"', '"timestamp":$1')
    return readings.select(
        F.encode(key, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
