"""Producer retries and resends.

A retry repeats an earlier record's key and value; a resend repeats only its
value, under another key. Payloads are compared through their SHA-256 digest, so
the shuffles carry 32 bytes per record instead of kilobytes of JSON. Positions
are compared as (partition, offset). Every step is an aggregate with map-side
combining or an equi-join on the digest, so a payload repeated very many times
is reduced before it crosses the network (and adaptive skew-join splitting
handles what remains) rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import utc_date
from bandwatch.session import materialize


def _position():
    return F.struct(F.col("partition"), F.col("offset"))


def classify_repeats(records: DataFrame) -> DataFrame:
    """Records with a value, flagged ``is_retry`` and ``is_resend``.

    retry: another record has the same non-null key, the same value and a smaller
    position. resend: not a retry, and another record with a different or null key
    has the same value and a smaller position.
    """
    # Payloads are read and hashed once; the passes below read this narrow table.
    r = materialize(
        records.where(F.col("value").isNotNull()).select("partition", "offset", "key", "timestamp", F.unhex(F.sha2("value", 256)).alias("vh")),
        "record_digests",
    )
    # Only values seen more than once can hold repeats; of all other records no more than the digest is compared.
    per_value = r.groupBy("vh").agg(F.min(_position()).alias("first_pos"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    once = r.join(per_value, "vh", "left_anti").select("partition", "offset", "timestamp", F.lit(False).alias("is_retry"), F.lit(False).alias("is_resend"))
    repeated = r.join(per_value, "vh")
    per_key = repeated.where(F.col("key").isNotNull()).groupBy("vh", "key").agg(F.min(_position()).alias("first_of_key"))
    is_retry = F.coalesce(F.col("first_of_key") < _position(), F.lit(False))
    # The first record of its key: any earlier one has another key, or none.
    is_resend = ~is_retry & (F.col("first_pos") < _position())
    flagged = repeated.join(per_key, ["vh", "key"], "left")
    return once.unionByName(flagged.select("partition", "offset", "timestamp", is_retry.alias("is_retry"), is_resend.alias("is_resend")))


def duplicate_records_daily(records: DataFrame) -> DataFrame:
    """Per UTC day of the record time: records with a value, retries, resends."""
    c = classify_repeats(records)
    return c.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_retry"), F.lit(1))).alias("retries"),
        F.count(F.when(F.col("is_resend"), F.lit(1))).alias("resends"),
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct (sensor_id, event_time, temperature, humidity), nulls equal.

    Keeps the group's first position and its number of copies.
    """
    return (
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("sensor_id", "event_time", "temperature", "humidity")
        .agg(F.min(_position()).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "sensor_id",
            "event_time",
            "temperature",
            "humidity",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "copies",
        )
    )


def readings_without_repeats(readings: DataFrame) -> DataFrame:
    """Readings for the alert job with repeated readings counted once.

    Distinct readings of known sensors, plus every timed reading whose sensor is
    unknown (those cannot be told apart, so each is kept). One aggregate does
    both: a reading without a sensor is grouped by its own position.
    """
    unknown = F.col("sensor_id").isNull()
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy(
            "sensor_id",
            "event_time",
            "temperature",
            "humidity",
            F.when(unknown, F.col("partition")).alias("_p"),
            F.when(unknown, F.col("offset")).alias("_o"),
        )
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select("sensor_id", "event_time", "temperature", "humidity")
    )
