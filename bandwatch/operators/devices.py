"""Readings placed by the device registry: room means, calibration, batteries, and who reports at all.

The registry (sensor_id, site, room, low_battery_volts) grows with the fleet, so it is joined on the sensor's name
without a forced broadcast: Spark ships it whole while it is small and splits skewed sensors once it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import utc_date, utc_hour
from bandwatch.operators.quality import fold_sensor_id

#: Temperatures that a device reports when its probe fails.
ERROR_TEMPERATURES = (-127, 85)


def place_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings with the site and room that the registry gives for exactly their sensor's name; others are left out."""
    placed = devices.where(F.col("site").isNotNull() & F.col("room").isNotNull()).select("sensor_id", "site", "room")
    return readings.join(placed, "sensor_id")


def registry_audit(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per name that is registered or sent something: sensor_id, status, readings, site, room.

    ``status`` is ok or silent for registered names. Senders without a registry row are misspelt if a registered name
    differs only in letter case or surrounding white space, else unregistered.
    """
    sent = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    registered = devices.select("sensor_id", "site", "room", F.lit(True).alias("registered"))
    names = sent.join(registered, "sensor_id", "full").withColumn("folded", fold_sensor_id(F.col("sensor_id")))
    spellings = devices.select(fold_sensor_id(F.col("sensor_id")).alias("folded"), F.lit(True).alias("similar")).distinct()
    status = (
        F.when(F.col("registered") & F.col("readings").isNotNull(), "ok")
        .when(F.col("registered"), "silent")
        .when(F.col("similar"), "misspelt")
        .otherwise("unregistered")
    )
    return names.join(spellings, "folded", "left").select(
        "sensor_id", status.alias("status"), F.coalesce("readings", F.lit(0).cast("long")).alias("readings"), "site", "room"
    )


def low_batteries(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices whose latest battery voltage is below their own threshold, with their place.

    ``readings`` has sensor_id, event_time and battery. Of several voltages at the latest time the lowest counts.
    """
    volts = readings.where(F.col("sensor_id").isNotNull() & F.col("battery").isNotNull() & ~F.isnan("battery"))
    # one voltage per time first: the latest one is then unique, and repeats of a reading change nothing
    by_time = volts.groupBy("sensor_id", "event_time").agg(F.min("battery").alias("battery"))
    latest = by_time.groupBy("sensor_id").agg(F.max_by("battery", "event_time").alias("battery"), F.max("event_time").alias("event_time"))
    return (
        latest.join(devices, "sensor_id")
        .where(F.col("battery") < F.col("low_battery_volts"))
        .select("sensor_id", "site", "room", "event_time", "battery", "low_battery_volts")
    )


def calibration_drift(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's daily mean temperature beside that of the other devices in its room.

    Hours are compared one by one, so a device that was silent at noon isn't held against neighbours that weren't. Only
    hours in which another device of the room reported count. Columns: sensor_id, day, site, room, hours, own_mean,
    neighbour_mean.
    """
    valid = readings.where(F.col("temperature").isNotNull() & ~F.col("temperature").isin(*ERROR_TEMPERATURES))
    hourly = valid.groupBy("sensor_id", utc_hour("event_time").alias("hour")).agg(F.avg("temperature").alias("own"))
    room = Window.partitionBy("site", "room", "hour")
    compared = place_readings(hourly, devices).select(
        "*", F.sum("own").over(room).alias("total"), F.count("own").over(room).alias("present")
    ).where("present > 1")
    neighbours = (F.col("total") - F.col("own")) / (F.col("present") - 1)
    return (
        compared.groupBy("sensor_id", utc_date("hour").alias("day"), "site", "room")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("own").alias("own_mean"), F.avg(neighbours).alias("neighbour_mean"))
    )
