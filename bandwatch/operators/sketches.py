"""Approximate summaries and sampling that stay cheap for the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import utc_hour
from bandwatch.session import materialize


def distinct_sensors_hourly(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per UTC hour (HyperLogLog++; registers merge map-side)."""
    return (
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.approx_count_distinct("sensor_id", rsd=relative_sd).alias("sensors"))
    )


def temperature_percentiles_hourly(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact n and estimated median and 95th percentile of temperature per UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its answers
    are values that occur in the data, with rank error at most n / accuracy.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (
        readings.where(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors sending at least ``min_share`` of all readings, with their counts.

    Counting per sensor is an aggregate combined map-side, so each task ships one
    row per sensor it saw; the counts are exact, which is within any error a
    sketch would be allowed. The total is a scalar subquery over the small per-sensor table.
    """
    per = materialize(
        readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("est_readings")),
        "sensor_counts",
    )
    total = per.agg(F.sum("est_readings")).scalar()
    return per.where(F.col("est_readings") >= total * F.lit(min_share))


def stratified_sample(readings: DataFrame, fraction_per_mille: int = 10, seed: int = 42, buckets_bits: int = 12) -> DataFrame:
    """Exactly max(1, round(n * fraction)) readings of each sensor (halves round up), chosen at random.

    Each reading draws a seeded 64-bit hash of its position. A sensor keeps its
    readings with the smallest draws. The exact rank of a draw is found without
    sorting a whole sensor in one task: draws are split into 2^bits ordered
    buckets by their top bits, rows are ranked inside (sensor, bucket), and the
    counts of the lower buckets (a small table) are added.
    """
    cols = ["partition", "offset", "sensor_id", "event_time", "temperature", "humidity"]
    src = materialize(
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
            *cols, F.xxhash64(F.lit(seed), "partition", "offset").alias("_h")
        ),
        "sample_candidates",
    )
    src = src.withColumn("_b", F.shiftright("_h", 64 - buckets_bits))
    counts = src.groupBy("sensor_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_sensor = Window.partitionBy("sensor_id")
    counts = counts.select(
        "sensor_id",
        "_b",
        (F.sum("_c").over(per_sensor.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_before"),
        F.sum("_c").over(per_sensor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    quota = F.greatest(F.lit(1), F.floor((F.col("_n") * fraction_per_mille + 500) / 1000))
    rank = F.row_number().over(Window.partitionBy("sensor_id", "_b").orderBy("_h", "partition", "offset"))
    ranked = src.select("*", rank.alias("_r")).join(counts, ["sensor_id", "_b"])
    return ranked.where(F.col("_before") + F.col("_r") <= quota).select(*cols)
