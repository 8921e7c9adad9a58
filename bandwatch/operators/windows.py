"""Event-time windows over readings.

A batch adds every reading once, to the pane between two window starts that holds
it; windows are then put together from their few panes. Only sums and counts per
pane cross the shuffle, so a building-wide aggregate stays cheap no matter how many
readings or how skewed the sensors are. On a stream, where the watermark must close
windows one by one, Spark's ``window`` expression does the same work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import FIRST_MICROS, LAST_MICROS, MICROS_PER_SECOND, floor_div, utc_minute
from bandwatch.settings import DEFAULT_WINDOWS, WindowSpec


def inside_range(readings: DataFrame, spec: WindowSpec, time_col: str) -> DataFrame:
    """Readings so near the first or last possible timestamp that a window around them can't be told get a null time."""
    edge = (spec.size_seconds + spec.slide_seconds) * MICROS_PER_SECOND
    fits = F.unix_micros(time_col).between(FIRST_MICROS + edge, LAST_MICROS - edge)
    return readings.withColumn(time_col, F.when(fits, F.col(time_col)))


def with_watermark(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Trail the greatest event time by the lateness delay; only streams are affected."""
    readings = inside_range(readings, spec, time_col)
    return readings.withWatermark(time_col, spec.delay) if readings.isStreaming else readings


def sliding_window(spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time"):
    """Epoch-aligned windows [start, start + size), a new one every slide; null times get none."""
    return F.window(time_col, spec.size, spec.slide)


def assign_windows(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """One row per (reading, window holding it): two rows per timed reading with the defaults."""
    readings = inside_range(readings, spec, time_col)
    w = sliding_window(spec, time_col).alias("window")
    return readings.select("*", w).select(
        *[c for c in readings.columns], F.col("window.start").alias("start"), F.col("window.end").alias("end")
    )


def _mean_aggs():
    return [F.avg("temperature").alias("t_avg"), F.avg("humidity").alias("h_avg")]


def pane_sums(readings: DataFrame, keys: list[str], spec: WindowSpec, time_col: str) -> DataFrame:
    """Sums and counts of both metrics per key and pane: keys, ``pane`` (a number from the epoch on), t_sum, t_count, h_sum, h_count, n.

    Readings without a time are dropped after the aggregate, by its count. A test of the time itself would be pushed
    below the aggregate, into the step that parses payloads, and have every payload parsed twice.
    """
    pane = floor_div(F.unix_micros(time_col), spec.slide_seconds * MICROS_PER_SECOND).alias("pane")
    sums = [f(c).alias(f"{c[0]}_{name}") for c in ("temperature", "humidity") for name, f in (("sum", F.sum), ("count", F.count))]
    return readings.select(*keys, pane, "temperature", "humidity").groupBy(*keys, "pane").agg(*sums, F.count("pane").alias("n")).where("n > 0")


SUMS = ["t_sum", "t_count", "h_sum", "h_count", "n"]


def window_sums(readings: DataFrame, keys: list[str], spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Per key and sliding window of a table: keys, start, end, sum and count of both metrics and ``n``, the readings in the window.

    The window size must be a multiple of the slide.
    """
    panes = pane_sums(inside_range(readings, spec, time_col), keys, spec, time_col)
    held = spec.size_seconds // spec.slide_seconds
    first = F.explode(F.sequence(F.col("pane") - (held - 1), "pane")).alias("first")
    windows = panes.select(*keys, first, *SUMS).groupBy(*keys, "first").agg(*(F.sum(c).alias(c) for c in SUMS))
    start = F.col("first") * (spec.slide_seconds * MICROS_PER_SECOND)
    return windows.select(
        *keys, F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + spec.size_seconds * MICROS_PER_SECOND).alias("end"), *SUMS)


def mean_of(sums: Column, count: Column) -> Column:
    """The mean of ``count`` values, null without any."""
    return F.when(count > 0, sums / count)


def grouped_window_means(readings: DataFrame, keys: list[str], spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Unrounded means per key and sliding window: keys, start, end, t_avg, h_avg and ``n``, the readings in the window."""
    if readings.isStreaming:
        src = with_watermark(readings.select(*keys, time_col, "temperature", "humidity"), spec, time_col)
        means = src.groupBy(*keys, sliding_window(spec, time_col).alias("window")).agg(*_mean_aggs(), F.count(F.lit(1)).alias("n"))
        return means.select(*keys, F.col("window.start").alias("start"), F.col("window.end").alias("end"), "t_avg", "h_avg", "n")
    means = [mean_of(F.col(f"{m}_sum"), F.col(f"{m}_count")).alias(f"{m}_avg") for m in "th"]
    return window_sums(readings, keys, spec, time_col).select(*keys, "start", "end", *means, "n")


def window_means(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Unrounded building-wide means per sliding window: start, end, t_avg, h_avg.

    All sensors count together, so frequent senders and repeated records weigh
    more. A mean is null when its window has no value for that metric. Empty
    windows give no row.
    """
    return grouped_window_means(readings, [], spec, time_col).drop("n")


def window_means_counted(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Window means with ``n``, the number of readings each window admitted."""
    return grouped_window_means(readings, [], spec, time_col)


def sensor_window_means(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Each sensor's own means per sliding window, with the reading count.

    Sensor ids are exact text, so case or white space variants stay apart. On a
    stream one watermark follows all readings, with or without a sensor, so
    readings without one are aggregated too and their group is dropped only
    after the aggregate. The drop tests an aggregate value (the group's count of
    sensor ids, zero only for the group without one), because a test of the key
    itself would be pushed below the aggregate and the watermark again.
    """
    if not readings.isStreaming:
        return grouped_window_means(readings, ["sensor_id"], spec, time_col).where("sensor_id is not null").withColumnRenamed("n", "readings")
    src = with_watermark(readings.select("sensor_id", time_col, "temperature", "humidity"), spec, time_col)
    return (
        src.groupBy("sensor_id", sliding_window(spec, time_col).alias("window"))
        .agg(*_mean_aggs(), F.count(F.lit(1)).alias("readings"), F.count("sensor_id").alias("_known"))
        .where(F.col("_known") > 0)
        .select(
            "sensor_id",
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            "t_avg",
            "h_avg",
            "readings",
        )
    )


def minute_means(readings: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Building-wide means per calendar minute (tumbling): minute, t_avg, h_avg, readings."""
    return (
        readings.where(F.col(time_col).isNotNull())
        .groupBy(utc_minute(time_col).alias("minute"))
        .agg(*_mean_aggs(), F.count(F.lit(1)).alias("readings"))
    )


def window_coverage(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """How many readings, distinct sensors and metric values stand behind each window's means."""
    return (
        inside_range(readings, spec, time_col).groupBy(sliding_window(spec, time_col).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("sensor_id").alias("sensors"),
            F.count("temperature").alias("temperature_values"),
            F.count("humidity").alias("humidity_values"),
        )
        .select(F.col("window.start").alias("start"), "readings", "sensors", "temperature_values", "humidity_values")
    )


# Sensor names that carry their location: site-NNN/<room>/th-NNN (topic) or gw-NNN/<room>/th-NNN (landed files).
ROOM_PATTERN = r"^(?:site|gw)-([0-9]+)/([^/]+)/th-[0-9]+$"


def with_room(readings: DataFrame) -> DataFrame:
    """Add site and room parsed from location-style sensor names; null for other names."""
    sid = F.col("sensor_id")
    located = sid.rlike(ROOM_PATTERN)
    return readings.withColumn("site", F.when(located, F.regexp_extract(sid, ROOM_PATTERN, 1))).withColumn(
        "room", F.when(located, F.regexp_extract(sid, ROOM_PATTERN, 2))
    )


def room_window_means(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, time_col: str = "event_time") -> DataFrame:
    """Means per site, room and sliding window over all readings that carry that place.

    Columns: site, room, start, end, t_avg, h_avg, readings. Readings without a room take no part.
    """
    placed = readings.where(F.col("room").isNotNull())
    return grouped_window_means(placed, ["site", "room"], spec, time_col).withColumnRenamed("n", "readings")
