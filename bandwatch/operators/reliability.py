"""How far alerts can be trusted: alerts that hinge on one sensor, rooms without data, and firmware that sends bad readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_SECOND
from bandwatch.operators.bands import bands_for_join
from bandwatch.operators.devices import ERROR_TEMPERATURES, place_readings
from bandwatch.operators.sensors import MAX_CHUNK_ROWS, chunked_once
from bandwatch.operators.windows import SUMS, mean_of, window_sums
from bandwatch.session import materialize
from bandwatch.settings import DEFAULT_WINDOWS, WindowSpec


def hinging_alerts(readings: DataFrame, bands: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """One row per alert and sensor without whose readings the alert would not be raised.

    Rule rows of one code and message count as one alert, raised while any of their bands holds the mean. Every sensor's
    sums are taken off its window's, so no reading is added up twice. Columns: start, end, code, message, sensor_id,
    ``readings`` (the sensor's in the window), ``metric_avg`` and ``metric_avg_without`` (null if no value is left).
    Readings without a sensor always count.
    """
    own = materialize(window_sums(readings, ["sensor_id"], spec), "sensor_sums")
    windows = own.groupBy("start", "end").agg(*(F.sum(c).alias(f"all_{c}") for c in SUMS))
    rules = bands_for_join(bands.groupBy("code", "message", "metric").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges")))
    metric = lambda t, h: F.when(F.col("metric") == "temperature", t).otherwise(h)
    holds = lambda mean: F.exists("ranges", lambda r: mean.between(r.lo, r.hi))
    t_all, h_all = (mean_of(F.col(f"all_{m}_sum"), F.col(f"all_{m}_count")) for m in "th")
    alerts = windows.withColumns({"t_all": t_all, "h_all": h_all}).where("t_all is not null and h_all is not null").join(rules, holds(metric(F.col("t_all"), F.col("h_all"))))
    rest = lambda c: F.col(f"all_{c}") - F.coalesce(c, F.lit(0))
    t_left, h_left = (mean_of(rest(f"{m}_sum"), rest(f"{m}_count")) for m in "th")
    hinged = alerts.join(own.where("sensor_id is not null"), ["start", "end"]).withColumns({"t_left": t_left, "h_left": h_left})
    still = F.col("t_left").isNotNull() & F.col("h_left").isNotNull() & holds(metric(F.col("t_left"), F.col("h_left")))
    return hinged.where(~still).select(
        "start", "end", "code", "message", "sensor_id", F.col("n").alias("readings"),
        metric(F.col("t_all"), F.col("h_all")).alias("metric_avg"), metric(F.col("t_left"), F.col("h_left")).alias("metric_avg_without"))


def blind_periods(readings: DataFrame, devices: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Unbroken runs of windows in which a registered room had no temperature or no humidity.

    All rooms are judged from the first to the last window that holds a reading of any room. Only windows with readings
    are looked at; runs are the gaps between those that had both metrics. Columns: site, room, first_start, last_end,
    ``windows`` in the run and ``empty_windows``, those without any reading of the room.
    """
    room, slide = ["site", "room"], spec.slide_seconds * MICROS_PER_SECOND
    seen = materialize(window_sums(place_readings(readings, devices), room, spec).select(
        *room, (F.unix_micros("start") / slide).cast("long").alias("window"), ((F.col("t_count") > 0) & (F.col("h_count") > 0)).alias("sighted")), "room_windows")
    span = seen.agg(F.min("window").alias("first"), F.max("window").alias("last")).where("first is not null")
    rooms = devices.where("site is not null and room is not null").select(*room).distinct().join(F.broadcast(span))
    # a sighted window before the first and one after the last close every run
    edges = rooms.select(*room, F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("window"), F.lit(True).alias("sighted"))
    order = Window.partitionBy(*room).orderBy("window")
    groups = seen.unionByName(edges).withColumn("group", F.count_if("sighted").over(order))
    groups = groups.groupBy(*room, "group").agg(F.min("window").alias("before"), F.count_if(~F.col("sighted")).alias("partial"))
    runs = groups.withColumn("after", F.lead("before").over(Window.partitionBy(*room).orderBy("group"))).where("after > before + 1")
    windows = F.col("after") - F.col("before") - 1
    return runs.select(
        *room, F.timestamp_micros((F.col("before") + 1) * slide).alias("first_start"),
        F.timestamp_micros((F.col("after") - 1) * slide + spec.size_seconds * MICROS_PER_SECOND).alias("last_end"),
        windows.alias("windows"), (windows - F.col("partial")).alias("empty_windows"))


def firmware_faults(readings: DataFrame, chunk_micros: int = MICROS_PER_HOUR, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Fault counts per firmware, over readings with sensor_id, event_time, temperature, humidity and, now and then, ``fw``.

    A reading's firmware is the latest one that its sensor told by then (of several at one time the greatest text), null
    before the first. Sensors are cut into chunks of time, and each chunk takes over the firmware of those before it, so a
    sensor with very many readings is spread over many tasks. Columns: firmware, sensors, readings, device_errors,
    impossible_humidity, missing_metrics, faulty (any of the three) and fault_share.
    """
    error = F.coalesce(F.col("temperature").isin(*ERROR_TEMPERATURES), F.lit(False))
    impossible = F.coalesce(~F.col("humidity").between(0, 100), F.lit(False))
    missing = F.col("temperature").isNull() | F.col("humidity").isNull()
    told = F.when(F.col("fw").isNotNull(), F.struct("event_time", "fw")).alias("told")
    known = readings.where("sensor_id is not null and event_time is not null").select(
        "sensor_id", "event_time", told, error.alias("error"), impossible.alias("impossible"), missing.alias("missing"))
    rows = chunked_once(known, chunk_micros, max_chunk_rows)
    chunks = rows.groupBy("sensor_id", "_chunk").agg(F.max("told").alias("told"))
    earlier = Window.partitionBy("sensor_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("sensor_id", "_chunk", F.max("told").over(earlier).alias("carried"))
    so_far = Window.partitionBy("sensor_id", "_chunk").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("told", F.max("told").over(so_far)).join(chunks, ["sensor_id", "_chunk"])
    faulty = F.count_if(F.col("error") | F.col("impossible") | F.col("missing"))
    per_sensor = rows.groupBy(F.coalesce("told.fw", "carried.fw").alias("firmware"), "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("error").alias("device_errors"), F.count_if("impossible").alias("impossible_humidity"),
        F.count_if("missing").alias("missing_metrics"), faulty.alias("faulty"))
    counts = ["readings", "device_errors", "impossible_humidity", "missing_metrics", "faulty"]
    totals = per_sensor.groupBy("firmware").agg(F.count("sensor_id").alias("sensors"), *(F.sum(c).alias(c) for c in counts))
    return totals.withColumn("fault_share", F.col("faulty") / F.col("readings"))
