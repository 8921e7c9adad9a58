"""Per-sensor analytics: rollups, sessions, gaps, rankings, outliers and smoothing.

One sensor may send a large share of all readings, so nothing here sorts or
windows a whole sensor's history in one task. Order-dependent steps work on
time chunks of one sensor (``time_chunks``: an hour, cut finer where a
sensor-hour is hot): a chunk borrows the few rows that precede it from earlier
chunks (``carry_preceding``), or runs found inside chunks are stitched at chunk
edges afterwards (``activity_spans``). Either way a task holds one chunk of
readings plus small summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import LAST_MICROS, MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div, micros_apart, utc_date, utc_hour
from bandwatch.operators.windows import with_watermark
from bandwatch.settings import WindowSpec
from bandwatch.session import materialize

ORDER = ["event_time", "partition", "offset"]


# A (sensor, hour) with more readings than this is cut into finer time slices.
MAX_CHUNK_ROWS = 2_000_000
# At most 2^20 slices per hour (about 3.4 ms each).
MAX_SLICE_BITS = 20


def time_chunks(
    df: DataFrame, key: str = "sensor_id", time_col: str = "event_time", base_micros: int = MICROS_PER_HOUR, max_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Add ``_chunk``, an id that grows with time within each key.

    One chunk per key and base period (an hour) as a rule. A (key, period) with
    more than ``max_rows`` rows is cut into 2^b equal time slices, b chosen from
    its row count, so a sensor sending a large share of all readings is spread
    over many tasks. Hot pairs are found by an aggregate combined map-side; there
    can be at most (rows / max_rows) of them, a bound that holds at any data size,
    so their list is broadcast.
    """
    us = F.unix_micros(time_col)
    with_base = df.withColumn("_base", floor_div(us, base_micros))
    bits = F.least(F.ceil(F.log2(F.col("_n") / F.lit(max_rows))), F.lit(MAX_SLICE_BITS)).cast("int")
    hot = (
        with_base.groupBy(key, "_base")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > max_rows)
        .select(key, "_base", bits.alias("_bits"))
    )
    j = with_base.join(F.broadcast(hot), [key, "_base"], "left")
    within = F.pmod(us, F.lit(base_micros))
    piece = floor_div(within * F.pow(F.lit(2), F.col("_bits")).cast("long"), base_micros)
    chunk = F.col("_base") * F.lit(1 << MAX_SLICE_BITS) + F.coalesce(piece, F.lit(0).cast("long"))
    return j.withColumn("_chunk", chunk).drop("_base", "_bits")


def chunked_once(df: DataFrame, chunk_micros: int, max_rows: int) -> DataFrame:
    """``time_chunks`` of a narrow projection whose rows are computed once.

    The ordered jobs pass over their rows several times (hot-hour counts, edge
    tables, carries, windows). Writing the few parsed columns once as a table in
    the shared checkpoint folder lets every pass read them back instead of
    parsing kilobytes of payload JSON again.
    """
    return time_chunks(materialize(df, "ordered_readings"), base_micros=chunk_micros, max_rows=max_rows)


def carry_preceding(df: DataFrame, key: str, order: list[str], k: int, chunk_col: str = "_chunk") -> DataFrame:
    """Add to every (key, chunk) the ``k`` rows that precede it in ``order``, flagged ``_carried``.

    Each chunk's last ``k`` rows form a small tail table; numbering the tails per
    key tells, for every chunk, which tail rows come just before its own first
    tail row, and those are copied into the chunk. A window over (key, chunk) with
    a frame reaching ``k`` rows back then sees exactly what a window over the
    whole key would, and the carried rows are dropped afterwards.
    """
    desc = Window.partitionBy(key, chunk_col).orderBy(*[F.col(c).desc() for c in order])
    tails = df.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= k).drop("_rn")
    tails = tails.withColumn("_g", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    starts = tails.groupBy(key, chunk_col).agg(F.min("_g").alias("_start_g"))
    cols = [c for c in df.columns if c != chunk_col]
    shifted = tails.select(*cols, F.explode(F.sequence(F.col("_g") + 1, F.col("_g") + k)).alias("_start_g"))
    carried = shifted.join(starts, [key, "_start_g"]).select(*cols, chunk_col)
    return df.withColumn("_carried", F.lit(False)).unionByName(carried.withColumn("_carried", F.lit(True)))


def moving_average(readings: DataFrame, n: int = 10, chunk_micros: int = MICROS_PER_HOUR, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Each reading with the mean of the non-null temperatures among it and the n-1 readings
    before it of the same sensor (t_ma10), and the number of readings in that frame (n10)."""
    src = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "partition", "offset", "sensor_id", "event_time", "temperature"
    )
    rows = carry_preceding(chunked_once(src, chunk_micros, max_chunk_rows), "sensor_id", ORDER, n - 1)
    frame = Window.partitionBy("sensor_id", "_chunk").orderBy(*ORDER).rowsBetween(-(n - 1), 0)
    return rows.select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "temperature",
        F.avg("temperature").over(frame).alias("t_ma10"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n10"),
        "_carried",
    ).where(~F.col("_carried")).drop("_carried")


def rapid_changes(
    readings: DataFrame,
    min_jump: int = 8,
    within_seconds: int = 120,
    chunk_micros: int = MICROS_PER_HOUR,
    max_chunk_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Readings whose temperature moved by ``min_jump`` or more since the sensor's previous
    reading, when that reading came at most ``within_seconds`` earlier."""
    src = readings.where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & F.col("temperature").isNotNull()
    ).select("partition", "offset", "sensor_id", "event_time", "temperature")
    rows = carry_preceding(chunked_once(src, chunk_micros, max_chunk_rows), "sensor_id", ORDER, 1)
    w = Window.partitionBy("sensor_id", "_chunk").orderBy(*ORDER)
    prev = rows.select(
        "*",
        F.lag("temperature").over(w).alias("prev_temperature"),
        F.lag("event_time").over(w).alias("prev_time"),
    ).where(~F.col("_carried") & F.col("prev_time").isNotNull())
    gap_us = micros_apart(F.unix_micros("event_time"), F.unix_micros("prev_time"))
    return prev.where(
        (gap_us <= F.lit(within_seconds * MICROS_PER_SECOND)) & (F.abs(F.col("temperature") - F.col("prev_temperature")) >= min_jump)
    ).select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "temperature",
        "prev_temperature",
        (gap_us.cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("seconds_since"),
    )


def activity_spans(
    readings: DataFrame, max_join_micros: int, chunk_micros: int = MICROS_PER_HOUR, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Maximal runs of a sensor's readings in which each next reading comes at most
    ``max_join_micros`` after the previous one: sensor_id, first_us, last_us, readings.

    Runs are found inside each chunk first. Only the first and the last run of a
    chunk can continue into a neighbouring chunk, so only those (at most two per
    chunk) are ordered per sensor and stitched; runs inside a chunk are final.
    """
    src = chunked_once(
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select("sensor_id", "event_time"),
        chunk_micros,
        max_chunk_rows,
    ).select("sensor_id", F.unix_micros("event_time").alias("us"), "_chunk")
    w = Window.partitionBy("sensor_id", "_chunk").orderBy("us")
    local = src.select(
        "*", F.when(micros_apart(F.col("us"), F.lag("us").over(w)) <= max_join_micros, 0).otherwise(1).alias("_new")
    ).select("*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    runs = local.groupBy("sensor_id", "_chunk", "_run").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("readings")
    )
    in_chunk = Window.partitionBy("sensor_id", "_chunk")
    runs = runs.select("*", ((F.col("_run") == F.min("_run").over(in_chunk)) | (F.col("_run") == F.max("_run").over(in_chunk))).alias("_edge"))
    cols = ["sensor_id", "first_us", "last_us", "readings"]
    inner = runs.where(~F.col("_edge")).select(*cols)
    w2 = Window.partitionBy("sensor_id").orderBy("first_us")
    stitched = (
        runs.where(F.col("_edge"))
        .select("*", F.when(micros_apart(F.col("first_us"), F.lag("last_us").over(w2)) <= max_join_micros, 0).otherwise(1).alias("_new"))
        .select("*", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)).alias("_span"))
        .groupBy("sensor_id", "_span")
        .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("readings").alias("readings"))
        .select(*cols)
    )
    return inner.unionByName(stitched)


def sessions(readings: DataFrame, gap_seconds: int = 300, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Activity sessions ending after ``gap_seconds`` of silence: a gap of that length or more
    starts a new session. session_end is the last reading plus the gap."""
    spans = activity_spans(readings, gap_seconds * MICROS_PER_SECOND - 1, max_chunk_rows=max_chunk_rows)
    return spans.select(
        "sensor_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.coalesce(F.try_add("last_us", F.lit(gap_seconds * MICROS_PER_SECOND)), F.lit(LAST_MICROS))).alias("session_end"),
        "readings",
    )


def silent_gaps(
    readings: DataFrame, min_gap_seconds: int = 600, chunk_micros: int = MICROS_PER_HOUR, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Pairs of consecutive distinct reading times of a sensor more than ``min_gap_seconds`` apart.

    Each distinct time is compared with the one before it; a chunk borrows the
    last time of the chunk before, so no task orders a whole sensor's history.
    """
    times = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select("sensor_id", "event_time").distinct()
    rows = carry_preceding(chunked_once(times, chunk_micros, max_chunk_rows), "sensor_id", ["event_time"], 1)
    w = Window.partitionBy("sensor_id", "_chunk").orderBy("event_time")
    pairs = rows.select("*", F.lag("event_time").over(w).alias("gap_start")).where(~F.col("_carried") & F.col("gap_start").isNotNull())
    gap_us = micros_apart(F.unix_micros("event_time"), F.unix_micros("gap_start"))
    return pairs.where(gap_us > F.lit(min_gap_seconds * MICROS_PER_SECOND)).select(
        "sensor_id",
        "gap_start",
        F.col("event_time").alias("gap_end"),
        (gap_us.cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"),
    )


def hourly_rollup(readings: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Per sensor and UTC hour: readings and min, max, mean of temperature and humidity.

    On a stream the hour is a one-hour event-time window under a watermark
    ``delay`` behind the latest event time of all readings, so each (sensor, hour)
    is emitted once, when the hour is final. Readings without a sensor still move
    the watermark; their group is dropped after the aggregate, by an aggregate
    value that cannot be pushed below it (see ``windows.sensor_window_means``).
    """
    aggs = [
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.avg("temperature").alias("t_avg"),
        F.min("humidity").alias("h_min"),
        F.max("humidity").alias("h_max"),
        F.avg("humidity").alias("h_avg"),
    ]
    names = ["readings", "t_min", "t_max", "t_avg", "h_min", "h_max", "h_avg"]
    if readings.isStreaming:
        hours = WindowSpec("1 hour", "1 hour", delay, 3600, 3600)
        src = with_watermark(readings.select("sensor_id", "event_time", "temperature", "humidity"), hours)
        grouped = src.groupBy("sensor_id", F.window("event_time", "1 hour").alias("w"))
        return (
            grouped.agg(*aggs, F.count("sensor_id").alias("_known"))
            .where(F.col("_known") > 0)
            .select("sensor_id", F.col("w.start").alias("hour"), *names)
        )
    src = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return src.groupBy("sensor_id", utc_hour("event_time").alias("hour")).agg(*aggs)


def inventory(readings: DataFrame) -> DataFrame:
    """One row per sensor: first and last reading time, readings, active UTC days, null metric counts.

    Counted per (sensor, day) first, so active days need no distinct over readings.
    """
    per_day = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", utc_date("event_time").alias("day"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("temperature").isNull(), 1)).alias("null_temperature"),
            F.count(F.when(F.col("humidity").isNull(), 1)).alias("null_humidity"),
        )
    )
    return per_day.groupBy("sensor_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("null_temperature").alias("null_temperature"),
        F.sum("null_humidity").alias("null_humidity"),
    )


def top_hot_daily(readings: DataFrame, top: int = 10, buckets: int = 256) -> DataFrame:
    """Per UTC day, the ``top`` sensors by mean temperature (ties by sensor id, code-point order).

    A day may have very many sensors, so the ranking runs in two steps: the top
    rows of each (day, sensor-hash bucket), then the top of those per day. Both
    steps rank by the same total order, so the result is the exact top.
    """
    per = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "sensor_id")
        .agg(F.avg("temperature").alias("t_avg"), F.count(F.lit(1)).alias("readings"))
    )
    order = [F.col("t_avg").desc(), F.col("sensor_id").asc()]
    bucket = F.pmod(F.xxhash64("sensor_id"), F.lit(buckets))
    local = F.row_number().over(Window.partitionBy("day", "_bucket").orderBy(*order))
    candidates = per.withColumn("_bucket", bucket).withColumn("_r", local).where(F.col("_r") <= top)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*order))
    return candidates.select("day", rank.cast("int").alias("rank"), "sensor_id", "t_avg", "readings").where(F.col("rank") <= top)


def temperature_outliers(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their sensor's mean."""
    src = materialize(
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & F.col("temperature").isNotNull()).select(
            "partition", "offset", "sensor_id", "event_time", "temperature"
        ),
        "outlier_readings",
    )
    stats = src.groupBy("sensor_id").agg(F.avg("temperature").alias("mu"), F.stddev_pop("temperature").alias("sigma"))
    j = src.select("partition", "offset", "sensor_id", "event_time", "temperature").join(stats, "sensor_id")
    return j.where((F.col("sigma") > 0) & (F.abs(F.col("temperature") - F.col("mu")) > sigmas * F.col("sigma"))).select(
        "partition", "offset", "sensor_id", "event_time", "temperature", "mu", "sigma", ((F.col("temperature") - F.col("mu")) / F.col("sigma")).alias("z")
    )


def battery_report(readings: DataFrame, low_volts: float = 2.8) -> DataFrame:
    """Per sensor: readings, how many carried a battery voltage, the latest and lowest voltage, the latest
    firmware and how many firmware versions were seen; low_battery flags a latest voltage under ``low_volts``.

    Latest means greatest (event_time, partition, offset) among the readings carrying that field; each is a
    ``max`` over an ordering struct, combined map-side.
    """
    order = [F.col("event_time"), F.col("partition"), F.col("offset")]
    last_battery = F.max(F.when(F.col("battery").isNotNull(), F.struct(*order, F.col("battery").alias("v"))))
    last_fw = F.max(F.when(F.col("fw").isNotNull(), F.struct(*order, F.col("fw").alias("v"))))
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("battery").alias("battery_readings"),
            last_battery.alias("_lb"),
            F.min("battery").alias("min_battery"),
            last_fw.alias("_lf"),
            F.countDistinct("fw").alias("firmware_versions"),
        )
        .select(
            "sensor_id",
            "readings",
            "battery_readings",
            F.col("_lb.v").alias("last_battery"),
            "min_battery",
            F.col("_lf.v").alias("last_fw"),
            "firmware_versions",
            (F.col("_lb.v") < F.lit(low_volts)).alias("low_battery"),
        )
    )
