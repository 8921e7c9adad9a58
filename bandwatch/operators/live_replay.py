"""What the live alert stream saw and when it published, worked out from the stored records.

A stream that looks for new records every few seconds closes a window once its watermark reaches the window's end, and
leaves out readings that arrive later. Both follow from the records' own times, so a batch job can tell how late each
alert was published and which alerts late readings would have changed. Readings are first summed per window and arrival
moment; the watermark is then a running maximum over arrival moments, whose number grows with time, not with sensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import MICROS_PER_SECOND, seconds_between, utc_date, utc_hour
from bandwatch.operators.bands import match_bands
from bandwatch.operators.windows import assign_windows
from bandwatch.session import materialize
from bandwatch.settings import DEFAULT_WINDOWS, WindowSpec

MEANS = ["t_avg", "h_avg"]


def _next_trigger(time: str, every_seconds: int) -> Column:
    """The first whole multiple of the trigger interval at or after ``time``."""
    us = F.unix_micros(time)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(every_seconds * MICROS_PER_SECOND)))


def watermarks(arrivals: DataFrame, delay_seconds: int) -> DataFrame:
    """Per arrival moment, the watermark ``before`` its readings (null at first) and ``after`` them.

    ``arrivals`` has arrived and latest, an event time. The running maximum is taken within days and carried over from
    one day to the next, so no task sorts more than a day's moments.
    """
    moments = arrivals.groupBy("arrived").agg(F.max("latest").alias("latest")).withColumn("day", utc_date("arrived"))
    days = moments.groupBy("day").agg(F.max("latest").alias("highest"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("highest").over(earlier(Window.orderBy("day"))).alias("carried"))
    today = F.max("latest").over(earlier(Window.partitionBy("day").orderBy("arrived")))
    delay = F.expr(f"interval {delay_seconds} seconds")
    seen = moments.join(days, "day").select("arrived", "latest", F.greatest("carried", today).alias("known"))
    return seen.select("arrived", (F.col("known") - delay).alias("before"), (F.greatest("known", "latest") - delay).alias("after"))


def live_window_means(readings: DataFrame, every_seconds: int = 10, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Every window that the stream could close: start, end, t_avg and h_avg over all its readings, live_t_avg and
    live_h_avg over those that arrived in time, ``admitted`` (how many did) and ``emitted_at``.

    ``readings`` has event_time, record_time, temperature and humidity, with plausible times only. A window that no
    watermark reached is left out.
    """
    timed = readings.select("event_time", "temperature", "humidity", _next_trigger("record_time", every_seconds).alias("arrived"))
    parts = materialize(
        assign_windows(timed, spec).groupBy("start", "end", "arrived").agg(
            F.max("event_time").alias("latest"), F.count(F.lit(1)).alias("n"),
            F.sum("temperature").alias("t"), F.count("temperature").alias("t_n"),
            F.sum("humidity").alias("h"), F.count("humidity").alias("h_n"),
        ),
        "window_arrivals",
    )
    marks = materialize(watermarks(parts, spec.delay_seconds), "watermarks")
    in_time = F.col("before").isNull() | (F.col("end") > F.col("before"))
    mean = lambda metric, keep: F.try_divide(F.sum(F.when(keep, F.col(metric))), F.sum(F.when(keep, F.col(f"{metric}_n"))))
    windows = parts.join(marks, "arrived").groupBy("start", "end").agg(
        mean("t", F.lit(True)).alias("t_avg"), mean("h", F.lit(True)).alias("h_avg"),
        mean("t", in_time).alias("live_t_avg"), mean("h", in_time).alias("live_h_avg"),
        F.coalesce(F.sum(F.when(in_time, F.col("n"))), F.lit(0)).alias("admitted"),
    )
    # A window closes when the watermark passes its end. Hours are the join key, the exact times decide. The first
    # arrivals set a watermark where none was, so they close every window up to it.
    first = marks.where("before is null").select(F.unix_micros("arrived").alias("arrived"), F.unix_micros("after").alias("after")).first()
    arrived, after = first or (None, None)
    known = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
    hours = F.explode(F.sequence(utc_hour("before"), utc_hour("after"), F.expr("interval 1 hour")))
    moves = marks.where("after > before").select("before", "after", F.col("arrived").alias("closed_at"), hours.alias("hour"))
    moves = moves.join(windows.select("end", utc_hour("end").alias("hour")), "hour").where("end > before and end <= after")
    closed = F.when(F.col("end") <= known(after), known(arrived)).otherwise(F.col("closed_at"))
    emitted = windows.join(moves.select("end", "closed_at"), "end", "left").withColumn("emitted_at", closed).drop("closed_at")
    return materialize(emitted.where("emitted_at is not null"), "closed_windows")


def _as_seen_live(windows: DataFrame) -> DataFrame:
    """Windows that the stream published, with the means it had."""
    return windows.where("admitted > 0").select("start", "end", "emitted_at", F.col("live_t_avg").alias("t_avg"), F.col("live_h_avg").alias("h_avg"))


def delivery_latency(windows: DataFrame, bands: DataFrame) -> DataFrame:
    """The alerts that the stream published, with the time and how many seconds after its window's end each came."""
    alerts = match_bands(_as_seen_live(windows), bands, keep=["start", "end", *MEANS, "emitted_at"])
    return alerts.select(
        "start", "end", *MEANS, "code", "message", "emitted_at", seconds_between("emitted_at", "end").alias("latency_seconds")
    )


def alert_corrections(windows: DataFrame, bands: DataFrame) -> DataFrame:
    """Alerts that the stream missed, or raised without ground, because readings came too late for it."""
    key = ["start", "end", "code", "message"]
    live = match_bands(_as_seen_live(windows), bands).select(*key, F.lit(True).alias("live"))
    complete = match_bands(windows, bands).select(*key, F.lit(False).alias("live"))
    one_sided = live.unionByName(complete).groupBy(*key).agg(F.min("live").alias("live"), F.max("live").alias("any_live")).where("live = any_live")
    correction = F.when(F.col("live"), "unfounded").otherwise("missed").alias("correction")
    means = windows.select("start", "live_t_avg", "live_h_avg", *MEANS)
    return one_sided.select(*key, correction).join(means, "start")
