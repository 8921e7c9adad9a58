"""Closing the last windows when readings stop coming.

A stream's watermark follows the readings, so without new ones the last windows stay open, and their alerts unsent. Here a
second, tiny stream tells the time: after a silence, a tick moves the watermark just past the windows that the newest
reading lies in. Ticks are files beside the checkpoint, so a restart finds the same windows closed.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bandwatch.settings import DEFAULT_WINDOWS, WindowSpec

TICK_SCHEMA = "event_time TIMESTAMP"


def with_ticks(readings: DataFrame, ticks: str) -> DataFrame:
    """A stream of readings joined by the ticks in the folder ``ticks``: rows with a time and no values, which enter no mean."""
    spark = readings.sparkSession
    spark.createDataFrame([], TICK_SCHEMA).write.mode("append").parquet(ticks)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in readings.schema if f.name != "event_time"]
    told = spark.readStream.schema(TICK_SCHEMA).parquet(ticks).select("event_time", *empty)
    return readings.unionByName(told)


def newest_reading(query: StreamingQuery) -> dt.datetime | None:
    """The greatest event time that the recent micro-batches with readings saw, from the query's own progress. Ticks don't count."""
    times = [p["eventTime"]["max"] for p in query.recentProgress if p["sources"][0]["numInputRows"] > 0 and "max" in p["eventTime"]]
    return max((dt.datetime.fromisoformat(t.replace("Z", "+00:00")) for t in times), default=None)


def close_open_windows(spark: SparkSession, query: StreamingQuery, ticks: str, spec: WindowSpec = DEFAULT_WINDOWS) -> None:
    """Close every window that starts at or before the newest reading; later ones stay open."""
    newest = newest_reading(query)
    if newest is not None:
        last_start = int(newest.timestamp() // spec.slide_seconds) * spec.slide_seconds
        tick = F.timestamp_seconds(F.lit(last_start + spec.size_seconds + spec.delay_seconds))
        spark.range(1).select(tick.alias("event_time")).coalesce(1).write.mode("append").parquet(ticks)


def wait_for_silence(query: StreamingQuery, seconds: float, poll_seconds: float = 0.5) -> None:
    """Return once ``query`` has seen no reading for ``seconds``, or has ended."""
    seen, since = None, time.monotonic()
    while query.isActive and time.monotonic() - since < seconds:
        batches = [p["batchId"] for p in query.recentProgress if p["sources"][0]["numInputRows"] > 0]
        if batches and batches[-1] != seen:
            seen, since = batches[-1], time.monotonic()
        time.sleep(min(poll_seconds, seconds))


def close_after_silence(spark: SparkSession, query: StreamingQuery, ticks: str, silence_seconds: float, spec: WindowSpec = DEFAULT_WINDOWS) -> None:
    """Watch a running query until it ends, and close its last windows whenever readings stop for ``silence_seconds``."""
    closed = None
    while query.isActive:
        wait_for_silence(query, silence_seconds)
        if query.isActive and newest_reading(query) != closed:
            closed = newest_reading(query)
            close_open_windows(spark, query, ticks, spec)
    if query.exception() is not None:
        raise query.exception()
