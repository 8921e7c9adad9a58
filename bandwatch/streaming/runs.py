"""Starting, draining and stopping streaming queries.

Two ways to run the alert job on a stream: ``drain`` processes what the source
holds at start and stops (``availableNow``), flushing every window the final
watermark closes; ``run_periodic`` looks for new input on a fixed interval
until stopped. Failures are never swallowed: a failed query raises here.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Session setting for the state partitions of building-wide window aggregates.
WINDOW_STATE_SETTING = "spark.bandwatch.windowStatePartitions"


def window_state_partitions(spark: SparkSession) -> int:
    """State partitions for building-wide window aggregates, fixed by a query's first run.

    By default as many as the session shuffles to, but no more than it has cores: a backlog
    drain spreads its windows over all of them, and each costs every micro-batch a task.
    """
    default = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(WINDOW_STATE_SETTING, str(default)))


@contextmanager
def state_partitions(spark: SparkSession | None, n: int | None):
    """Start queries inside this block with ``n`` shuffle (state) partitions.

    A stateful query keeps the partition count of its first run in its
    checkpoint; the session setting is restored once the query has started.
    """
    if spark is None or n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def drain(writer: DataStreamWriter, spark: SparkSession | None = None, partitions: int | None = None) -> StreamingQuery:
    """Process everything available at start, then stop.

    Spark runs one more batch without data after the last one with data, so
    windows closed by the final watermark are emitted; windows it leaves open
    stay in the checkpointed state for the next run. ``partitions`` sets the
    state partitions of a new checkpoint (see ``state_partitions``).
    """
    with state_partitions(spark, partitions):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_periodic(
    writer: DataStreamWriter, interval: str = "10 seconds", spark: SparkSession | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Start a query that looks for new input every ``interval`` until stopped."""
    with state_partitions(spark, partitions):
        return writer.trigger(processingTime=interval).start()


def _flushed(query: StreamingQuery) -> bool:
    """True once a batch without input has run after the last batch with input."""
    progress = query.recentProgress
    last_data = max((p["batchId"] for p in progress if p["numInputRows"] > 0), default=-1)
    return any(p["batchId"] > last_data and p["numInputRows"] == 0 for p in progress)


def wait_until_idle(query: StreamingQuery, timeout_seconds: float | None = None, poll_seconds: float = 0.5) -> None:
    """Wait until a periodic query has taken all available input and flushed its closed windows.

    Raises the query's own error if it failed, and ``TimeoutError`` if it is
    still busy after ``timeout_seconds``; by default it takes the time it needs.
    """
    query.processAllAvailable()
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    while not _flushed(query):
        if query.exception() is not None:
            raise query.exception()
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"query {query.name or query.id} did not become idle in {timeout_seconds} s")
        time.sleep(poll_seconds)


def run_until_idle(query: StreamingQuery, timeout_seconds: float | None = None, poll_seconds: float = 0.5) -> StreamingQuery:
    """Let a periodic query finish what there is to do (see ``wait_until_idle``), then stop it."""
    try:
        wait_until_idle(query, timeout_seconds, poll_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
