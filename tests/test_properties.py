"""Properties over generated readings: window assignment, and independence from order and partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandwatch.operators.windows import assign_windows, window_means

# Made-up readings: microseconds around a day, with some values missing.
micros = st.integers(min_value=1_748_822_400_000_000 - 10**9, max_value=1_748_822_400_000_000 + 86_400 * 10**6)
reading = st.tuples(micros, st.one_of(st.none(), st.integers(-127, 85)), st.one_of(st.none(), st.integers(-1, 255)))
SCHEMA = "us LONG, temperature INT, humidity INT"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).select(F.timestamp_micros("us").alias("event_time"), "temperature", "humidity")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_each_reading_lands_in_the_two_windows_that_hold_it(spark, rows):
    assigned = assign_windows(_frame(spark, rows).withColumn("i", F.monotonically_increasing_id()))
    got = assigned.select(F.unix_micros("event_time").alias("t"), F.unix_micros("start").alias("s"), F.unix_micros("end").alias("e")).collect()
    assert len(got) == 2 * len(rows)
    for t, s, e in got:
        assert s <= t < e and e - s == 60_000_000 and s % 30_000_000 == 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=60), parts=st.integers(1, 7), seed=st.integers(0, 1000))
def test_window_means_ignore_order_and_partitioning(spark, rows, parts, seed):
    base = window_means(_frame(spark, rows))
    shuffled = window_means(_frame(spark, rows).orderBy(F.rand(seed)).repartition(parts))
    key = ["start", "end", "t_avg", "h_avg"]
    a = sorted(tuple(r) for r in base.select(*key).collect())
    b = sorted(tuple(r) for r in shuffled.select(*key).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for u, v in zip(x[2:], y[2:]):
            assert (u is None and v is None) or abs(u - v) < 1e-9
