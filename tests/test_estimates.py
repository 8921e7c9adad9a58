"""Estimates and samples checked against exact answers computed here, on the sf0.01 and odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import utc_hour
from bandwatch.operators import readings as R
from bandwatch.plans import sensor_queries as sq
from bandwatch.sources import tables as T
from conftest import data_dir


def _readings(spark, folder):
    return R.flatten_readings(T.read_records(spark, folder))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_sensors_within_allowed_error(spark, tables):
    folder = data_dir(tables)
    # Hours are compared as epoch microseconds: year-57000 times do not fit Python's datetime.
    est = {r.h: r.sensors for r in sq.approx_distinct_sensors_hourly(spark, folder).select(F.unix_micros("hour").alias("h"), "sensors").collect()}
    r = _readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    exact = {x.h: x.n for x in r.groupBy(F.unix_micros(utc_hour("event_time")).alias("h")).agg(F.countDistinct("sensor_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= (3 if n <= 100 else 0.15 * n), (h, n, est[h])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_percentiles_are_values_of_near_rank(spark, tables):
    folder = data_dir(tables)
    pct = sq.approx_temperature_percentiles_hourly(spark, folder)
    got = {r.h: r for r in pct.select(F.unix_micros("hour").alias("h"), "n", "p50", "p95").collect()}
    r = _readings(spark, folder).where(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    groups = r.groupBy(F.unix_micros(utc_hour("event_time")).alias("h")).agg(F.sort_array(F.collect_list("temperature")).alias("xs")).collect()
    assert len(groups) == len(got)
    for g in groups:
        xs, row = g.xs, got[g.h]
        n = len(xs)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (g.h, q, v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stratified_sample_counts_are_exact(spark, tables):
    folder = data_dir(tables)
    sample = sq.reading_stratified_sample(spark, folder)
    r = _readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    want = {x.sensor_id: max(1, math.floor(x.n / 100 + 0.5)) for x in r.groupBy("sensor_id").agg(F.count("*").alias("n")).collect()}
    got = {x.sensor_id: x.n for x in sample.groupBy("sensor_id").agg(F.count("*").alias("n")).collect()}
    assert got == want
    assert sample.select("partition", "offset").distinct().count() == sample.count()
    assert sample.exceptAll(r.select(*sample.columns)).count() == 0
    again = sq.reading_stratified_sample(spark, folder)
    assert again.exceptAll(sample).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_report_the_right_sensors(spark, tables):
    folder = data_dir(tables)
    r = _readings(spark, folder).where(F.col("sensor_id").isNotNull())
    n = r.count()
    counts = {x.sensor_id: x.c for x in r.groupBy("sensor_id").agg(F.count("*").alias("c")).collect()}
    got = {x.sensor_id: x.est_readings for x in sq.heavy_hitter_sensors(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(e - counts[s]) <= 0.001 * n for s, e in got.items())
