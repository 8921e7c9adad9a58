"""Readings timed at both ends of the timestamp range stop no job and lose no window that can be told."""

from __future__ import annotations

import contextlib
import json
import os

import pytest
from pyspark.sql import functions as F

from bandwatch.cli import jobs
from bandwatch.operators.windows import assign_windows, window_means
from bandwatch.plans import alert_queries, sensor_queries
from bandwatch.sources.tables import read_records
from conftest import data_dir

END = 9223372036854.0  # the last whole second
TIMES = [-END, -END + 36_000, 1748822400.0, 1748822430.0, END - 36_000, END, 1e27]


@pytest.fixture(scope="module")
def extreme_tables(spark, tmp_path_factory):
    """Made-up readings of one registered sensor, as records and as landed lines, beside real rules and devices."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    source = lambda name: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    sensor = source("devices").where("room is not null").first().sensor_id
    lines = [json.dumps({"sensor_id": sensor, "timestamp": t, "temperature": 20, "humidity": 90, "battery": 3.1, "fw": "1"}) for t in TIMES]
    at = F.timestamp_seconds(F.lit(1748822400))
    texts = spark.createDataFrame(list(enumerate(lines)), "offset long, line string")
    records = texts.select(
        F.encode(F.concat(F.lit("k"), "offset"), "UTF-8").alias("key"), F.encode("line", "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", at.alias("timestamp"), F.lit(0).alias("timestampType"))
    landed = texts.select(F.lit("landing/gw-1/2025-06-02/readings-0000.jsonl").alias("file_path"), at.alias("file_mtime"), F.col("line").alias("value"))
    for name, table in {"sensor_records": records, "reading_files": landed, "alert_rules": source("alert_rules"), "devices": source("devices")}.items():
        table.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", list(jobs()))
def test_job_over_extreme_times(spark, extreme_tables, name):
    with open(os.devnull, "w") as sink, contextlib.redirect_stdout(sink):
        jobs()[name](spark, extreme_tables).write.format("noop").mode("overwrite").save()


def test_readings_count_wherever_a_window_fits(spark, extreme_tables):
    # two windows each, of which the two middle readings share one; none fits around the outermost two
    assert alert_queries.window_means(spark, extreme_tables).count() == 2 + 3 + 2
    assert alert_queries.sliding_window_assign(spark, extreme_tables).count() == 8
    assert alert_queries.window_coverage(spark, extreme_tables).agg(F.sum("readings")).first()[0] == 8
    assert sensor_queries.hourly_sensor_rollup(spark, extreme_tables).agg(F.sum("readings")).first()[0] == 6
    assert read_records(spark, extreme_tables).count() == len(TIMES)


def test_panes_give_the_windows_of_each_reading(spark):
    rows = spark.createDataFrame([(t / 7, t % 40, t % 90 or None) for t in range(-900, 900, 11)], "s double, temperature int, humidity int")
    rows = rows.select(F.col("s").cast("timestamp").alias("event_time"), "temperature", "humidity")
    plain = assign_windows(rows).groupBy("start", "end").agg(F.avg("temperature").alias("t_avg"), F.avg("humidity").alias("h_avg"))
    assert sorted(map(tuple, window_means(rows).collect())) == sorted(map(tuple, plain.collect()))
