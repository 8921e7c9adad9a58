"""Streams on hand-made record files: finalization, late data, restarts and the JSON wire format."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from bandwatch.operators import alerts as A
from bandwatch.operators.readings import flatten_readings
from bandwatch.plans import stream_queries as stq
from bandwatch.sources import tables as T

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC, a window boundary

RULES = [
    ("1", "0", "40", "-999", "-999", "101", "dry"),
    ("2", "60", "100", "-999", "-999", "102", "wet"),
    ("3", "-999", "-999", "-300", "30", "103", "cold"),
    ("4", "-999", "-999", "40", "300", "104", "hot"),
]
RULE_SCHEMA = "id STRING, humidity_min STRING, humidity_max STRING, temperature_min STRING, temperature_max STRING, code STRING, message STRING"
RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def _records(spark, readings, first_offset=0):
    """Made-up records: (seconds after T0, temperature, humidity) each, sent at 2030-01-01."""
    sent = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (s, t, h) in enumerate(readings):
        payload = json.dumps({"sensor_id": "s1", "timestamp": T0 + s, "temperature": t, "humidity": h})
        rows.append((b'"k"', payload.encode(), "readings", 0, first_offset + i, sent, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _deliver(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "incoming", name))


def _stream(spark, folder):
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    return T.read_records_folder_stream(spark, os.path.join(folder, "incoming"), schema, recursiveFileLookup="true")


def test_late_reading_counts_only_in_its_open_window_and_restart_adds_nothing(spark, scratch):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    out, cp = os.path.join(scratch, "alerts"), os.path.join(scratch, "cp")
    # Delivery 1: cold and dry at T0+5, then time moves to T0+100 (watermark T0+90).
    _deliver(spark, _records(spark, [(5, 10, 20), (100, 35, 50)]), scratch, "d1")
    stq.drain_alerts(_stream(spark, scratch), rules, out, cp, run=1)
    first = stq.read_alert_batches(spark, out).collect()
    assert sorted((r.start.timestamp() - T0, r.code, r.run) for r in first) == [(-30, "101", 1), (-30, "103", 1), (0, "101", 1), (0, "103", 1)]
    # Delivery 2: a reading at T0+65 is late for the window [T0+30, T0+90) but not for [T0+60, T0+120).
    _deliver(spark, _records(spark, [(65, 50, 90), (200, 35, 50)], first_offset=10), scratch, "d2")
    stq.drain_alerts(_stream(spark, scratch), rules, out, cp, run=2)
    rows = stq.read_alert_batches(spark, out).collect()
    keys = [(r.start.timestamp() - T0, r.code) for r in rows]
    assert len(keys) == len(set(keys)), "a restart emitted an alert twice"
    second = {(r.start.timestamp() - T0): (r.t_avg, r.h_avg) for r in rows if r.run == 2}
    assert second[60] == (42.5, 70.0)
    assert 30 not in second


def test_stream_drain_matches_batch_on_closed_windows(spark, scratch):
    readings = [(s, 10 + s % 37, 30 + s % 50) for s in range(0, 900, 7)]
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    _deliver(spark, _records(spark, readings), scratch, "d1")
    out, cp = os.path.join(scratch, "alerts"), os.path.join(scratch, "cp")
    stq.drain_alerts(_stream(spark, scratch), rules, out, cp)
    streamed = {(r.start, r.code, r.t_avg, r.h_avg) for r in stq.read_alert_batches(spark, out).collect()}
    batch = A.alert_pipeline(_records(spark, readings), rules)
    watermark = dt.datetime.fromtimestamp(T0 + max(s for s, _, _ in readings) - 10, dt.timezone.utc)
    closed = {(r.start, r.code, r.t_avg, r.h_avg) for r in batch.where(F.col("end") <= F.lit(watermark)).collect()}
    assert streamed == closed and streamed


def test_late_capture_matches_what_back_to_back_batches_drop(spark, scratch):
    # Made-up readings in four files read one per micro-batch: event seconds 100, 200, 150, 30.
    for k, s in enumerate([100, 200, 150, 30]):
        _deliver(spark, _records(spark, [(s, 20, 50)], first_offset=k), scratch, f"d{k}")
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema

    def stream():
        return T.read_records_folder_stream(spark, os.path.join(scratch, "incoming"), schema, recursiveFileLookup="true", maxFilesPerTrigger="1")

    stq.drain_window_means(stream(), os.path.join(scratch, "means"), os.path.join(scratch, "cp_means"))
    means = {int(r.start.timestamp() - T0): r.n for r in spark.read.parquet(os.path.join(scratch, "means")).collect()}
    # 150 arrived after 200 but still counts: the batch met the watermark of the batch before (100 - 10 s).
    assert means.get(120) == 1
    # 30 arrived two batches after 200: both its windows were closed and it counts nowhere.
    assert 0 not in means and -30 not in means
    late = stq.drain_late_quarantine(stream(), os.path.join(scratch, "late"), os.path.join(scratch, "cp_late"))
    got = {(int(r.event_time.timestamp() - T0), r.late_windows) for r in late.collect()}
    assert got == {(30, 2)}


def test_published_lines_have_keys_of_their_own(spark, sf001):
    rows = stq.landed_readings_topic_stream(spark, sf001)
    keys = rows.selectExpr("count(*) as n", "count(distinct key) as keys", "min(length(key)) as low", "max(length(key)) as high").first()
    assert keys["n"] == keys["keys"] > 0 and keys["low"] == keys["high"] == 38
