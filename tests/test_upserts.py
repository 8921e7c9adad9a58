"""Merges are idempotent and independent of how input is split into runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bandwatch.operators import readings as R
from bandwatch.plans import upsert_queries as uq
from bandwatch.sources import tables as T


def _rows(df):
    # Times compared as epoch microseconds: year-57000 times do not fit Python's datetime.
    as_number = {"timestamp": F.unix_micros, "date": F.unix_date}
    cols = [as_number.get(f.dataType.typeName(), F.col)(f.name).alias(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_sensor_latest_any_split_any_order(spark, sf001, scratch):
    readings = R.flatten_readings(T.read_records(spark, sf001))
    whole = uq.sensor_latest_table(os.path.join(scratch, "whole"))
    uq.merge_sensor_latest(whole, readings)
    split = uq.sensor_latest_table(os.path.join(scratch, "split"))
    parts = [readings.where(F.col("offset") % 3 == k) for k in (2, 0, 1)]
    for p in parts + parts[:1]:
        uq.merge_sensor_latest(split, p)
    assert _rows(whole.read(spark)) == _rows(split.read(spark))
    before = _rows(whole.read(spark))
    uq.merge_sensor_latest(whole, readings)
    assert _rows(whole.read(spark)) == before


def test_readings_table_rerun_of_overlapping_slices(spark, sf001, scratch):
    readings = R.flatten_readings(T.read_records(spark, sf001))
    once = os.path.join(scratch, "once")
    uq.merge_readings(once, readings)
    slices = os.path.join(scratch, "slices")
    uq.merge_readings(slices, readings.where(F.col("offset") % 2 == 0))
    uq.merge_readings(slices, readings.where(F.col("partition") <= 1))
    uq.merge_readings(slices, readings)
    assert _rows(uq.read_readings_table(spark, once)) == _rows(uq.read_readings_table(spark, slices))


def test_alert_history_merging_again_changes_nothing(spark, sf001, scratch):
    from bandwatch.operators import alerts as A

    alerts = A.threshold_alerts(R.flatten_readings(T.read_records(spark, sf001)), T.read_rules(spark, sf001))
    path = os.path.join(scratch, "history")
    uq.merge_alert_history(path, alerts)
    first, files = _rows(uq.read_alert_history(spark, path)), set(uq.read_alert_history(spark, path).inputFiles())
    uq.merge_alert_history(path, alerts.where(F.col("code") == "104"))
    uq.merge_alert_history(path, alerts)
    assert _rows(uq.read_alert_history(spark, path)) == first
    assert files <= set(uq.read_alert_history(spark, path).inputFiles()), "a merge rewrote recorded alerts"
    assert len(first) == alerts.select("start", "code", "message").distinct().count()


def test_alert_history_in_slices_equals_one_merge(spark, sf001, scratch):
    from bandwatch.operators import alerts as A

    alerts = A.threshold_alerts(R.flatten_readings(T.read_records(spark, sf001)), T.read_rules(spark, sf001))
    once, slices = os.path.join(scratch, "once"), os.path.join(scratch, "slices")
    uq.merge_alert_history(once, alerts)
    uq.merge_alert_history(slices, alerts.where(F.minute("start") < 20))
    uq.merge_alert_history(slices, alerts.where(F.minute("start") >= 10))
    assert _rows(uq.read_alert_history(spark, slices)) == _rows(uq.read_alert_history(spark, once))


def test_replayed_batch_version_is_rewritten_not_added(spark, sf001, scratch):
    readings = R.flatten_readings(T.read_records(spark, sf001))
    table = uq.sensor_latest_table(os.path.join(scratch, "t"))
    uq.merge_sensor_latest(table, readings.where(F.col("offset") % 2 == 0), version=1)
    uq.merge_sensor_latest(table, readings.where(F.col("offset") % 2 == 1), version=2)
    after = _rows(table.read(spark))
    uq.merge_sensor_latest(table, readings.where(F.col("offset") % 2 == 1), version=2)
    assert table.versions(spark) == [1, 2] and _rows(table.read(spark)) == after
