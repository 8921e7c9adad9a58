"""Results do not depend on the session time zone: days, hours and windows are UTC, alert JSON is UTC."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bandwatch.plans import alert_queries as aq
from bandwatch.plans import record_queries as rq
from bandwatch.plans import reference_sql as ref
from bandwatch.plans import sensor_queries as sq
from bandwatch.plans import upsert_queries as uq
from compare import assert_same_rows

CASES = [
    (aq.window_means, ref.WINDOW_MEANS_SQL),
    (aq.daily_alert_counts, ref.DAILY_ALERT_COUNTS_SQL),
    (sq.hourly_sensor_rollup, ref.HOURLY_SENSOR_ROLLUP_SQL),
    (sq.top_hot_sensors_daily, ref.TOP_HOT_SENSORS_DAILY_SQL),
    (rq.payload_quality_daily, ref.PAYLOAD_QUALITY_DAILY_SQL),
    (uq.readings_table_merge, ref.READINGS_TABLE_MERGE_SQL),
]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_under_another_session_zone(pacific, sf001, job, sql):
    assert_same_rows(job(pacific, sf001), sql, sf001)


def test_alert_json_stays_utc(pacific, sf001):
    row = aq.alert_json(pacific, sf001).select(F.unix_micros("start").alias("s"), "value").orderBy("s").first()
    doc = json.loads(row.value)
    utc = dt.datetime.fromtimestamp(row.s / 1_000_000, dt.timezone.utc)
    assert doc["window"]["start"] == utc.strftime("%Y-%m-%dT%H:%M:%S.") + f"{utc.microsecond // 1000:03d}Z"
    assert doc["timestamp"] == "2025-07-01T00:00:00.000Z"
