"""Order-dependent per-sensor jobs give the same rows when hot sensor-hours are cut into fine slices.

A chunk limit of two rows forces the slicing path on ordinary tables;
results must still equal the reference SQL.
"""

from __future__ import annotations

import pytest

from bandwatch.operators import readings as R
from bandwatch.operators import sensors as S
from bandwatch.plans import reference_sql as ref
from bandwatch.sources import tables as T
from compare import assert_same_rows
from conftest import data_dir


def _readings(spark, folder):
    return R.flatten_readings(T.read_records(spark, folder))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_moving_average_with_sliced_hours(spark, tables):
    folder = data_dir(tables)
    assert_same_rows(S.moving_average(_readings(spark, folder), max_chunk_rows=2), ref.MOVING_AVERAGE_PER_SENSOR_SQL, folder)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rapid_changes_with_sliced_hours(spark, tables):
    folder = data_dir(tables)
    assert_same_rows(S.rapid_changes(_readings(spark, folder), max_chunk_rows=2), ref.RAPID_CHANGE_READINGS_SQL, folder)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sessions_and_gaps_with_sliced_hours(spark, tables):
    folder = data_dir(tables)
    plausible = R.plausible_time(_readings(spark, folder))
    assert_same_rows(S.sessions(plausible, max_chunk_rows=2), ref.SENSOR_SESSIONS_SQL, folder)
    assert_same_rows(S.silent_gaps(plausible, max_chunk_rows=2), ref.SILENT_SENSOR_GAPS_SQL, folder)


def test_hot_hours_are_sliced(spark, sf001):
    from bandwatch.functions.timeparts import utc_hour

    timed = _readings(spark, sf001).where("sensor_id IS NOT NULL AND event_time IS NOT NULL")
    chunks = S.time_chunks(timed, max_rows=2)
    hours = chunks.select("sensor_id", utc_hour("event_time").alias("h")).distinct().count()
    assert chunks.select("sensor_id", "_chunk").distinct().count() > hours
