"""Streams read the records table alike whether it is one file or a folder of part files."""

from __future__ import annotations

import pytest

from bandwatch.plans import stream_queries as stq


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{source}/sensor_records.parquet").repartition(3).write.parquet(f"{folder}/sensor_records.parquet")
    spark.read.parquet(f"{source}/alert_rules.parquet").write.parquet(f"{folder}/alert_rules.parquet")
    return source, folder


@pytest.mark.parametrize("job", [stq.closed_window_means, stq.per_sensor_alerts_stream, stq.hourly_rollup_stream, stq.records_land])
def test_folder_gives_the_same_rows(spark, folder_tables, job):
    source, folder = folder_tables
    expected = job(spark, source).count()
    assert expected > 0
    assert job(spark, folder).count() == expected
