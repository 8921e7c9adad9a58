"""Every job runs on tables without rows and returns an empty (or grid-only) result instead of failing."""

from __future__ import annotations

import contextlib
import inspect
import os

import pytest

from bandwatch.plans import alert_queries, device_queries, model_queries, record_queries, sensor_queries, stream_queries, upsert_queries
from conftest import data_dir

TABLES = ("sensor_records", "reading_files", "alert_rules", "devices")


def _jobs():
    for module in (alert_queries, device_queries, record_queries, sensor_queries, stream_queries, upsert_queries, model_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                if all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                    yield name, fn


JOBS = sorted(_jobs())


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet"))
        df.limit(0).coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_on_empty_tables(spark, empty_tables, name, job):
    with open(os.devnull, "w") as sink, contextlib.redirect_stdout(sink):
        rows = job(spark, empty_tables).count()
    if name == "band_threshold_sweep":
        assert rows == 61 + 101
    else:
        assert rows == 0
