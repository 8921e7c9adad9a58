"""Jobs that keep keyed tables current: latest reading per sensor, the readings table, alert history.

Each job merges into a table that starts empty in a fresh folder and returns the
table after the merge. Merges are idempotent: merging the same rows again, in any
split or order, leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from bandwatch.functions.timeparts import layout_date
from bandwatch.operators import alerts as A
from bandwatch.operators import readings as R
from bandwatch.operators import upserts as U
from bandwatch.session import new_run_dir
from bandwatch.sources import tables as T
from bandwatch.sources.versioned import VersionedTable

SENSOR_LATEST_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("temperature", IntegerType()),
        StructField("humidity", IntegerType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

READINGS_TABLE_SCHEMA = StructType(SENSOR_LATEST_SCHEMA.fields + [StructField("event_date", DateType())])

ALERT_HISTORY_SCHEMA = StructType(
    [
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
        StructField("t_avg", DoubleType()),
        StructField("h_avg", DoubleType()),
        StructField("code", StringType()),
        StructField("message", StringType()),
    ]
)

LATEST_ORDER = ["event_time", "partition", "offset"]


def latest_candidates(readings: DataFrame) -> DataFrame:
    """Readings eligible for a sensor's latest state: known sensor, event time at most an hour after sending."""
    return R.plausible_time(readings).where(F.col("sensor_id").isNotNull()).select(*SENSOR_LATEST_SCHEMA.fieldNames())


def sensor_latest_table(path: str) -> VersionedTable:
    return VersionedTable(path, SENSOR_LATEST_SCHEMA)


def merge_sensor_latest(table: VersionedTable, readings: DataFrame, version: int | None = None) -> int:
    """Merge readings into the one-row-per-sensor table: the greatest event time wins, ties by partition then offset."""
    return U.merge_latest(table, latest_candidates(readings), ["sensor_id"], LATEST_ORDER, version)


def sensor_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sensor with its most recent reading, merged in from the topic records."""
    table = sensor_latest_table(new_run_dir(spark, "sensor_latest"))
    merge_sensor_latest(table, R.flatten_readings(T.read_records(spark, tables_dir)))
    return table.read(spark)


def readings_rows(readings: DataFrame) -> DataFrame:
    """Readings of the readings table: known sensor and event time, with the event date they are laid out by."""
    return readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        *SENSOR_LATEST_SCHEMA.fieldNames(), layout_date("event_time").alias("event_date")
    )


def merge_readings(path: str, readings: DataFrame) -> None:
    """Upsert readings by (sensor_id, event_time) into the table at ``path``; the greatest (partition, offset) wins.

    Only the event dates present in ``readings`` are rewritten.
    """
    U.merge_into_partitions(path, readings_rows(readings), ["sensor_id", "event_time"], ["partition", "offset"], "event_date")


def read_readings_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READINGS_TABLE_SCHEMA).parquet(path).select(*READINGS_TABLE_SCHEMA.fieldNames())


def readings_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings upserted into the readings table keyed by sensor and event time, laid out by event date."""
    path = f"{new_run_dir(spark, 'readings_table')}/readings"
    merge_readings(path, R.flatten_readings(T.read_records(spark, tables_dir)))
    return read_readings_table(spark, path).drop("event_date")


def merge_alert_history(path: str, alerts: DataFrame) -> None:
    """Add alerts not yet recorded, one row per (start, code, message); recorded alerts never change.

    The table at ``path`` is laid out by the date of the window's start, and only the dates of ``alerts`` are looked up.
    """
    rows = alerts.select(*ALERT_HISTORY_SCHEMA.fieldNames()).withColumn("start_date", layout_date("start"))
    U.insert_into_partitions(path, rows, ["start_date", "start", "code", "message"], "start_date")


def read_alert_history(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(ALERT_HISTORY_SCHEMA.fields + [StructField("start_date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*ALERT_HISTORY_SCHEMA.fieldNames())


def alert_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert history after merging the job's alerts into an empty table."""
    path = f"{new_run_dir(spark, 'alert_history')}/alerts"
    merge_alert_history(path, A.threshold_alerts(R.flatten_readings(T.read_records(spark, tables_dir)), T.read_rules(spark, tables_dir)))
    return read_alert_history(spark, path)
