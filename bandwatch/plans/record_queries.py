"""Jobs over topic records and landed files: decoding, parsing, data quality and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bandwatch.functions.payload import bytes_to_text, event_time, parse_payload
from bandwatch.functions.timeparts import layout_date
from bandwatch.operators import alerts as A
from bandwatch.operators import duplicates as D
from bandwatch.operators import quality as Qy
from bandwatch.operators import readings as R
from bandwatch.session import new_run_dir
from bandwatch.sources import tables as T


def _with_string_column(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, StringType(), True)])


def write_by_date(df: DataFrame, path: str, time_col: str, date_col: str = "event_date") -> DataFrame:
    """Write a table laid out in one folder per UTC date of ``time_col``; return it read back.

    Rows are rebalanced by date first, so a date gets a few well-filled files, not one
    from every task, and a date with many rows is still written by many tasks. The date
    folder is read back as text and dropped.
    """
    dated = df.withColumn(date_col, layout_date(time_col)).hint("rebalance", F.col(date_col))
    dated.write.partitionBy(date_col).parquet(path)
    spark = df.sparkSession
    return spark.read.schema(_with_string_column(df.schema, date_col)).parquet(path).drop(date_col)


def records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's key and value as UTF-8 text, with the record metadata."""
    return R.decode_records(T.read_records(spark, tables_dir))


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload parsed against the fixed four-field schema."""
    return R.parse_records(T.read_records(spark, tables_dir))


def readings_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records to the reading time series, written as a table laid out by event date."""
    readings = R.flatten_readings(T.read_records(spark, tables_dir))
    return write_by_date(readings, new_run_dir(spark, "readings"), "event_time")


def event_time_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload timestamp with the event time it denotes."""
    ts = R.parse_records(T.read_records(spark, tables_dir)).select(F.col("timestamp").alias("ts_seconds"))
    return ts.where(F.col("ts_seconds").isNotNull()).distinct().select("ts_seconds", event_time("ts_seconds").alias("event_time"))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload can't become a usable reading, with the reason.

    Quarantined records go to a table of their own and the others to the readings
    table, both written by one pass over the records (the checked records are
    cached so the input is read and parsed once); the quarantine table is returned.
    """
    checked = Qy.quarantine_reasons(T.read_records(spark, tables_dir)).persist()
    root = new_run_dir(spark, "quarantine")
    try:
        checked.where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason").write.parquet(f"{root}/quarantine")
        good = checked.where(F.col("reason").isNull()).select(*R.READING_COLUMNS)
        write_by_date(good, f"{root}/readings", "event_time")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{root}/quarantine")


def payload_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of payload faults per field."""
    return Qy.payload_quality_daily(T.read_records(spark, tables_dir))


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON field names in payloads and how many records carry each."""
    return Qy.field_census(T.read_records(spark, tables_dir))


def sensor_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor names that differ only by case or surrounding white space."""
    return Qy.sensor_id_conflicts(R.flatten_readings(T.read_records(spark, tables_dir)))


def readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with producer retries and resends removed."""
    return D.dedup_readings(R.flatten_readings(T.read_records(spark, tables_dir)))


def deduped_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job after removing repeated readings."""
    readings = D.readings_without_repeats(R.flatten_readings(T.read_records(spark, tables_dir)))
    return A.threshold_alerts(readings, T.read_rules(spark, tables_dir))


def duplicate_records_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of retried and resent records."""
    return D.duplicate_records_daily(T.read_records(spark, tables_dir))


def implausible_time_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose event time is missing, NaN or far after the record was sent."""
    return Qy.implausible_times(R.flatten_readings(T.read_records(spark, tables_dir)))


def arrival_delay_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how late readings arrive after they were taken."""
    readings = R.plausible_time(R.flatten_readings(T.read_records(spark, tables_dir)))
    return Qy.arrival_delay(readings)


def file_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how long after its newest reading it arrived."""
    return Qy.file_landing_lag(R.lines_to_readings(T.read_landed_lines(spark, tables_dir)))


def landed_file_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without the second landing of files whose original is present."""
    return Qy.drop_landed_copies(T.read_landed_lines(spark, tables_dir))


def readings_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings published in the device wire format to a folder of records standing in for the topic.

    Lines whose parse gives neither a sensor nor a time are not published. The
    records are read back and their values parsed again, as a consumer would.
    """
    readings = R.lines_to_readings(T.read_landed_lines(spark, tables_dir))
    publishable = readings.where(F.col("sensor_id").isNotNull() | F.col("ts_seconds").isNotNull())
    out = new_run_dir(spark, "readings_topic")
    R.encode_readings(publishable).write.parquet(out)
    records = spark.read.parquet(out)
    return records.select("key", "value", parse_payload(bytes_to_text("value")).alias("p")).select(
        "key", "value", "p.sensor_id", "p.timestamp", "p.temperature", "p.humidity"
    )


def device_fault_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and sensor, readings with device error temperatures or impossible humidity, and their share."""
    readings = R.plausible_time(R.flatten_readings(T.read_records(spark, tables_dir)))
    return Qy.device_faults_daily(readings)
