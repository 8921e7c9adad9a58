"""Reading the job's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS_TABLE = "sensor_records"
LANDED_TABLE = "reading_files"
RULES_TABLE = "alert_rules"
DEVICES_TABLE = "devices"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with the Kafka source envelope (key, value, topic, partition, offset, timestamp, timestampType)."""
    return read_table(spark, tables_dir, RECORDS_TABLE)


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON lines: file_path, file_mtime, value."""
    return read_table(spark, tables_dir, LANDED_TABLE)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table as the CSV reader returns it: seven nullable text columns."""
    return read_table(spark, tables_dir, RULES_TABLE)


def read_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device registry: sensor_id (no name twice), site, room, low_battery_volts."""
    return read_table(spark, tables_dir, DEVICES_TABLE)


def read_records_stream(spark: SparkSession, tables_dir: str, table: str = RECORDS_TABLE, **options: str) -> DataFrame:
    """The records table, or another one, as a file stream, read from its first file on."""
    return read_path_stream(spark, table_path(tables_dir, table), **options)


def read_path_stream(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """The Parquet rows at ``location`` as a file stream, read from the first file on.

    A folder of part files is watched itself. For a single file, the folder around it is
    watched and the file picked out by name. Extra options (for example
    ``maxFilesPerTrigger``) pass through.
    """
    schema = spark.read.parquet(location).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_records_folder_stream(spark, location, schema, **options)
    return read_records_folder_stream(spark, path.getParent().toString(), schema, pathGlobFilter=path.getName(), **options)


def read_records_folder_stream(spark: SparkSession, folder: str, schema, **options: str) -> DataFrame:
    """Records delivered as Parquet files into ``folder``, as a stream; files are taken oldest first.

    ``maxFilesPerTrigger`` caps each micro-batch at that many files, the file
    counterpart of a topic's ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)
