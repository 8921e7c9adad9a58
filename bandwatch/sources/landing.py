"""JSON-lines files that site gateways upload into a landing folder.

The text source gives one row per line; the file's path and modification time
come from the source's hidden ``_metadata`` column, so the same shape
(file_path, file_mtime, value) arrives whether the lines are read from files or
from a table that already holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_file_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("value"),
    )


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*.jsonl") -> DataFrame:
    """All landed lines below ``folder`` as a table."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(folder)
    return _with_file_columns(lines)


def read_landing_stream(
    spark: SparkSession, folder: str, glob: str = "*.jsonl", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed lines as a stream; files are taken oldest modification time first."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return _with_file_columns(reader.text(folder))
