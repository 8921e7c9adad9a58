"""The alert job as deployed: readings topic in, alert topic out, rules from the CSV file.

This wires the same transforms the table-based jobs use to Kafka: subscribe from
the oldest retained record (optionally capping each micro-batch), parse, window
under the watermark, match the bands loaded from the rule file by header, and
publish each final alert's JSON as an unkeyed record, checking for new input on
a fixed interval. Offsets, watermark and open windows live in the checkpoint, so
a restart resumes where the job stopped; a sink failure ends the query with its
error. Topics need the ``spark-sql-kafka-0-10`` connector for the running Spark
version; without a broker, folders of records stand for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bandwatch.operators.alerts import alert_pipeline
from bandwatch.settings import DEFAULT_SETTINGS, AlertSettings
from bandwatch.sources import kafka
from bandwatch.sources.rules_csv import load_rules_csv, preview_rules
from bandwatch.sources.tables import read_path_stream
from bandwatch.streaming import runs, sinks


@dataclass(frozen=True)
class Topics:
    """Where readings come from and alerts go: topics of ``brokers``, or without brokers two folders of Parquet records."""

    readings: str
    alerts: str
    brokers: Sequence[str] | str | None = None
    security: Mapping[str, str] | None = None
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.brokers:
            return read_path_stream(spark, self.readings)
        return kafka.read_topic_stream(spark, kafka.source_options(
            self.readings, self.brokers, self.security,
            max_offsets_per_trigger=self.max_offsets_per_trigger, min_partitions=self.min_partitions))

    def write(self, alerts: DataFrame, checkpoint: str) -> DataStreamWriter:
        if not self.brokers:
            return sinks.to_folder(alerts, self.alerts, checkpoint)
        writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        return kafka.to_topic(writer, kafka.sink_options(self.alerts, self.brokers, self.security))


def publish_periodically(spark: SparkSession, alerts: DataFrame, topics: Topics, checkpoint: str, interval: str) -> StreamingQuery:
    """Start publishing the alerts' JSON as unkeyed records, looking for new readings every ``interval``."""
    writer = topics.write(alerts.select("value"), checkpoint)
    return runs.start_periodic(writer, interval, spark=spark, partitions=runs.window_state_partitions(spark))


def print_backlog(spark: SparkSession, alerts: DataFrame, folder: str) -> None:
    """Print the JSON of every alert that the stream's present input completes, untruncated, then stop.

    ``folder`` keeps the checkpoint and, under ``alerts``, the printed rows.
    """
    def printer(batch: DataFrame, _batch_id: int) -> None:
        sinks.print_lines(batch, "value")

    writer = (
        alerts.writeStream.outputMode("append")
        .foreachBatch(sinks.each_batch_to(f"{folder}/alerts", also=printer))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    runs.drain(writer, spark=spark, partitions=runs.window_state_partitions(spark))


def start_alert_service(
    spark: SparkSession, topics: Topics, rules_csv: str, state: str, interval: str = "10 seconds", settings: AlertSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Print the rules and the backlog's alerts, then start publishing alerts, and return that query.

    Each sink has its own checkpoint under ``state``, so publishing starts at the oldest record too, and a service
    started again with the same ``state`` delivers only what is new to each sink.
    """
    rules = load_rules_csv(spark, rules_csv)
    preview_rules(rules)
    print_backlog(spark, alert_pipeline(topics.read(spark), rules, settings), f"{state}/console")
    alerts = alert_pipeline(topics.read(spark), rules, settings)
    return publish_periodically(spark, alerts, topics, f"{state}/topic/checkpoint", interval)


def start_topic_alert_job(
    spark: SparkSession,
    brokers: Sequence[str] | str,
    readings_topic: str,
    alerts_topic: str,
    rules_csv: str,
    checkpoint: str,
    security: Mapping[str, str] | None = None,
    interval: str = "10 seconds",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    settings: AlertSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start the long-running alert job alone and return its query (``awaitTermination`` to block on it)."""
    rules = load_rules_csv(spark, rules_csv)
    preview_rules(rules)
    topics = Topics(readings_topic, alerts_topic, brokers, security, max_offsets_per_trigger, min_partitions)
    return publish_periodically(spark, alert_pipeline(topics.read(spark), rules, settings), topics, checkpoint, interval)
