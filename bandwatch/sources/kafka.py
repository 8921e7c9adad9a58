"""Kafka topics as sources and sinks.

Connection settings (brokers, security protocol, SASL mechanism and login) always
come from the caller and are passed straight to the Kafka client; they are never
logged or stored by this package. Running these needs the
``spark-sql-kafka-0-10`` connector matching the Spark version on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def client_options(brokers: Sequence[str] | str, security: Mapping[str, str] | None = None) -> dict[str, str]:
    """``kafka.*`` options for a broker list and optional security settings.

    ``security`` keys are Kafka client settings such as ``security.protocol``,
    ``sasl.mechanism`` or ``sasl.jaas.config``; they are prefixed with ``kafka.``.
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    opts = {"kafka.bootstrap.servers": servers}
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def source_options(
    topic: str,
    brokers: Sequence[str] | str,
    security: Mapping[str, str] | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options subscribing to one topic from the oldest retained record.

    ``max_offsets_per_trigger`` caps a micro-batch (the job's historical intake cap is
    500 records); ``min_partitions`` splits large topic partitions across more tasks.
    """
    opts = client_options(brokers, security)
    opts["subscribe"] = topic
    opts["startingOffsets"] = starting_offsets
    opts["failOnDataLoss"] = "true" if fail_on_data_loss else "false"
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions is not None:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def read_topic_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """The topic as a stream of records: key, value, topic, partition, offset, timestamp, timestampType."""
    return spark.readStream.format("kafka").options(**options).load()


def sink_options(topic: str, brokers: Sequence[str] | str, security: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = client_options(brokers, security)
    opts["topic"] = topic
    return opts


def to_topic(writer: DataStreamWriter, options: Mapping[str, str]) -> DataStreamWriter:
    """Point a stream writer of ``value`` (and optional ``key``) columns at a topic."""
    return writer.format("kafka").options(**options)


def write_topic_batch(df: DataFrame, options: Mapping[str, str]) -> None:
    """Publish a table of ``value`` (and optional ``key``) columns to a topic."""
    df.write.format("kafka").options(**options).save()
