"""The alert job and its companions on Structured Streaming.

Each job reads the records table as a file stream from its first record (a
deployment reads the readings topic instead, see ``bandwatch.sources.kafka``),
runs under the job's watermark, and returns what its sink holds, read back as a
table. Windows are emitted once, when the watermark (10 s behind the latest
event time) reaches their end; windows still open when the input runs out stay
in the checkpointed state.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from bandwatch.functions.alert_json import parse_alert_value
from bandwatch.functions.payload import bytes_to_text, parse_payload
from bandwatch.functions.timeparts import layout_date, utc_date
from bandwatch.jobs import print_backlog
from bandwatch.operators import alerts as A
from bandwatch.operators import readings as R
from bandwatch.operators import sensors as S
from bandwatch.operators import windows as W
from bandwatch.plans import upsert_queries as UQ
from bandwatch.session import new_run_dir, read_written
from bandwatch.sources import tables as T
from bandwatch.sources.rules_csv import preview_rules
from bandwatch.operators.bands import bands_for_join, rule_bands
from bandwatch.settings import READINGS_TOPIC
from bandwatch.streaming import runs, sinks
from bandwatch.streaming.stateful import OPEN_EPISODE_SCHEMA, drop_retries, episode_state, episodes, quarantine_late, with_open_windows


def _stream(spark: SparkSession, tables_dir: str, **options: str) -> DataFrame:
    return T.read_records_stream(spark, tables_dir, **options)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A sink folder read as a table with the schema of the stream that filled it."""
    return read_written(spark, path, like.schema).select(*like.columns)


def sensor_alerts_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job as a stream that drains the backlog: prints each final alert's JSON untruncated, then stops.

    The rule table is shown once at start. Each micro-batch's alerts are stored
    and printed from the same cached batch, so the rows returned are the lines printed.
    """
    rules = T.read_rules(spark, tables_dir)
    preview_rules(rules)
    alerts = A.alert_pipeline(_stream(spark, tables_dir), rules)
    run = new_run_dir(spark, "sensor_alerts_drain")
    print_backlog(spark, alerts, run)
    return _read_back(spark, f"{run}/alerts", alerts)


def published_alerts(spark: SparkSession, topic_folder: str) -> DataFrame:
    """Alert records read back from a topic folder and parsed: the alert columns plus value."""
    records = read_written(spark, topic_folder, "value STRING")
    return records.select(parse_alert_value("value").alias("a"), "value").select("a.*", "value")


def delivered_alerts(spark: SparkSession, state: str, alerts_folder: str) -> DataFrame:
    """Every alert that the alert service delivered, by sink: what it printed, and what the topic folder holds."""
    topic = published_alerts(spark, alerts_folder)
    printed = read_written(spark, f"{state}/console/alerts", topic.schema).select(*topic.columns)
    return printed.select(F.lit("console").alias("sink"), "*").unionByName(topic.select(F.lit("topic").alias("sink"), "*"))


def sensor_alerts_topic_stream(spark: SparkSession, tables_dir: str, interval: str = "10 seconds") -> DataFrame:
    """The long-running job: checks for new records every ``interval`` and publishes final alerts as unkeyed records.

    Without a broker the alert topic is a folder of records; with one, point the
    writer at it with ``bandwatch.sources.kafka.to_topic``. The query runs until
    it is idle and is then stopped; a sink failure ends it with that error.
    """
    rules = T.read_rules(spark, tables_dir)
    alerts = A.alert_pipeline(_stream(spark, tables_dir), rules)
    run = new_run_dir(spark, "sensor_alerts_topic_stream")
    writer = sinks.to_folder(alerts.select("value"), f"{run}/topic", f"{run}/checkpoint")
    runs.run_until_idle(runs.start_periodic(writer, interval, spark=spark, partitions=runs.window_state_partitions(spark)))
    return published_alerts(spark, f"{run}/topic")


def closed_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window means emitted by the stream once final; open windows stay in checkpointed state."""
    means = W.window_means(R.flatten_readings(_stream(spark, tables_dir)))
    run = new_run_dir(spark, "closed_window_means")
    runs.drain(sinks.to_folder(means, f"{run}/means", f"{run}/checkpoint"), spark=spark, partitions=runs.window_state_partitions(spark))
    return _read_back(spark, f"{run}/means", means)


def land_records(records: DataFrame, path: str, checkpoint: str) -> None:
    """Land raw records unchanged, laid out by the UTC date of their record time, exactly once each."""
    landed = records.withColumn("event_date", utc_date("timestamp"))
    runs.drain(sinks.to_folder(landed, path, checkpoint, partition_by=["event_date"]))


def read_landed(spark: SparkSession, path: str, records_schema: StructType) -> DataFrame:
    schema = StructType(records_schema.fields + [StructField("event_date", DateType())])
    return read_written(spark, path, schema)


def records_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records landed into a table by record date; a restart on the checkpoint lands nothing twice."""
    run = new_run_dir(spark, "records_land")
    records = _stream(spark, tables_dir)
    land_records(records, f"{run}/records", f"{run}/checkpoint")
    # A second run on the same checkpoint resumes after the last landed offset.
    land_records(_stream(spark, tables_dir), f"{run}/records", f"{run}/checkpoint")
    return read_landed(spark, f"{run}/records", records.schema)


def publish_landed_lines(lines: DataFrame, folder: str, checkpoint: str, topic: str = READINGS_TOPIC) -> None:
    """Publish landed JSON lines, a stream over Parquet files, to a folder of topic records.

    A record's key follows from the file and row that its line was read from, so a line delivered again after a failure
    keeps its key. Lines that give neither a sensor nor a time are left out.
    """
    place = F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string")).alias("place")
    p = parse_payload(F.col("value"))
    readings = lines.select(place, p.alias("p")).select("place", "p.sensor_id", F.col("p.timestamp").alias("ts_seconds"), "p.temperature", "p.humidity")
    readings = readings.where(F.col("sensor_id").isNotNull() | F.col("ts_seconds").isNotNull())
    runs.drain(sinks.to_folder(R.encode_readings(readings, F.col("place")).select(F.lit(topic).alias("topic"), "key", "value"), folder, checkpoint))


def landed_readings_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway lines published to the readings topic as they land, in the devices' wire format.

    The job is stopped and started again on its checkpoint, which publishes nothing twice. Records are read back and
    parsed as the alert job would.
    """
    run = new_run_dir(spark, "landed_readings_topic_stream")
    for _ in range(2):
        publish_landed_lines(T.read_records_stream(spark, tables_dir, T.LANDED_TABLE), f"{run}/topic", f"{run}/checkpoint")
    records = read_written(spark, f"{run}/topic", "topic STRING, key BINARY, value BINARY")
    return records.select("topic", "key", "value", parse_payload(bytes_to_text("value")).alias("p")).select("topic", "key", "value", "p.*")


def per_sensor_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's own sliding means tested against the rules, emitted once the window is final."""
    readings = R.flatten_readings(_stream(spark, tables_dir))
    alerts = A.sensor_alerts(readings, T.read_rules(spark, tables_dir))
    run = new_run_dir(spark, "per_sensor_alerts_stream")
    runs.drain(sinks.to_folder(alerts, f"{run}/alerts", f"{run}/checkpoint"))
    return _read_back(spark, f"{run}/alerts", alerts)


def hourly_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor hourly summaries, each hour emitted once when final, written laid out by date."""
    rollup = S.hourly_rollup(R.flatten_readings(_stream(spark, tables_dir)))
    dated = rollup.withColumn("date", layout_date("hour"))
    run = new_run_dir(spark, "hourly_rollup_stream")
    runs.drain(sinks.to_folder(dated, f"{run}/rollup", f"{run}/checkpoint", partition_by=["date"]))
    return _read_back(spark, f"{run}/rollup", rollup)


def time_guarded_alerts_stream(spark: SparkSession, tables_dir: str, max_ahead_seconds: int = 3600) -> DataFrame:
    """The alert stream with readings of impossible time set aside before they can move the watermark.

    Readings with no event time, or one more than ``max_ahead_seconds`` after
    their record was sent, go to a side table by a query of their own; only the
    others reach the windows, so the watermark follows real time.
    """
    readings = R.flatten_readings(_stream(spark, tables_dir))
    rules = T.read_rules(spark, tables_dir)
    run = new_run_dir(spark, "time_guarded_alerts_stream")
    aside = R.implausible_time(readings, max_ahead_seconds)
    runs.drain(sinks.to_folder(aside, f"{run}/impossible_times", f"{run}/checkpoint_aside"))
    alerts = A.threshold_alerts(R.plausible_time(readings, max_ahead_seconds), rules)
    runs.drain(sinks.to_folder(alerts, f"{run}/alerts", f"{run}/checkpoint"), spark=spark, partitions=runs.window_state_partitions(spark))
    return _read_back(spark, f"{run}/alerts", alerts)


def sensor_latest_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's latest reading kept current by merging every micro-batch into the table.

    Micro-batch ``n`` writes table version ``n + 1`` from the newest version
    below it, so a batch replayed after a restart rewrites the same version.
    """
    run = new_run_dir(spark, "sensor_latest_stream")
    table = UQ.sensor_latest_table(f"{run}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        UQ.merge_sensor_latest(table, batch, version=batch_id + 1)

    readings = R.flatten_readings(_stream(spark, tables_dir))
    runs.drain(readings.writeStream.foreachBatch(merge).option("checkpointLocation", f"{run}/checkpoint"))
    return table.read(spark)


def drain_alerts(records: DataFrame, rules: DataFrame, out: str, checkpoint: str, run: int = 1):
    """One run of the alert job over what ``records`` holds now, resuming from ``checkpoint``.

    Each micro-batch's final alerts land in ``out/batch=<id>`` with a ``run``
    column; a batch replayed after a failure overwrites its own folder, so no
    alert is stored twice. Offsets, the watermark and open windows carry over to
    the next run on the same checkpoint.
    """
    alerts = A.threshold_alerts(R.flatten_readings(records), rules).withColumn("run", F.lit(run))
    writer = alerts.writeStream.outputMode("append").foreachBatch(sinks.each_batch_to(out)).option(
        "checkpointLocation", checkpoint
    )
    return runs.drain(writer, spark=records.sparkSession, partitions=runs.window_state_partitions(records.sparkSession))


def read_alert_batches(spark: SparkSession, out: str) -> DataFrame:
    schema = "start TIMESTAMP, `end` TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE, code STRING, message STRING, run INT"
    return read_written(spark, out, schema).select("start", "end", "t_avg", "h_avg", "code", "message", "run")


def drain_window_means(records: DataFrame, out: str, checkpoint: str):
    """One run of the window means with admitted-reading counts; windows are emitted once, when final.

    Input for a window the watermark has already closed is dropped from that
    window (it may still count in its other one) and the state of closed
    windows is freed.
    """
    means = W.window_means_counted(R.flatten_readings(records))
    return runs.drain(sinks.to_folder(means, out, checkpoint), spark=records.sparkSession, partitions=runs.window_state_partitions(records.sparkSession))


def replay_alerts(records: DataFrame, rules: DataFrame, out: str, checkpoint: str):
    """The alert job over a replayed stream; each micro-batch's alerts land with their ``batch`` id."""
    alerts = A.alert_pipeline(records, rules)
    writer = alerts.writeStream.outputMode("append").foreachBatch(sinks.each_batch_to(out)).option(
        "checkpointLocation", checkpoint
    )
    return runs.drain(writer, spark=records.sparkSession, partitions=runs.window_state_partitions(records.sparkSession))


def landed_alerts_stream(lines: DataFrame, rules: DataFrame, out: str, checkpoint: str):
    """The alert job over landed JSON lines read as a stream (see ``sources.landing.read_landing_stream``).

    Read one file per micro-batch in landing order, a late file meets the
    watermark the files before it have moved. As always in Spark, a micro-batch
    drops input for the windows closed by the watermark of the micro-batch
    before it, so with back-to-back batches the dropping trails by one file.
    """
    alerts = A.threshold_alerts(R.lines_to_readings(lines), rules)
    return runs.drain(sinks.to_folder(alerts, out, checkpoint), spark=lines.sparkSession, partitions=runs.window_state_partitions(lines.sparkSession))


def _each_batch(df: DataFrame, fn, checkpoint: str, partitions: int | None = None, mode: str = "append"):
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return runs.drain(writer, spark=df.sparkSession, partitions=partitions)


def records_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record stream without producer retries: of records repeating a key and value, the first is kept.

    Resends (the same value under a new key) and records without a key pass
    through. The seen (key, digest, record time) entries are the state; a batch
    consults only entries from its own record-time span.
    """
    run = new_run_dir(spark, "records_dedup_stream")
    records = _stream(spark, tables_dir)
    _each_batch(records, drop_retries(f"{run}/records", f"{run}/seen"), f"{run}/checkpoint")
    return read_written(spark, f"{run}/records", records.schema).select(*records.columns)


def drain_late_quarantine(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """One run of the capture of late readings over what ``records`` holds now; returns the capture so far.

    Runs beside the alert stream over the same source and trigger, and counts the same windows, so Spark drops the same
    readings in both. Each captured reading carries ``late_windows`` (1: it still counts in its later window, 2: it counts
    nowhere).
    """
    readings = R.flatten_readings(records)
    spark = readings.sparkSession
    _each_batch(with_open_windows(readings), quarantine_late(out), checkpoint, runs.window_state_partitions(spark), mode="update")
    schema = StructType(readings.schema.fields + [StructField("late_windows", IntegerType())])
    return read_written(spark, out, schema).select(*schema.fieldNames())


def alert_episodes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert episodes as the stream runs: each written once, when it ends; those still open are listed last.

    Columns: code, message, first_start, last_end, windows, peak, and status
    ('closed' or 'open').
    """
    run = new_run_dir(spark, "alert_episodes_stream")
    means = W.window_means(R.flatten_readings(_stream(spark, tables_dir)))
    bands = bands_for_join(rule_bands(T.read_rules(spark, tables_dir)))
    _each_batch(means, episodes(f"{run}/closed", f"{run}/open", bands), f"{run}/checkpoint", runs.window_state_partitions(spark))
    cols = ["code", "message", "first_start", "last_end", "windows", "peak"]
    closed = read_written(spark, f"{run}/closed", OPEN_EPISODE_SCHEMA).select(*cols, F.lit("closed").alias("status"))
    still_open = episode_state(spark, f"{run}/open").where(F.col("code").isNotNull()).select(*cols, F.lit("open").alias("status"))
    return closed.unionByName(still_open)
