"""Topic options, console output, emission-time laws and landing across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from bandwatch.functions.payload import event_time
from bandwatch.plans.record_queries import write_by_date
from bandwatch.plans import alert_queries as aq
from bandwatch.plans import stream_queries as stq
from bandwatch.sources import kafka
from bandwatch.sources import tables as T


def test_topic_source_and_sink_options():
    # Made-up broker names and login, only to check the option maps.
    security = {"security.protocol": "SASL_SSL", "sasl.mechanism": "PLAIN", "sasl.jaas.config": "made-up"}
    src = kafka.source_options("readings", ["b1:9092", "b2:9092"], security, max_offsets_per_trigger=500, min_partitions=64)
    assert src["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert src["subscribe"] == "readings" and src["startingOffsets"] == "earliest"
    assert src["maxOffsetsPerTrigger"] == "500" and src["minPartitions"] == "64"
    assert src["kafka.security.protocol"] == "SASL_SSL" and src["kafka.sasl.mechanism"] == "PLAIN"
    assert src["failOnDataLoss"] == "true"
    sink = kafka.sink_options("alerts", "b1:9092", security)
    assert sink["topic"] == "alerts" and sink["kafka.bootstrap.servers"] == "b1:9092"
    assert "subscribe" not in sink


def test_drain_prints_exactly_the_stored_alerts(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = stq.sensor_alerts_drain(spark, folder)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith('{"window"')]
    values = [r.value for r in stored.select("value").collect()]
    assert values and sorted(printed) == sorted(values)


def test_emission_time_is_one_run_time(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = aq.alert_emission_time(spark, sf001).select("timestamp").distinct().collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(stamped) == 1 and start - dt.timedelta(seconds=1) <= stamped[0].timestamp <= end
    published = aq.sensor_alerts(spark, sf001)
    assert published.select("timestamp").distinct().count() == 1
    assert published.where(F.col("timestamp") < F.lit(start)).count() == 0


def test_landing_resumes_with_new_records(spark, sf001, scratch):
    records = T.read_records(spark, sf001)
    incoming = os.path.join(scratch, "incoming")
    records.where(F.col("partition") % 2 == 0).write.parquet(os.path.join(incoming, "a"))
    path, cp = os.path.join(scratch, "landed"), os.path.join(scratch, "cp")

    def stream():
        return T.read_records_folder_stream(spark, incoming, records.schema, recursiveFileLookup="true")

    stq.land_records(stream(), path, cp)
    records.where(F.col("partition") % 2 == 1).write.parquet(os.path.join(incoming, "b"))
    stq.land_records(stream(), path, cp)
    stq.land_records(stream(), path, cp)
    landed = stq.read_landed(spark, path, records.schema)
    assert landed.count() == records.count()
    assert landed.select("topic", "partition", "offset").distinct().count() == records.count()
    assert landed.drop("event_date").exceptAll(records).count() == 0


def test_broken_clocks_add_one_date_folder(spark, scratch):
    times = [1748822400.0, 1748908800.0, 1748822400000.0, 1748908800000.0, 1749000000000.0, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "n int, seconds double").select("n", event_time("seconds").alias("event_time"))
    written = write_by_date(rows, f"{scratch}/by_date", "event_time")
    assert written.exceptAll(rows).count() == 0 and written.count() == len(times)
    assert len([f for f in os.listdir(f"{scratch}/by_date") if f.startswith("event_date=")]) == 3
