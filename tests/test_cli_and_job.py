"""The command line runs a job end to end; the topic job fails loudly when the Kafka connector is missing."""

from __future__ import annotations

import os

import pytest

from bandwatch import cli
from bandwatch.jobs import start_topic_alert_job
from bandwatch.plans.stream_queries import delivered_alerts
from bandwatch.sources.tables import read_rules, table_path


def test_cli_lists_and_runs_a_job(spark, sf001, scratch, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "threshold_alerts" in listed and "sensor_alerts_drain" in listed
    out = os.path.join(scratch, "means")
    assert cli.main(["run", "window_means", sf001, out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["window_means"](spark, sf001).count()


def test_service_delivers_to_both_sinks_once(spark, sf001, scratch, capsys):
    rules, state, topic = (os.path.join(scratch, name) for name in ("rules", "state", "topic"))
    read_rules(spark, sf001).coalesce(1).write.option("header", True).option("escape", '"').csv(rules)
    command = ["serve", "--readings", table_path(sf001, "sensor_records"), "--alerts", topic, "--rules", rules,
               "--state", state, "--interval", "1 second", "--until-idle"]
    assert cli.main(command) == 0
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    delivered = delivered_alerts(spark, state, topic)
    columns = ["start", "end", "t_avg", "h_avg", "code", "message"]
    console, published = (delivered.filter(f"sink = '{sink}'").select(*columns) for sink in ("console", "topic"))
    assert len(printed) == console.count() == published.count() > 0
    assert console.exceptAll(published).isEmpty()

    assert cli.main(command) == 0
    assert not [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert delivered_alerts(spark, state, topic).count() == 2 * len(printed)


def test_client_settings_keep_equals_signs(scratch):
    path = os.path.join(scratch, "client.properties")
    with open(path, "w", encoding="utf-8") as f:
        f.write('# made up for this test\nsecurity.protocol = SASL_SSL\n\nsasl.jaas.config=Login required username="a=b";\n')
    assert cli.client_settings(path) == {"security.protocol": "SASL_SSL", "sasl.jaas.config": 'Login required username="a=b";'}


def test_topic_job_needs_the_connector(spark, scratch):
    rules = os.path.join(scratch, "rules.csv")
    with open(rules, "w", encoding="utf-8") as f:
        f.write("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n1,0,40,-999,-999,101,dry\n")
    # Made-up broker address; no connection is attempted without the connector.
    with pytest.raises(Exception, match="(?i)kafka"):
        start_topic_alert_job(spark, "broker.invalid:9092", "readings", "alerts", rules, os.path.join(scratch, "cp"))
