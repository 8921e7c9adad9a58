"""Command line: start the alert service, list the jobs, or run one over a folder of input tables.

    python -m bandwatch serve --brokers broker-1:9092 --client-config /conf/client.properties \\
        --readings building_sensors --alerts building_alerts --rules /conf/alert_rules.csv --state hdfs:///shared/alerts
    python -m bandwatch list
    python -m bandwatch run window_means /data/sensors /data/out/window_means

A run writes the job's rows as Parquet to the output folder. The service prints the backlog's alerts, then publishes
alerts until it is stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bandwatch.jobs import Topics, start_alert_service
from bandwatch.plans import alert_queries, device_queries, model_queries, record_queries, sensor_queries, stream_queries, upsert_queries
from bandwatch.streaming.runs import run_until_idle

JOB_MODULES = (alert_queries, device_queries, record_queries, sensor_queries, stream_queries, upsert_queries, model_queries)


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables_dir) with no other required argument."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                found[name] = fn
    return dict(sorted(found.items()))


def client_settings(path: str) -> dict[str, str]:
    """Kafka client settings from a file of ``name=value`` lines, which keeps logins off the command line."""
    with open(path, encoding="utf-8") as f:
        lines = [line.strip() for line in f]
    return {name.strip(): value.strip() for name, _, value in (x.partition("=") for x in lines if x and x[0] != "#")}


def serve(args: argparse.Namespace) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("bandwatch alerts").getOrCreate()
    security = client_settings(args.client_config) if args.client_config else None
    topics = Topics(args.readings, args.alerts, args.brokers, security, args.max_offsets, args.min_partitions)
    query = start_alert_service(spark, topics, args.rules, args.state, args.interval)
    if args.until_idle:
        run_until_idle(query)
    else:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bandwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its rows as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out")
    service = sub.add_parser("serve", help="print the backlog's alerts, then publish alerts until stopped")
    service.add_argument("--readings", required=True, help="topic of readings; without brokers, Parquet records")
    service.add_argument("--alerts", required=True, help="topic for alerts; without brokers, a folder")
    service.add_argument("--rules", required=True, help="the rule CSV file")
    service.add_argument("--state", required=True, help="shared folder for the checkpoint of each sink")
    service.add_argument("--brokers", help="host:port, separated by commas")
    service.add_argument("--client-config", help="file of name=value lines with Kafka security settings")
    service.add_argument("--interval", default="10 seconds", help="how often to look for new readings")
    service.add_argument("--max-offsets", type=int, help="most records a micro-batch takes")
    service.add_argument("--min-partitions", type=int, help="least number of tasks that read the topic")
    service.add_argument("--until-idle", action="store_true", help="stop once every reading is taken")
    args = parser.parse_args(argv)
    if args.command == "serve":
        serve(args)
        return 0
    found = jobs()
    if args.command == "list":
        for name, fn in found.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'bandwatch list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"bandwatch {args.job}").getOrCreate()
    found[args.job](spark, args.tables_dir).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
