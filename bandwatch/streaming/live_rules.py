"""The alert stream under rules that may be edited while it runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.operators.bands import match_bands, rule_bands
from bandwatch.operators.readings import flatten_readings
from bandwatch.operators.windows import window_means
from bandwatch.streaming.sinks import each_batch_to


def alerts_under_current_rules(records: DataFrame, load_rules: Callable[[], DataFrame], out: str, checkpoint: str) -> DataStreamWriter:
    """The alert job whose rules are read anew for every micro-batch, so an edited rule file counts from the next one on.

    A window is matched once, when it is emitted, by the rules as they then are; alerts already written stay. Only the
    window means are stateful, so neither the checkpoint nor open windows depend on the rules. Alerts land in
    ``out/batch=<id>``, and a micro-batch that is repeated after a failure replaces its own folder.
    """
    write = each_batch_to(out)
    means = window_means(flatten_readings(records))
    return means.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda closed, batch: write(match_bands(closed, rule_bands(load_rules())), batch))
