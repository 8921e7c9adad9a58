"""Alert episodes: unbroken runs of alerting windows of one rule.

A rule that keeps firing repeats every slide; an episode merges such a run into
one row. Alerts are first collapsed to one per (window start, code, message), so
repeated rule rows do not lengthen episodes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.functions.timeparts import floor_div
from bandwatch.settings import CODE_METRICS, DEFAULT_WINDOWS, METRIC_MEANS, WindowSpec


def _peak_value(code_metrics: Mapping[str, str]):
    expr = None
    for code, metric in code_metrics.items():
        v = F.col(METRIC_MEANS[metric])
        expr = F.when(F.col("code") == code, v) if expr is None else expr.when(F.col("code") == code, v)
    return expr


def alert_episodes(alerts: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, code_metrics: Mapping[str, str] = CODE_METRICS) -> DataFrame:
    """code, message, first_start, last_end, windows, peak (the greatest tested mean in the run).

    Consecutive windows of a rule are one slide apart, so ``slot - row_number`` is
    constant along a run and identifies it. The per-rule window sorts alerts, not
    readings: at most one row per rule per slide.
    """
    slide_us = spec.slide_seconds * 1_000_000
    one = alerts.groupBy("start", "code", "message").agg(
        F.max("end").alias("end"), F.max("t_avg").alias("t_avg"), F.max("h_avg").alias("h_avg")
    )
    slot = floor_div(F.unix_micros("start"), slide_us)
    rn = F.row_number().over(Window.partitionBy("code", "message").orderBy("start"))
    runs = one.select("*", (slot - rn).alias("_run"), _peak_value(code_metrics).alias("_peak"))
    return runs.groupBy("code", "message", "_run").agg(
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("_peak").alias("peak"),
    ).drop("_run")
