"""The windows that a stopped alert job still holds open, read from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per window open in ``checkpoint``, which a restart would go on from: start, end and what it has added up so far.

    ``t_sum`` and ``t_count`` are the sum and number of its temperatures, ``h_sum`` and ``h_count`` those of its
    humidities, so ``t_sum / t_count`` is the mean it would have if it closed now. Reading changes nothing in the
    checkpoint. The query must keep building-wide window means, as the alert job does.
    """
    state = spark.read.format("statestore").load(checkpoint)
    sums = F.col("value").cast("struct<t_sum:double,t_count:bigint,h_sum:double,h_count:bigint>")
    whole = lambda c: F.coalesce(F.col(f"sums.{c}"), F.lit(0)).cast("long").alias(c)
    return state.select("key.window", sums.alias("sums")).select(
        "window.start", "window.end", *(whole(c) for c in ("t_sum", "t_count", "h_sum", "h_count")))
