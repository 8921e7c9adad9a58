"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """All of ``rows`` if they number ``limit`` at most, else about nine tenths of ``limit``, chosen by a hash of ``key``.

    The choice depends on the key alone, so reruns and recomputed tasks take the same rows.
    """
    n = rows.count()
    if n <= limit:
        return rows
    cut = int(0.9 * limit / n * 2**31)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(2**31)) < cut)
