"""Embedding columns as clean numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or empty, every component finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) in double precision, for the rows whose vector is usable."""
    wide = F.col(vector).cast("array<double>")
    return rows.filter(usable(wide)).select(F.col(key).cast("long").alias("id"), wide.alias("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return np.stack(vectors.to_list()).astype(float)
