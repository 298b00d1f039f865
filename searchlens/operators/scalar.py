"""Attaching one-row results (the scalar subqueries of the reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_scalar_key"


def attach_scalar(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Append the columns of a one-row frame to every row of ``df``.

    ``one_row`` must be a global aggregate (or otherwise hold at most one
    row), so broadcasting it is always safe.
    """
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY, how).drop(_KEY)
