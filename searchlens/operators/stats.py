"""Shared aggregate building blocks: latency statistics and error counts.

Percentiles are exact and linearly interpolated (``percentile``), computed
for several fractions in one buffer. The buffer holds one entry per distinct
latency in a group, and latencies are whole milliseconds, so it stays small
at any row count and merges map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.numeric import pct, ratio_round, round_away

LATENCY = "response_time_ms"
STATUS = "status_code"


def is_error(status: Column | None = None) -> Column:
    """Status other than 200. A NULL status is not an error; the default
    -1 of the request view is."""
    status = F.col(STATUS) if status is None else status
    return status != 200


def latency_aggs(percentiles: dict[str, float], latency: str = LATENCY) -> list[Column]:
    """Aggregates for a mean and named percentiles of ``latency``.

    Intermediate columns start with ``_``; :func:`finish_latency` turns them
    into the rounded outputs.
    """
    aggs = [F.sum(latency).alias("_lat_sum"), F.count(latency).alias("_lat_n")]
    if percentiles:
        aggs.append(F.percentile(F.col(latency), list(percentiles.values())).alias("_lat_p"))
    return aggs


def finish_latency(df: DataFrame, percentiles: dict[str, float], mean: str | None = "avg_latency_ms",
                   digits: int | None = 2) -> DataFrame:
    """Replace the ``_lat_*`` intermediates by the rounded outputs."""
    cols = []
    if mean:
        if digits is None:
            cols.append((F.col("_lat_sum") / F.col("_lat_n")).alias(mean))
        else:
            cols.append(ratio_round(F.col("_lat_sum"), F.col("_lat_n"), digits).alias(mean))
    for i, name in enumerate(percentiles):
        value = F.col("_lat_p").getItem(i)
        cols.append((round_away(value, digits) if digits is not None else value).alias(name))
    keep = [c for c in df.columns if not c.startswith("_lat_")]
    return df.select(*keep, *cols)


def error_rate(errors: str = "error_count", total: str = "request_count", digits: int = 2) -> Column:
    return pct(F.col(errors), F.col(total), digits)
