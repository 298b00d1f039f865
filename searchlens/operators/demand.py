"""Daily demand forecast per service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.timecols import date_lit

FORECAST_SCHEMA = "service_name string, forecast_date date, predicted_requests double"


def daily_demand(req: DataFrame) -> DataFrame:
    """Requests per service and day; days without requests have no row."""
    return (req.filter(F.col("service_name").isNotNull())
               .groupBy("service_name", F.to_date("event_timestamp").alias("usage_date"))
               .agg(F.count(F.lit(1)).alias("requests")))


def forecast_demand(daily: DataFrame, start: date, days: int, recent_weeks: int = 4) -> DataFrame:
    """Expected requests per service for ``days`` days from ``start``, learned
    from the days before it only.

    A service's level is its daily mean over the last ``recent_weeks`` whole
    weeks, which follows growth; the weekday pattern is shared by all
    services, since single ones may be too small to show it. Whole weeks hold
    every weekday equally often, and days without requests count as 0. With
    less than a week of history the level is the mean and there is no pattern.
    """
    spark = daily.sparkSession
    history = daily.filter(F.col("usage_date") < date_lit(start))
    first = history.agg(F.min("usage_date")).first()[0]
    if first is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    known = (start - first).days
    weeks = known // 7
    span = 7 * min(weeks, recent_weeks) or known
    recent = F.when(F.col("usage_date") >= date_lit(start - timedelta(days=span)), F.col("requests")).otherwise(0)
    level = history.groupBy("service_name").agg((F.sum(recent) / span).alias("_level"))
    ahead = spark.range(days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("forecast_date"))
    ahead = ahead.withColumn("_weekday", F.weekday("forecast_date"))
    whole = history.filter(F.col("usage_date") >= date_lit(start - timedelta(days=7 * weeks)))
    per_weekday = whole.groupBy(F.weekday("usage_date").alias("_weekday")).agg(F.sum("requests").alias("_n"))
    total = whole.agg(F.sum("requests").alias("_all"))
    # One row per day ahead: bounded by the horizon, so broadcast.
    calendar = ahead.join(per_weekday, "_weekday", "left").join(F.broadcast(total))
    share = F.when(F.col("_all") > 0, 7 * F.coalesce("_n", F.lit(0)) / F.col("_all")).otherwise(1.0)
    calendar = calendar.select("forecast_date", share.alias("_share"))
    return level.join(F.broadcast(calendar)).select("service_name", "forecast_date",
                                                    (F.col("_level") * F.col("_share")).alias("predicted_requests"))
