"""SLA compliance, volume anomalies, baselines and the volume forecast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlens.functions.numeric import pct, ratio_round, round_away
from searchlens.functions.timecols import date_lit, day_of_week0, hour_start, month_start_date, to_date, to_datetime
from searchlens.operators.parse import DEFAULT_AS_OF, is_request, time_window
from searchlens.operators.scalar import attach_scalar
from searchlens.operators.stats import finish_latency, is_error, latency_aggs


def latest_snapshot(df: DataFrame, column: str = "snapshot_at") -> DataFrame:
    """Rows of the newest snapshot (a one-row maximum joined back)."""
    newest = df.agg(F.max(column).alias("_newest"))
    return attach_scalar(df, newest, "inner").filter(F.col(column) == F.col("_newest")).drop("_newest")


def sla_compliance(req: DataFrame, slas: DataFrame, as_of=DEFAULT_AS_OF,
                   lookback: timedelta = timedelta(hours=1), breaches_only: bool = False) -> DataFrame:
    """Last hour's p95, p99 and error rate per service, checked against each
    SLA row of the newest snapshot. A service without traffic or an unknown
    metric has no value and reads COMPLIANT."""
    end = to_datetime(as_of)
    rows = time_window(req, "event_timestamp", end - lookback, end)
    p = {"p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    measured = finish_latency(
        rows.groupBy("service_name").agg(F.count(F.lit(1)).alias("_n"), *latency_aggs(p),
                                         F.count_if(is_error()).alias("_e")), p, mean=None)
    measured = measured.withColumn("error_rate_pct", pct(F.col("_e"), F.col("_n"))).drop("_n", "_e")
    current = latest_snapshot(slas)
    metric = F.col("sla_metric")
    value = (F.when(metric == "p95_latency_ms", F.col("p95_latency_ms"))
              .when(metric == "p99_latency_ms", F.col("p99_latency_ms"))
              .when(metric == "error_rate_pct", F.col("error_rate_pct")))
    out = (current.join(measured, "service_name", "left")
                  .select("service_name", "sla_metric", "threshold_value", "severity", value.alias("current_value"))
                  .withColumn("sla_status", F.when(F.col("current_value") > F.col("threshold_value"), "BREACHED")
                              .otherwise("COMPLIANT")))
    return out.filter(F.col("sla_status") == "BREACHED") if breaches_only else out


def sla_attainment(req: DataFrame, slas: DataFrame) -> DataFrame:
    """Per service, metric and month: the hours with requests, those that
    broke the threshold in force when the hour began, and the share kept.

    A snapshot is in force until the next one. Of several thresholds for one
    service and metric the lowest counts.
    """
    p = {"p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    hours = finish_latency(
        req.groupBy("service_name", hour_start(F.col("event_timestamp")).alias("_hour"))
           .agg(F.count(F.lit(1)).alias("_n"), *latency_aggs(p), F.count_if(is_error()).alias("_e")), p, mean=None)
    measured = (hours.withColumn("error_rate_pct", pct(F.col("_e"), F.col("_n")))
                     .unpivot(["service_name", "_hour"], [*p, "error_rate_pct"], "sla_metric", "_value"))
    # One row per snapshot of the configuration.
    periods = slas.select("snapshot_at").distinct().withColumn("_until", F.lead("snapshot_at")
                                                               .over(Window.orderBy("snapshot_at")))
    thresholds = (slas.groupBy("snapshot_at", "service_name", "sla_metric")
                      .agg(F.min("threshold_value").alias("_threshold")).join(periods, "snapshot_at"))
    in_force = (F.col("_hour") >= F.col("snapshot_at")) & (F.col("_until").isNull() | (F.col("_hour") < F.col("_until")))
    judged = measured.join(thresholds, ["service_name", "sla_metric"]).filter(in_force)
    out = (judged.groupBy("service_name", "sla_metric", month_start_date(F.to_date("_hour")).alias("usage_month"))
                 .agg(F.count("_value").alias("measured_hours"),
                      F.count_if(F.col("_value") > F.col("_threshold")).alias("breached_hours")))
    kept = F.col("measured_hours") - F.col("breached_hours")
    return out.filter("measured_hours > 0").withColumn("attainment_pct", pct(kept, F.col("measured_hours")))


def volume_anomalies(req: DataFrame, as_of=DEFAULT_AS_OF, baseline_days: int = 30,
                     current: timedelta = timedelta(hours=1)) -> DataFrame:
    """Last hour's volume per service and hour of day against the mean and
    sample deviation of that service's hourly counts at that hour of day.

    Hours without traffic are absent from the baseline. An ``as_of`` that is
    not on the hour splits the current hour over two clock hours.
    """
    end = to_datetime(as_of)
    ts = F.col("event_timestamp")
    base_rows = time_window(req, "event_timestamp", end - timedelta(days=baseline_days), end - current)
    hourly = base_rows.groupBy("service_name", hour_start(ts).alias("_h")).agg(F.count(F.lit(1)).alias("_c"))
    baseline = (hourly.groupBy("service_name", F.hour("_h").alias("hour_of_day"))
                      .agg(F.avg("_c").alias("avg_volume"), F.stddev_samp("_c").alias("stddev_volume")))
    now = (time_window(req, "event_timestamp", end - current, end)
           .groupBy("service_name", F.hour(ts).alias("hour_of_day")).agg(F.count(F.lit(1)).alias("current_volume")))
    keys = (now["service_name"].eqNullSafe(baseline["service_name"])) & (now["hour_of_day"] == baseline["hour_of_day"])
    joined = now.join(baseline, keys, "left").select(now["service_name"], now["hour_of_day"], "current_volume",
                                                     "avg_volume", "stddev_volume")
    sd = F.col("stddev_volume")
    gap = F.abs(F.col("current_volume") - F.col("avg_volume"))
    status = (F.when(sd.isNull() | (sd == 0), "INSUFFICIENT_DATA").when(gap > 3 * sd, "ANOMALY")
               .when(gap > 2 * sd, "WARNING").otherwise("NORMAL"))
    return joined.withColumn("anomaly_status", status)


def volume_baseline(raw: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Typical hourly request volume per weekday (Sunday 0) and hour, from
    ``days`` ago to one day ago, with a spike threshold of mean + 3 sigma."""
    end = to_datetime(as_of)
    rows = time_window(raw, "timestamp", end - timedelta(days=days), end - timedelta(days=1)).filter(is_request())
    hourly = rows.groupBy(hour_start(F.col("timestamp")).alias("_h")).agg(F.count(F.lit(1)).alias("_c"))
    agg = (hourly.groupBy(day_of_week0(F.to_date("_h")).alias("dow"), F.hour("_h").alias("hr"))
                 .agg(F.sum("_c").alias("_s"), F.count("_c").alias("_n"), F.avg("_c").alias("_m"),
                      F.stddev_samp("_c").alias("_sd")))
    spike = F.col("_m") + 3 * F.coalesce(F.col("_sd"), F.lit(0.0))
    return agg.select(F.col("dow").cast("int"), F.col("hr").cast("int"),
                      ratio_round(F.col("_s"), F.col("_n"), 0).alias("avg_requests"),
                      round_away(F.col("_sd"), 0).alias("stddev_requests"),
                      round_away(spike, 0).alias("spike_threshold"))


def volume_forecast(req: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, credit_per_request: float = 0.001,
                    dollars_per_credit: float = 3.00) -> DataFrame:
    """Least-squares line through the daily counts (days without requests
    skipped, partial first day kept), projected over the next ``days`` days.
    Fewer than two counted days gives NULL figures."""
    daily = req.groupBy(F.to_date("event_timestamp").alias("_d")).agg(F.count(F.lit(1)).alias("_y"))
    first = daily.agg(F.min("_d").alias("_first"))
    pts = attach_scalar(daily, first).withColumn("_x", F.datediff("_d", "_first").cast("double"))
    fit = pts.groupBy("_first").agg(F.regr_slope(F.col("_y").cast("double"), "_x").alias("_b"),
                                    F.regr_intercept(F.col("_y").cast("double"), "_x").alias("_a"),
                                    F.count(F.lit(1)).alias("_n"))
    base = date_lit(to_date(to_datetime(as_of)))
    horizon = (req.sparkSession.range(1, days + 1).select(F.date_add(base, F.col("id").cast("int")).alias("forecast_date")))
    x = F.datediff("forecast_date", "_first").cast("double")
    raw_pred = F.col("_a") + F.col("_b") * x
    pred = F.when(F.col("_n") >= 2, F.greatest(F.lit(0.0), raw_pred))
    out = attach_scalar(horizon, fit).withColumn("predicted_daily_requests", pred)
    credits = F.col("predicted_daily_requests") * credit_per_request
    return out.select("forecast_date", "predicted_daily_requests", credits.alias("predicted_daily_credits"),
                      (credits * dollars_per_credit).alias("predicted_daily_cost_usd"))
