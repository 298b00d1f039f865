"""Alert rules replayed over a range of evaluation ticks.

A rule returns its firings as ``(alert_name, evaluated_at, alert_key,
observed, threshold)``, one row per tick (and key) where it fires. Ticks are
``start + k * step`` for k = 0..K, with ``end`` the last tick.

Each rule assigns rows (or small pre-aggregated buckets) to the ticks whose
look-back window contains them, with ``sequence`` + ``explode`` over the
few ticks involved, and then aggregates per tick. No loop runs on the
driver and no window function orders the raw rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlens.functions.timecols import (day_of_week0, epoch_micros, epoch_seconds, from_epoch_seconds, ntz,
                                           to_datetime)
from searchlens.operators.parse import is_request
from searchlens.operators.quality import minute_counts
from searchlens.operators.health import is_stale

ALERT_COLUMNS = ["alert_name", "evaluated_at", "alert_key", "observed", "threshold"]
REPLAY_START = "2025-01-01 00:00:00"
REPLAY_END = "2025-04-01 00:00:00"


class Ticks:
    """Evaluation times ``start, start + step, ..., end``."""

    def __init__(self, start=REPLAY_START, end=REPLAY_END, step: timedelta = timedelta(minutes=5)):
        self.start = to_datetime(start)
        self.end = to_datetime(end)
        self.step = int(step.total_seconds())
        self.last = int((self.end - self.start).total_seconds()) // self.step
        self.start_s = int((self.start - to_datetime("1970-01-01 00:00:00")).total_seconds())

    def at(self, k: Column) -> Column:
        """The time of tick index ``k``."""
        return from_epoch_seconds(F.lit(self.start_s) + k.cast("long") * self.step)

    def offset_seconds(self, ts: Column) -> Column:
        return epoch_seconds(ts) - F.lit(self.start_s)

    def containing(self, ts: Column, width: timedelta, gap: timedelta = timedelta(0)) -> Column:
        """Indices of the ticks T with T - width <= ts < T - gap (clipped to
        the range), as an array; ``ts`` whole seconds suffice since ticks are."""
        d = self.offset_seconds(ts)
        w = int(width.total_seconds())
        g = int(gap.total_seconds())
        lo = F.floor((d + g) / self.step).cast("long") + 1
        hi = F.floor((d + w) / self.step).cast("long")
        lo = F.greatest(lo, F.lit(0).cast("long"))
        hi = F.least(hi, F.lit(self.last).cast("long"))
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))

    def window_rows(self, df: DataFrame, ts: str, width: timedelta) -> DataFrame:
        """Rows that can reach some tick's window, for an early (pushed-down) filter."""
        return df.filter((F.col(ts) >= ntz(self.start - width)) & (F.col(ts) < ntz(self.end)))


def _firings(df: DataFrame, name: str, ticks: Ticks, key: Column, observed: Column, threshold: Column) -> DataFrame:
    return df.select(F.lit(name).alias("alert_name"), ticks.at(F.col("_k")).alias("evaluated_at"),
                     key.cast("string").alias("alert_key"), observed.cast("double").alias("observed"),
                     threshold.cast("double").alias("threshold"))


def alert_latency_p95(req_log: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(minutes=15),
                      threshold: float = 3000.0) -> DataFrame:
    """A service's p95 latency over the last 15 minutes above 3000 ms."""
    ticks = ticks or Ticks(step=timedelta(minutes=5))
    rows = ticks.window_rows(req_log, "event_timestamp", width).filter(F.col("response_time_ms").isNotNull())
    per = (rows.select("service_name", "response_time_ms",
                       F.explode(ticks.containing(F.col("event_timestamp"), width)).alias("_k"))
               .groupBy("_k", "service_name").agg(F.percentile("response_time_ms", 0.95).alias("_p"))
               .filter(F.col("_p") > threshold))
    return _firings(per, "latency_p95", ticks, F.col("service_name"), F.col("_p"), F.lit(threshold))


def alert_slow_count(req: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(minutes=5),
                     slow_ms: int = 3000, threshold: int = 5) -> DataFrame:
    """More than 5 requests slower than 3000 ms within 5 minutes, all services."""
    ticks = ticks or Ticks(step=timedelta(minutes=5))
    rows = ticks.window_rows(req, "event_timestamp", width).filter(F.col("response_time_ms") > slow_ms)
    per = (rows.select(F.explode(ticks.containing(F.col("event_timestamp"), width)).alias("_k"))
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold))
    return _firings(per, "slow_count", ticks, F.lit(None), F.col("_n"), F.lit(threshold))


def alert_error_rate(req: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(minutes=5),
                     threshold: float = 5.0, min_rows: int = 0) -> DataFrame:
    """Error rate above 5% over the last 5 minutes, all services, with more
    than ``min_rows`` requests (the earlier rule used 10 minutes of the log
    with NULLs kept and more than 10 requests)."""
    ticks = ticks or Ticks(step=timedelta(minutes=5))
    rows = ticks.window_rows(req, "event_timestamp", width)
    status = F.col("status_code")
    per = (rows.select(status, F.explode(ticks.containing(F.col("event_timestamp"), width)).alias("_k"))
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.count_if(status != 200).alias("_e"))
               .withColumn("_rate", F.col("_e") * 100.0 / F.col("_n"))
               .filter((F.col("_n") >= 1) & (F.col("_n") > min_rows) & (F.col("_rate") > threshold)))
    return _firings(per, "error_rate", ticks, F.lit(None), F.col("_rate"), F.lit(threshold))


def _bucket_counts(df: DataFrame, ts: str, ticks: Ticks, by: list[str] | None = None) -> DataFrame:
    """Row counts per tick-grid bucket [start + j*step, start + (j+1)*step)."""
    j = F.floor(ticks.offset_seconds(F.col(ts)) / ticks.step).cast("long")
    return df.groupBy(j.alias("_j"), *(by or [])).agg(F.count(F.lit(1)).alias("_c"))


def _bucket_ticks(ticks: Ticks, lo_steps: int, hi_steps: int) -> Column:
    """Ticks k = j + lo .. j + hi (clipped) for bucket ``_j``."""
    lo = F.greatest(F.col("_j") + lo_steps, F.lit(0).cast("long"))
    hi = F.least(F.col("_j") + hi_steps, F.lit(ticks.last).cast("long"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def hourly_volume_per_tick(req: DataFrame, ticks: Ticks, width: timedelta = timedelta(hours=1)) -> DataFrame:
    """Requests in [T - width, T) for every tick T with any; width is a
    multiple of the step, so the ticks' buckets tile the window."""
    n = int(width.total_seconds()) // ticks.step
    buckets = _bucket_counts(ticks.window_rows(req, "event_timestamp", width), "event_timestamp", ticks)
    return (buckets.select("_c", F.explode(_bucket_ticks(ticks, 1, n)).alias("_k"))
                   .groupBy("_k").agg(F.sum("_c").alias("_current")))


def alert_volume_cap(req: DataFrame, ticks: Ticks | None = None, threshold: int = 10000) -> DataFrame:
    """More than 10,000 requests in the last hour, all services."""
    ticks = ticks or Ticks(step=timedelta(minutes=30))
    per = hourly_volume_per_tick(req, ticks).filter(F.col("_current") > threshold)
    return _firings(per, "volume_cap", ticks, F.lit(None), F.col("_current"), F.lit(threshold))


def alert_volume_ratio(req_log: DataFrame, ticks: Ticks | None = None, factor: float = 3.0) -> DataFrame:
    """The last hour's requests above ``factor`` times the hourly mean of the
    span from 7 days to 1 day before the tick (144 hours)."""
    ticks = ticks or Ticks(step=timedelta(minutes=30))
    hour = 3600 // ticks.step
    day = 86400 // ticks.step
    rows = req_log.filter((F.col("event_timestamp") >= ntz(ticks.start - timedelta(days=7)))
                          & (F.col("event_timestamp") < ntz(ticks.end)))
    buckets = _bucket_counts(rows, "event_timestamp", ticks)
    current = buckets.select(F.col("_c").alias("_cur"), F.lit(0).cast("long").alias("_base"),
                             F.explode(_bucket_ticks(ticks, 1, hour)).alias("_k"))
    base = buckets.select(F.lit(0).cast("long").alias("_cur"), F.col("_c").alias("_base"),
                          F.explode(_bucket_ticks(ticks, 1 + day, 7 * day)).alias("_k"))
    per = (current.unionByName(base).groupBy("_k").agg(F.sum("_cur").alias("_current"), F.sum("_base").alias("_b"))
                  .withColumn("_limit", F.col("_b") / 144.0 * factor)
                  .filter((F.col("_b") > 0) & (F.col("_current") > F.col("_limit"))))
    return _firings(per, "volume_ratio", ticks, F.lit(None), F.col("_current"), F.col("_limit"))


def alert_volume_contextual(req_log: DataFrame, baseline: DataFrame, ticks: Ticks | None = None) -> DataFrame:
    """The last hour's requests above the spike threshold of the tick's
    weekday and hour; silent where the baseline has no row. The baseline has
    at most 7 x 24 rows."""
    ticks = ticks or Ticks(step=timedelta(minutes=30))
    per = hourly_volume_per_tick(req_log, ticks).withColumn("_t", ticks.at(F.col("_k")))
    per = per.withColumn("dow", day_of_week0(F.to_date("_t")).cast("int")).withColumn("hr", F.hour("_t").cast("int"))
    fired = (per.join(F.broadcast(baseline.select("dow", "hr", "spike_threshold")), ["dow", "hr"], "inner")
                .filter(F.col("_current") > F.col("spike_threshold")))
    return _firings(fired, "volume_contextual", ticks, F.lit(None), F.col("_current"), F.col("spike_threshold"))


def alert_abuse_rate(req_log: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(hours=1),
                     high: int = 50) -> DataFrame:
    """At each tick, abuse_detection over the last hour; fires for every user,
    role and service classed high or critical (peak minute above ``high``).

    A window's peak is above ``high`` only through a minute above it, and
    then the peak is the maximum of those minutes, so only such minutes are
    spread over ticks."""
    ticks = ticks or Ticks(step=timedelta(minutes=2))
    rows = ticks.window_rows(req_log, "event_timestamp", width)
    busy = minute_counts(rows).filter(F.col("rpm") > high)
    per = (busy.select("user_name", "role_name", "service_name", "rpm",
                       F.explode(ticks.containing(F.col("minute"), width)).alias("_k"))
               .groupBy("_k", "user_name", "role_name", "service_name").agg(F.max("rpm").alias("_peak")))
    key = F.concat_ws("|", F.coalesce(F.col("user_name"), F.lit("")), F.coalesce(F.col("role_name"), F.lit("")),
                      F.coalesce(F.col("service_name"), F.lit("")))
    return _firings(per, "abuse_rate", ticks, key, F.col("_peak"), F.lit(high))


def alert_user_volume(req: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(hours=1),
                      threshold: int = 10000) -> DataFrame:
    """One user sends more than 10,000 requests within the last hour.

    Counts are first taken per user and tick-grid bucket (map-side combined,
    so a very active user costs one small row per bucket). A user whose
    total over the whole range does not exceed the threshold cannot exceed
    it within one hour, so only the other users' buckets are spread over
    ticks; the result is unchanged."""
    ticks = ticks or Ticks(step=timedelta(minutes=2))
    n = int(width.total_seconds()) // ticks.step
    buckets = _bucket_counts(ticks.window_rows(req, "event_timestamp", width), "event_timestamp", ticks, ["user_name"])
    heavy = (buckets.groupBy(F.col("user_name").alias("_u")).agg(F.sum("_c").alias("_total"))
                    .filter(F.col("_total") > threshold))
    buckets = buckets.join(heavy, buckets["user_name"].eqNullSafe(heavy["_u"]), "left_semi")
    per = (buckets.select("user_name", "_c", F.explode(_bucket_ticks(ticks, 1, n)).alias("_k"))
                  .groupBy("_k", "user_name").agg(F.sum("_c").alias("_n")).filter(F.col("_n") > threshold))
    return _firings(per, "user_volume", ticks, F.col("user_name"), F.col("_n"), F.lit(threshold))


def alert_stale_index(log: DataFrame, ticks: Ticks | None = None) -> DataFrame:
    """A service whose latest snapshot at or before the tick is stale.

    Snapshots are first reduced, per service, to the state each tick sees
    from snapshots since the previous tick: the newest time, stale if any
    row at that time is. The ordered window then runs over at most one row
    per service and tick, however many snapshots a service logs; a stale
    row fires for its tick and the following ones up to the service's next
    row.
    """
    ticks = ticks or Ticks(step=timedelta(minutes=10))
    step_us = ticks.step * 1_000_000
    start_us = F.lit(ticks.start_s * 1_000_000)
    first_tick = F.ceil((epoch_micros(F.col("check_timestamp")) - start_us) / step_us).cast("long")
    seen = log.filter(F.col("check_timestamp") <= ntz(ticks.end))
    per_tick = (seen.groupBy("service_name", F.greatest(first_tick, F.lit(0).cast("long")).alias("_k"))
                    .agg(F.max(F.struct(F.col("check_timestamp"), is_stale(F.col("indexing_state")).alias("stale")))
                         .alias("_s")))
    nxt = F.lead("_k").over(Window.partitionBy("service_name").orderBy("_k"))
    stale = per_tick.withColumn("_next", nxt).filter(F.col("_s.stale"))
    hi = F.when(F.col("_next").isNull(), F.lit(ticks.last).cast("long")) \
          .otherwise(F.least(F.col("_next") - 1, F.lit(ticks.last).cast("long")))
    fired = stale.select("service_name", F.explode(F.when(F.col("_k") <= hi, F.sequence(F.col("_k"), hi))
                                                   .otherwise(F.array().cast("array<bigint>"))).alias("_k"))
    return _firings(fired, "stale_index", ticks, F.col("service_name"), F.lit(1), F.lit(0))


def alert_check_failures(summary: DataFrame, ticks: Ticks | None = None) -> DataFrame:
    """A check run completed in the hour before an hourly tick with failures;
    each such run fires once, at the first tick after it completed."""
    ticks = ticks or Ticks("2025-01-01 01:00:00", REPLAY_END, timedelta(hours=1))
    done = summary.filter((F.col("failed_tests") > 0) & F.col("completed_at").isNotNull())
    k = F.floor(ticks.offset_seconds(F.col("completed_at")) / ticks.step).cast("long") + 1
    fired = done.withColumn("_k", k).filter((F.col("_k") >= 0) & (F.col("_k") <= ticks.last))
    return _firings(fired, "check_failures", ticks, F.col("suite_run_id"), F.col("failed_tests"), F.lit(0))


def alert_daily_cost(metering: DataFrame, ticks: Ticks | None = None, warehouse: str = "OBS_MONITOR_WH",
                     threshold: float = 10.0) -> DataFrame:
    """The warehouse's credits so far in the tick's day above 10, checked
    hourly; the midnight tick closes the previous day."""
    ticks = ticks or Ticks("2025-01-01 01:00:00", REPLAY_END, timedelta(hours=1))
    rows = metering.filter(F.col("warehouse_name") == warehouse)
    rows = rows.filter((F.col("start_time") >= ntz(ticks.start - timedelta(days=1))) & (F.col("start_time") < ntz(ticks.end)))
    d = ticks.offset_seconds(F.col("start_time"))
    lo = F.greatest(F.floor(d / ticks.step).cast("long") + 1, F.lit(0).cast("long"))
    midnight = ticks.offset_seconds(F.date_add(F.to_date("start_time"), 1).cast("timestamp_ntz"))
    hi = F.least(F.floor(midnight / ticks.step).cast("long"), F.lit(ticks.last).cast("long"))
    per = (rows.select("credits_used", F.explode(F.when(lo <= hi, F.sequence(lo, hi))
                                                  .otherwise(F.array().cast("array<bigint>"))).alias("_k"))
               .groupBy("_k").agg(F.sum("credits_used").alias("_credits"))
               .filter(F.col("_credits") > threshold))
    return _firings(per, "daily_cost", ticks, F.lit(None), F.col("_credits"), F.lit(threshold))


def alert_no_events(raw: DataFrame, ticks: Ticks | None = None, width: timedelta = timedelta(minutes=30)) -> DataFrame:
    """No request event in the last 30 minutes, checked every 15 minutes.
    Silence itself fires, so every tick is generated and the covered ones
    are removed."""
    ticks = ticks or Ticks("2025-01-01 00:30:00", REPLAY_END, timedelta(minutes=15))
    rows = ticks.window_rows(raw, "timestamp", width).filter(is_request())
    n = int(width.total_seconds()) // ticks.step
    covered = (_bucket_counts(rows, "timestamp", ticks)
               .select(F.explode(_bucket_ticks(ticks, 1, n)).alias("_k")).distinct())
    spark = raw.sparkSession
    every = spark.range(0, ticks.last + 1).select(F.col("id").alias("_k"))
    silent = every.join(covered, "_k", "left_anti")
    return _firings(silent, "no_events", ticks, F.lit(None), F.lit(0), F.lit(0))


def job_ages_per_tick(req_log: DataFrame, ticks: Ticks, rollup_days: DataFrame | None = None) -> DataFrame:
    """At each tick: the last request event before it, and the last day the
    daily rollup had stored by then (``rollup_days``: metric_date and
    completed_at). Without ``rollup_days`` the rollup counts as punctual: it
    covers the day before the tick's day, or the last event's day when events
    stopped earlier. Built from per-hour maxima, so the ordered window runs
    over hours, not requests."""
    def newest(df, at, value):
        first_tick = F.floor(ticks.offset_seconds(F.col(at)) / ticks.step).cast("long") + 1
        return (df.filter(F.col(at) < ntz(ticks.end))
                  .groupBy(F.greatest(first_tick, F.lit(0).cast("long")).alias("_k")).agg(F.max(value).alias("_last")))

    hours = newest(req_log, "event_timestamp", "event_timestamp")
    every = req_log.sparkSession.range(0, ticks.last + 1).select(F.col("id").alias("_k"))
    joined = every.join(hours, "_k", "left")
    running = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("_last_event", F.max("_last").over(running)).withColumn("_t", ticks.at(F.col("_k")))
    if rollup_days is not None:
        stored = newest(rollup_days, "completed_at", "metric_date").withColumnRenamed("_last", "_day")
        joined = joined.join(stored, "_k", "left").withColumn("_day", F.max("_day").over(running))
        return joined.select("_k", "_t", "_last_event", F.col("_day").cast("timestamp_ntz").alias("_last_rollup"))
    last_day = F.when(F.to_date("_last_event") < F.to_date("_t"), F.to_date("_last_event")) \
                .otherwise(F.date_sub(F.to_date("_t"), 1))
    return joined.select("_k", "_t", "_last_event", last_day.cast("timestamp_ntz").alias("_last_rollup"))


def alert_job_stale(req_log: DataFrame, ticks: Ticks | None = None, event_critical_hours: int = 2,
                    rollup_critical_hours: int = 48, rollup_days: DataFrame | None = None) -> DataFrame:
    """Hourly replay of the job health checks; fires for each check in
    CRITICAL state: the last event more than 2 hours old, or the end of the
    daily rollup's last day more than 48 hours ago. A rollup that runs every
    night therefore never fires."""
    ticks = ticks or Ticks("2025-01-01 01:00:00", REPLAY_END, timedelta(hours=1))
    ages = job_ages_per_tick(req_log, ticks, rollup_days)

    def hours(a, b):
        return F.floor(epoch_seconds(b) / 3600).cast("long") - F.floor(epoch_seconds(a) / 3600).cast("long")

    ev = ages.withColumn("_age", hours(F.col("_last_event"), F.col("_t"))).filter(
        F.col("_last_event").isNull() | (F.col("_age") > event_critical_hours))
    day_end = F.col("_last_rollup") + F.expr("interval 1 day")
    ro = ages.withColumn("_age", hours(day_end, F.col("_t"))).filter(
        F.col("_last_rollup").isNull() | (F.col("_age") > rollup_critical_hours))
    a = _firings(ev, "job_stale", ticks, F.lit("EVENT_INGESTION"), F.col("_age"), F.lit(event_critical_hours))
    b = _firings(ro, "job_stale", ticks, F.lit("DAILY_AGGREGATION"), F.col("_age"), F.lit(rollup_critical_hours))
    return a.unionByName(b)


def tick_signals(firings: DataFrame, name: str, ticks: Ticks) -> DataFrame:
    """One signal per tick of a rule: FIRE if it fired for any key, else RESOLVE."""
    fired = firings.select("evaluated_at", F.lit("FIRE").alias("_fire")).distinct()
    every = firings.sparkSession.range(0, ticks.last + 1).select(ticks.at(F.col("id")).alias("evaluated_at"))
    return every.join(fired, "evaluated_at", "left").select(
        F.lit(name).alias("alert_name"), "evaluated_at", F.coalesce("_fire", F.lit("RESOLVE")).alias("action"))


def firings_at(rows: DataFrame, name: str, as_of, key: Column, observed: Column, threshold: Column) -> DataFrame:
    """Firings of a rule evaluated once at ``as_of`` over rows that fire."""
    return rows.select(F.lit(name).alias("alert_name"), ntz(as_of).alias("evaluated_at"),
                       key.cast("string").alias("alert_key"), observed.cast("double").alias("observed"),
                       threshold.cast("double").alias("threshold"))


def abuse_firings(abuse: DataFrame, as_of) -> DataFrame:
    """One evaluation of the abuse rule over an abuse_detection result."""
    hot = abuse.filter(F.col("abuse_classification").isin("CRITICAL_ABUSE", "HIGH_RATE"))
    key = F.concat_ws("|", F.coalesce(F.col("user_name"), F.lit("")), F.coalesce(F.col("role_name"), F.lit("")),
                      F.coalesce(F.col("service_name"), F.lit("")))
    return firings_at(hot, "abuse_rate", as_of, key, F.col("peak_rpm"), F.lit(50))


def pipeline_stale_firings(health: DataFrame, as_of) -> DataFrame:
    """One evaluation of the job-health rule: every CRITICAL check fires."""
    critical = health.filter(F.col("pipeline_status") == "CRITICAL")
    return firings_at(critical, "job_stale", as_of, F.col("check_name"), F.col("hours_since_last_run"), F.lit(0))


def stale_index_firings(freshness: DataFrame, as_of) -> DataFrame:
    """One evaluation of the stale-index rule over a freshness_status result."""
    stale = freshness.filter(F.col("freshness_status") == "STALE")
    return firings_at(stale, "stale_index", as_of, F.col("service_name"), F.lit(1), F.lit(0))
