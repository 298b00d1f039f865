"""Structured Streaming consumers of the event log.

The log arrives as files. Every consumer reads it with the declared schema
and a checkpoint, so a stop and restart resumes at the consumed offset, and
writes through ``foreachBatch`` keyed by batch id, so a batch that is
replayed after a failure overwrites its own output instead of adding to it.

* ``stream_request_check``: counts of new requests, slow requests and errors
  since the last consumed offset.
* ``stream_rollups``: keeps the stored rollups current. Each batch adds its
  own requests as mergeable figures and rebuilds only the dates it touched
  from them, so late events are always counted.
* ``stream_alerts``: the latency, slow-count, error-rate and volume rules as
  windowed aggregations with a 3-minute lateness allowance, the user-volume
  rule from stored counts with the same allowance, each rule's window
  evaluations appended to its own table, and a second query that folds them
  into alert state with the same transition rule as the batch fold.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from searchlens.functions.numeric import pct
from searchlens.operators import alert_state as state_ops
from searchlens.operators import figures, parse, rollups
from searchlens.sinks import tables as sinks
from searchlens.sources.tables import SCHEMAS, table_path

EVENT_TABLE = "obs_events"


def event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log of ``data_dir`` as a stream of arriving files."""
    path = table_path(data_dir, EVENT_TABLE)
    reader = spark.readStream.schema(SCHEMAS[EVENT_TABLE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _run(query_builder, checkpoint: str, every: str | None = None):
    """Start a query. Without ``every`` it consumes what has arrived and
    stops; with an interval such as ``"5 minutes"`` it keeps running on that
    trigger and the started query is returned."""
    builder = query_builder.option("checkpointLocation", checkpoint)
    if every:
        return builder.trigger(processingTime=every).start()
    query = builder.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Consumed-request counter

COUNTS_SCHEMA = "new_event_count bigint, high_latency_count bigint, error_count bigint, batch_id bigint"


def request_counts(events: DataFrame, slow_ms: int = 3000) -> DataFrame:
    """Counts of one batch: requests, slow requests and errors (NULLs kept)."""
    req = parse.extract_requests(events.filter(parse.is_request()), defaults=False)
    return req.agg(F.count(F.lit(1)).alias("new_event_count"),
                   F.count_if(F.col("response_time_ms") > slow_ms).alias("high_latency_count"),
                   F.count_if(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).alias("error_count"))


def consume_request_counts(spark: SparkSession, data_dir: str, root: str,
                           max_files_per_trigger: int | None = None, every: str | None = None):
    """Consume the log, storing each batch's counts under its id (up to now,
    or continuously on the ``every`` trigger)."""
    counts_path = os.path.join(root, "request_counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = request_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.replace_partitions(counts, counts_path, "batch_id")

    builder = event_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    return _run(builder, os.path.join(root, "_checkpoints", "request_check"), every)


def request_check_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals over every consumed batch."""
    stored = sinks.read_stored(spark, os.path.join(root, "request_counts"), COUNTS_SCHEMA)
    totals = stored.agg(F.coalesce(F.sum("new_event_count"), F.lit(0)).cast("long").alias("new_event_count"),
                        F.coalesce(F.sum("high_latency_count"), F.lit(0)).cast("long").alias("high_latency_count"),
                        F.coalesce(F.sum("error_count"), F.lit(0)).cast("long").alias("error_count"))
    return totals.withColumn("error_rate_pct", pct(F.col("error_count"), F.col("new_event_count")))


def stream_request_check(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    root = store or sinks.run_folder(spark, "stream-check")
    consume_request_counts(spark, data_dir, root)
    return request_check_totals(spark, root)


# Rollups kept current

FIGURES_SCHEMA = ("hour_bucket timestamp_ntz, service_name string, user_name string, role_name string, settled boolean, "
                  "latency_ms bigint, text_hash binary, request_count bigint, error_count bigint, "
                  "no_status_count bigint, event_date date, batch_id bigint")


def refresh_rollups(spark: SparkSession, root: str, dates: list) -> None:
    """Rebuild the stored rollups of ``dates`` from the figures of all batches."""
    stored = sinks.read_stored(spark, os.path.join(root, "request_figures"), FIGURES_SCHEMA)
    touched = stored.filter(F.col("event_date").isin(dates)).drop("batch_id", "event_date")
    merged = figures.merge_figures(touched, rollups.STORED_SUMS).persist()
    for name, rows in rollups.rollups_from_figures(merged).items():
        bucket = rows.columns[0]
        sinks.replace_partitions(rows.withColumn("event_date", F.to_date(bucket)), os.path.join(root, name), "event_date")
    merged.unpersist()


def consume_rollups(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None,
                    every: str | None = None, as_of=None):
    """Consume the log, keeping the rollups current (up to now, or
    continuously; a ``"5 minutes"`` trigger keeps the hourly tables within
    their 5-minute and the daily ones within their 30-minute freshness).

    A batch stores its own requests as figures that add up, then rebuilds the
    rollups of the days it touched from the stored figures; no request is read
    twice. With ``as_of``, the hourly metrics and the daily summary hold the
    requests settled at that time, like the scheduled jobs. A continuous run
    has no such time: it counts the newest requests at once."""
    path = os.path.join(root, "request_figures")
    settled = F.lit(True) if as_of is None else parse.is_settled(as_of)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = parse.extract_requests(batch.filter(parse.is_request()), defaults=False)
        rows = rows.withColumn("query_text", F.coalesce("query_text", F.lit(parse.NULL_QUERY)))
        own = (rollups.stored_figures(rows, settled).withColumn("event_date", F.to_date("hour_bucket"))
                      .withColumn("batch_id", F.lit(batch_id).cast("long")))
        # Partitioned by date and batch: a replayed batch replaces only its own figures.
        (sinks.by_partition(own, "event_date", raw_rows=False).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(path))
        dates = [r[0] for r in sinks.read_stored(spark, path, FIGURES_SCHEMA)
                 .filter(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
        if dates:
            refresh_rollups(spark, root, dates)

    builder = event_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    return _run(builder, os.path.join(root, "_checkpoints", "rollups"), every)


def stored_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    schema = ("hour_bucket timestamp_ntz, service_name string, request_count bigint, latency_sum bigint, "
              "latency_count bigint, error_count bigint, event_date date")
    return rollups.finish_hourly(sinks.read_stored(spark, os.path.join(root, "hourly_service_metrics"), schema))


def stream_rollups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    root = store or sinks.run_folder(spark, "stream-rollups")
    consume_rollups(spark, data_dir, root, as_of=parse.DEFAULT_AS_OF)
    return stored_hourly_rollup(spark, root)


# Continuous alerts

FIRING_SCHEMA = ("alert_name string, evaluated_at timestamp_ntz, alert_key string, observed double, "
                 "threshold double, action string")


def _evaluations(rows: DataFrame, name: str, fires, key, observed, threshold: float, resolves: bool) -> DataFrame:
    """One row per closed window: FIRE when the rule holds. Rules without a
    key also emit RESOLVE for a window where it does not hold, so their
    state can leave FIRING; keyed rules emit firings only, since the state
    is kept per alert, not per key."""
    action = F.when(fires, F.lit("FIRE")).otherwise(F.lit("RESOLVE"))
    out = rows.select(F.lit(name).alias("alert_name"), F.col("window.end").alias("t"),
                      key.cast("string").alias("alert_key"), observed.cast("double").alias("observed"),
                      F.lit(float(threshold)).alias("threshold"), action.alias("action"))
    return out if resolves else out.filter(F.col("action") == "FIRE")


def _windowed_rules(req: DataFrame, volume_limit: int) -> dict[str, DataFrame]:
    """The continuous rules over a watermarked request stream; each emits a
    window's evaluation once the watermark passes the window's end.

    Overlapping windows are chained: requests are counted in windows as long as
    the step between them, and only these counts enter the overlapping ones."""
    def overlapping(steps: DataFrame, length: str, step: str) -> Column:
        return F.window(F.window_time(steps["window"]), length, step).alias("window")

    w5 = F.window("event_time", "5 minutes")
    slow = req.groupBy(w5).agg(F.count_if(F.col("response_time_ms") > 3000).alias("n"))
    errors = (req.groupBy(w5).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") != 200).alias("e"))
                 .withColumn("rate", F.col("e") * 100.0 / F.col("n")))
    latencies = req.filter(F.col("response_time_ms") >= 0).groupBy(w5, "service_name", "response_time_ms").agg(
        F.count(F.lit(1)).alias("n"))
    latency = latencies.groupBy(overlapping(latencies, "15 minutes", "5 minutes"), "service_name").agg(
        F.percentile("response_time_ms", 0.95, F.col("n")).alias("p"))
    halves = req.groupBy(F.window("event_time", "30 minutes")).agg(F.count(F.lit(1)).alias("n"))
    volume = halves.groupBy(overlapping(halves, "1 hour", "30 minutes")).agg(F.sum("n").alias("n"))
    none = F.lit(None)
    return {
        "slow_count": _evaluations(slow, "slow_count", F.col("n") > 5, none, F.col("n"), 5.0, True),
        "error_rate": _evaluations(errors, "error_rate", F.col("rate") > 5, none, F.col("rate"), 5.0, True),
        "latency_p95": _evaluations(latency, "latency_p95", F.col("p") > 3000, F.col("service_name"), F.col("p"),
                                    3000.0, False),
        "volume_cap": _evaluations(volume, "volume_cap", F.col("n") > volume_limit, none, F.col("n"), volume_limit, True),
    }


LONG_AGO = -(1 << 55)  # in microseconds, before any request
USER_STEPS_SCHEMA = "step timestamp, user_name string, n bigint, newest timestamp, batch_id bigint"


def busy_user_hours(steps: DataFrame, limit: int) -> DataFrame:
    """The hours, ending every 2 minutes, in which a user sent more than
    ``limit`` requests. ``steps`` counts a user's requests (n) from ``step`` on
    for 2 minutes; repeated steps add up.

    Every step lies in 30 hours. It enters them only if its user sent more than
    ``limit`` requests in all these hours together, else none of them counts."""
    around = Window.partitionBy("user_name").orderBy(F.unix_seconds("step")).rangeBetween(-58 * 60, 58 * 60)
    dense = steps.withColumn("_around", F.sum("n").over(around)).filter(F.col("_around") > limit)
    hours = dense.groupBy(F.window("step", "1 hour", "2 minutes"), "user_name").agg(F.sum("n").alias("n"))
    return hours.filter(F.col("n") > limit)


def consume_user_volume(req: DataFrame, root: str, lateness: str, limit: int) -> None:
    """The user-volume rule: each batch stores its requests per user and 2
    minutes, then evaluates the hours that have closed since the batch before.

    An hour is closed once a request is newer than its end by ``lateness``;
    requests that come later still are left out, as in the other rules."""
    spark = req.sparkSession
    path = os.path.join(root, "user_steps")
    closed_to = F.unix_micros(F.max("newest") - F.expr(f"interval {lateness}"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = sinks.read_stored(spark, path, USER_STEPS_SCHEMA).filter(F.col("batch_id") < batch_id)
        last = stored.agg(closed_to).first()[0]
        before = F.timestamp_micros(F.lit(LONG_AGO if last is None else last))
        own = (batch.groupBy(F.window("event_time", "2 minutes"), "user_name")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("newest"))
                    .filter(F.col("window.end") > before)
                    .select(F.col("window.start").alias("step"), "user_name", "n", "newest",
                            F.lit(batch_id).cast("long").alias("batch_id")))
        sinks.replace_partitions(own, path, "batch_id")
        steps = sinks.read_stored(spark, path, USER_STEPS_SCHEMA).filter(F.col("batch_id") <= batch_id)
        now = F.timestamp_micros(F.lit(steps.agg(closed_to).first()[0]))
        hours = busy_user_hours(steps.filter(F.col("step") > before - F.expr("interval 1 hour")), limit)
        closed = hours.filter((F.col("window.end") > before) & (F.col("window.end") <= now))
        fired = _evaluations(closed, "user_volume", F.lit(True), F.col("user_name"), F.col("n"), limit, False)
        sinks.replace_partitions(_firings(fired).withColumn("batch_id", F.lit(batch_id).cast("long")),
                                 os.path.join(root, "alert_firings", "user_volume"), "batch_id")

    _run(req.writeStream.foreachBatch(write_batch), os.path.join(root, "_checkpoints", "rule_user_volume"))


def _firings(evaluations: DataFrame) -> DataFrame:
    return evaluations.select("alert_name", F.col("t").cast("timestamp_ntz").alias("evaluated_at"), "alert_key",
                              "observed", "threshold", "action")


def request_stream(spark: SparkSession, data_dir: str, lateness: str = "3 minutes",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Request rows (defaults on) with a zoned event time for watermarking."""
    events = event_stream(spark, data_dir, max_files_per_trigger).filter(parse.is_request())
    req = parse.extract_requests(events, defaults=True)
    return req.withColumn("event_time", F.col("event_timestamp").cast("timestamp")).withWatermark("event_time", lateness)


RULES = ("slow_count", "error_rate", "latency_p95", "volume_cap", "user_volume")


def consume_alerts(spark: SparkSession, data_dir: str, root: str, lateness: str = "3 minutes",
                   volume_limit: int = 10_000, user_limit: int = 10_000) -> None:
    """Run the continuous rules up to now, then fold their firings into state.
    The limits are requests an hour, of all users and of one.

    Each rule has its own file sink (a sink's commit log owns its folder)."""
    req = request_stream(spark, data_dir, lateness)
    for name, rule in _windowed_rules(req, volume_limit).items():
        builder = _firings(rule).writeStream.outputMode("append").format("parquet").option(
            "path", os.path.join(root, "alert_firings", name))
        _run(builder, os.path.join(root, "_checkpoints", f"rule_{name}"))
    consume_user_volume(req, root, lateness, user_limit)
    # The folder's partition column comes with its rows.
    streams = [spark.readStream.schema(FIRING_SCHEMA).parquet(os.path.join(root, "alert_firings", name)).drop("batch_id")
               for name in RULES]
    firings = streams[0]
    for other in streams[1:]:
        firings = firings.unionByName(other)
    states = firings.groupBy("alert_name").applyInPandasWithState(
        state_ops.fold_firings_state, STATE_OUTPUT, state_ops.STREAM_STATE, "update", GroupStateTimeout.NoTimeout)
    state_path = os.path.join(root, "alert_state_updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), state_path, "batch_id")

    _run(states.writeStream.outputMode("update").foreachBatch(write_batch),
         os.path.join(root, "_checkpoints", "alert_state"))


STATE_OUTPUT = ("alert_name string, last_fired timestamp_ntz, last_resolved timestamp_ntz, current_state string, "
                "fire_count long")


def consume_alert_signals(spark: SparkSession, signals_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Fold a stream of alert signals (FIRE and RESOLVE) into alert state;
    every batch writes the states it changed under its batch id."""
    reader = spark.readStream.schema(SCHEMAS["alert_signals"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_directory(spark, signals_path):
        signals = reader.parquet(signals_path)
    else:
        signals = reader.option("pathGlobFilter", os.path.basename(signals_path)).parquet(os.path.dirname(signals_path))
    states = signals.groupBy("alert_name").applyInPandasWithState(
        state_ops.fold_firings_state, STATE_OUTPUT, state_ops.STREAM_STATE, "update", GroupStateTimeout.NoTimeout)
    state_path = os.path.join(root, "alert_state_updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), state_path, "batch_id")

    _run(states.writeStream.outputMode("update").foreachBatch(write_batch),
         os.path.join(root, "_checkpoints", "signal_state"))


def current_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest state per alert among the stored batch updates."""
    schema = STATE_OUTPUT.replace(" long", " bigint") + ", batch_id bigint"
    updates = sinks.read_stored(spark, os.path.join(root, "alert_state_updates"), schema)
    newest = updates.groupBy("alert_name").agg(F.max_by(F.struct(*state_ops.STATE_COLUMNS[1:]), "batch_id").alias("s"))
    return newest.select("alert_name", *[F.col("s." + c).alias(c) for c in state_ops.STATE_COLUMNS[1:]])


def stored_firings(spark: SparkSession, root: str) -> DataFrame:
    parts = [sinks.read_stored(spark, os.path.join(root, "alert_firings", name), FIRING_SCHEMA).drop("batch_id")
             for name in RULES]
    out = parts[0]
    for other in parts[1:]:
        out = out.unionByName(other)
    return out


def stream_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Firings of the continuous rules after consuming the log."""
    root = store or sinks.run_folder(spark, "stream-alerts")
    consume_alerts(spark, data_dir, root)
    firings = stored_firings(spark, root).filter(F.col("action") == "FIRE")
    return firings.select("alert_name", "evaluated_at", "alert_key", "observed", "threshold")
