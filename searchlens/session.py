"""Session construction with the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. Event times are wall-clock UTC without a zone,
# so the session zone only matters for display; it is pinned anyway.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Exact percentiles aggregate in object buffers; with many groups per task
    # (users, query texts) the default of 128 groups switches to a sort-based
    # path early. The buffers are small (distinct whole-ms latencies), so
    # allow more groups before falling back.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "searchlens", extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs.

    ``master`` and ``shuffle_partitions`` are left to the cluster manager when
    not given. ``extra`` overrides or adds settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
