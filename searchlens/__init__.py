"""searchlens: request-log analytics for search services on Spark.

The package turns a raw, semi-structured event log plus billing, metering and
audit feeds into latency, error, SLA, cost, abuse, privacy and data-quality
reports, stored rollups and alert firings.

Layout:

* ``sources``    declared schemas and readers for the input tables
* ``functions``  column-expression helpers (rounding, time buckets, patterns)
* ``operators``  pure ``DataFrame -> DataFrame`` analyses
* ``plans``      ready-to-run jobs ``(spark, data_dir) -> DataFrame``
* ``sinks``      writers for stored tables (partition overwrite, append)
* ``streaming``  Structured Streaming consumers of the event log
"""

from searchlens.session import build_session

__all__ = ["build_session"]
