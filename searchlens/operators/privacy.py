"""Privacy and governance: redaction over whole text columns, role-based
masking of extracts, tenant isolation, access audit and SLA change history.

Masking and tenant filtering prepare extracts for a given viewer; they are
not access control, which belongs to the platform's grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.patterns import MASKED, REDACTED_SUFFIX, pii_type, redact, redact_precise
from searchlens.operators.scalar import attach_scalar

ADMIN_ROLES = ("OBS_ADMIN", "PLATFORM_ADMIN")
READONLY_ROLE = "OBS_READONLY"


def distinct_texts(req_log: DataFrame, column: str = "query_text") -> DataFrame:
    """Every distinct non-NULL text of a column (exact text)."""
    return req_log.select(column).filter(F.col(column).isNotNull()).distinct()


def redact_text(df: DataFrame, column: str = "query_text", output: str = "redacted") -> DataFrame:
    """Adds the basic redaction of ``column``; see ``patterns.redact``."""
    return df.withColumn(output, redact(F.col(column)))


def redact_text_precise(df: DataFrame, column: str = "query_text", output: str = "redacted") -> DataFrame:
    """Adds the precise, in-place redaction of ``column``; see
    ``patterns.redact_precise``."""
    return df.withColumn(output, redact_precise(F.col(column)))


def pii_audit(req: DataFrame) -> DataFrame:
    """Requests whose query text holds personal data or a secret, with the
    first kind detected. The text itself is never returned."""
    kind = pii_type(F.col("query_text"))
    return (req.withColumn("detected_pii_type", kind).filter(F.col("detected_pii_type").isNotNull())
               .select("event_timestamp", "user_name", "service_name", "detected_pii_type",
                       F.lit(REDACTED_SUFFIX).alias("redacted_query")))


def mask_by_role(df: DataFrame, role: str, column: str = "query_text", payload: str | None = "raw_event",
                 admin_roles=ADMIN_ROLES, readonly_role: str = READONLY_ROLE) -> DataFrame:
    """Mask ``column`` (and blank the raw payload) for the viewer ``role``.

    Admin roles see everything. The read-only role sees the first 10
    characters of the redacted text followed by ``***REDACTED***``;
    redaction comes first, so a secret in those characters never shows.
    Every other role sees ``***MASKED***``.
    """
    if role in admin_roles:
        return df
    if role == readonly_role:
        masked = F.concat(F.substring(redact(F.col(column)), 1, 10), F.lit(REDACTED_SUFFIX))
    else:
        masked = F.lit(MASKED)
    out = df.withColumn(column, masked)
    if payload and payload in df.columns:
        out = out.withColumn(payload, F.lit(None).cast("string"))
    return out


def tenant_rows(df: DataFrame, role: str, tenant_column: str = "tenant_identifier",
                admin_roles=ADMIN_ROLES) -> DataFrame:
    """Admin roles see all rows; others only rows of their own tenant."""
    if role in admin_roles:
        return df
    return df.filter(F.col(tenant_column) == F.lit(role))


def touches_database(objects_col: str, database: str):
    """Some accessed object is the database itself or lies inside it."""
    return F.exists(F.col(objects_col), lambda o: (o["objectName"] == database)
                    | o["objectName"].startswith(database + "."))


def access_audit(access: DataFrame, history: DataFrame, database: str = "OBS_DB") -> DataFrame:
    """Queries that touched ``database``, with user, role, SQL text and the
    names of the objects accessed."""
    touched = access.filter(touches_database("direct_objects_accessed", database))
    return (touched.join(history, "query_id", "inner")
                   .select("query_id", "query_start_time", "user_name", "role_name", "query_text",
                           F.transform("direct_objects_accessed", lambda o: o["objectName"])
                            .alias("direct_objects_accessed")))


HISTORY_COLUMNS = ["change_id", "change_timestamp", "changed_by", "action", "service_name", "sla_metric",
                   "old_threshold", "new_threshold", "old_severity", "new_severity"]


def sla_change_history(slas: DataFrame, actor: str = "sla_admin") -> DataFrame:
    """One row per SLA inserted, deleted or changed between the two newest
    snapshots, keyed by service and metric.

    ``change_id`` is a hash of the snapshot time, key and action, so the same
    snapshots always give the same ids and an append can skip known rows.
    """
    snaps = slas.select("snapshot_at").distinct()
    ranked = snaps.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.desc("snapshot_at"))))
    newest = ranked.filter(F.col("_rank") == 1).select(F.col("snapshot_at").alias("_new_at"))
    older = ranked.filter(F.col("_rank") == 2).select(F.col("snapshot_at").alias("_old_at"))
    keys = ["service_name", "sla_metric"]
    new = (slas.join(F.broadcast(newest), F.col("snapshot_at") == F.col("_new_at"))
               .select(*keys, F.col("threshold_value").alias("new_threshold"), F.col("severity").alias("new_severity")))
    old = (slas.join(F.broadcast(older), F.col("snapshot_at") == F.col("_old_at"))
               .select(*keys, F.col("threshold_value").alias("old_threshold"), F.col("severity").alias("old_severity"),
                       F.lit(True).alias("_in_old")))
    new = new.withColumn("_in_new", F.lit(True))
    both = old.join(new, keys, "full")
    changed = ~(F.col("old_threshold").eqNullSafe(F.col("new_threshold"))
                & F.col("old_severity").eqNullSafe(F.col("new_severity")))
    action = (F.when(F.col("_in_old").isNull(), "INSERT").when(F.col("_in_new").isNull(), "DELETE")
               .when(changed, "UPDATE"))
    at = newest.select(F.col("_new_at").alias("change_timestamp"))
    out = attach_scalar(both.withColumn("action", action).filter(F.col("action").isNotNull()), at, "inner")
    change_id = F.sha2(F.concat_ws("|", F.col("change_timestamp").cast("string"), F.col("service_name"),
                                   F.col("sla_metric"), F.col("action")), 256)
    return out.select(change_id.alias("change_id"), "change_timestamp", F.lit(actor).alias("changed_by"), "action",
                      *keys, "old_threshold", "new_threshold", "old_severity", "new_severity")
