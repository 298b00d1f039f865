"""Declared schemas and readers for the input tables.

Every table is read with its schema declared, never inferred, so a file
whose layout drifts fails loudly instead of changing the results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The event log: event time, arrival time and three JSON text columns.
    "obs_events": "timestamp timestamp_ntz, observed_timestamp timestamp_ntz, record string, "
                  "record_attributes string, value string",
    "billing_daily": "usage_date date, database_name string, schema_name string, service_name string, "
                     "consumption_type string, credits decimal(18,6), model_name string, tokens string",
    "serving_hourly": "start_time timestamp_ntz, end_time timestamp_ntz, service_name string, "
                      "database_name string, schema_name string, credits decimal(18,6), service_id bigint",
    "warehouse_metering": "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_name string, "
                          "credits_used decimal(18,6)",
    "access_log": "query_id string, query_start_time timestamp_ntz, user_name string, "
                  "direct_objects_accessed array<struct<objectName: string, objectDomain: string>>",
    "query_log": "query_id string, role_name string, query_text string",
    "sla_definitions": "snapshot_at timestamp_ntz, service_name string, sla_metric string, "
                       "threshold_value double, severity string, created_at timestamp_ntz, "
                       "updated_at timestamp_ntz",
    "pricing_config": "service_type string, credit_per_req double, effective_from date, effective_to date",
    "freshness_log": "check_timestamp timestamp_ntz, service_name string, database_name string, "
                     "schema_name string, target_lag string, indexing_state string, raw_metadata string",
    "alert_signals": "alert_name string, evaluated_at timestamp_ntz, action string",
    "job_runs": "run_id string, job_name string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                "status string, metric_date date, rows_written bigint, consumed_to timestamp_ntz",
    "check_runs": "suite_run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                  "total_tests bigint, passed_tests bigint, failed_tests bigint, skipped_tests bigint, "
                  "overall_status string, run_duration_sec bigint, triggered_by string, trigger_type string",
    "check_results": "test_run_id string, test_suite_run_id string, test_category string, test_id string, "
                     "test_name string, test_description string, expected_result string, "
                     "actual_result string, passed boolean, execution_time_ms bigint, "
                     "error_message string, executed_at timestamp_ntz, executed_by string",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
