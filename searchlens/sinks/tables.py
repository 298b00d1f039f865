"""Writers for the stored tables.

Stored tables are parquet directories partitioned by a date column. Spark's
own overwrite semantics do the replacing:

* ``replace_partitions``: dynamic partition overwrite, so a rerun replaces
  the days it produces and leaves every other day alone;
* ``sinks.days`` keeps tables whose days may also become empty.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh temporary folder; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="searchlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's stored tables under the shared root."""
    return os.path.join(shared_root(spark), "searchlens", f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored table with its declared schema (empty if never written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def schema_text(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def by_partition(df: DataFrame, partition_col: str, raw_rows: bool) -> DataFrame:
    """Arrange rows for a partitioned write.

    Aggregated rows are rebalanced by date: small dates share a task and a
    large one is split over several. Raw rows are never gathered by date,
    since one day may hold a third of the log; each task sorts its own rows
    by date instead, so it writes one file per date it holds, one at a time.
    """
    if raw_rows:
        return df.sortWithinPartitions(partition_col)
    return df.hint("rebalance", partition_col)


def replace_partitions(df: DataFrame, path: str, partition_col: str, raw_rows: bool = False) -> None:
    """Write ``df``, replacing only the partitions it contains."""
    (by_partition(df, partition_col, raw_rows).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def append_new(spark: SparkSession, path: str, schema: str, rows: DataFrame, key: str) -> None:
    """Append the rows whose ``key`` is not stored yet, so that a rerun on the
    same input appends nothing."""
    ensure_checkpoint_dir(spark)
    stored = read_stored(spark, path, schema).select(key)
    fresh = rows.join(stored, key, "left_anti")
    fresh = fresh.checkpoint(eager=True) if path_exists(spark, path) else fresh
    append_rows(fresh, path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
