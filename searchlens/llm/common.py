"""Helpers shared by the corpus operators.

They answer one question in several places: how to give every row a fact
about its group (a size, a place, a keeper) when one group may hold a third
of all rows.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.sinks.tables import run_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_input(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


_shipped: set[str] = set()
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that
    executors need no installed copy. Called by operators that run Python.

    Texts are long, so a session that names no batch size gets a small one."""
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, 1_000)
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        _shipped.add(app)
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        if os.path.isdir(package):  # else it runs from an archive that was sent already
            base = os.path.join(tempfile.mkdtemp(prefix="searchlens-code-"), "searchlens")
            spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), "searchlens"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    This cuts the lineage (a lost executor costs a reread, not a recount) and
    lets several jobs share one computation. The files stay until the shared
    folder is cleared, because the returned DataFrame is lazy.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text, a missing one counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int,
                     groups: int = 10_000) -> DataFrame:
    """Left-join one row of facts per group to all rows of the group.

    A group above ``total / groups`` rows is popular; there are fewer than
    ``groups`` such groups whatever the data, so their facts are broadcast
    and their rows never meet in one task. All other rows join by a shuffle,
    through which the rows already served are spread evenly. ``facts`` must
    hold the column ``key`` (unique) and the group's row count ``size``.
    """
    popular = F.col(size) > F.lit(total / groups)
    names = [c for c in facts.columns if c != key]
    hot = facts.filter(popular).select(F.col(key).alias("_hot_key"),
                                       *[F.col(c).alias(f"_hot_{c}") for c in names])
    cold = facts.filter(~popular).select(F.col(key).alias("_cold_key"), F.lit(-1).alias("_cold_lane"),
                                         *[F.col(c).alias(f"_cold_{c}") for c in names])
    lane = F.when(F.col("_hot_key").isNotNull() | F.col(key).isNull(),
                  F.pmod(F.monotonically_increasing_id(), F.lit(100_003)).cast("int")).otherwise(-1)
    # A null key would send all its rows to one task; the lane alone spreads them.
    served = (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
              .withColumn("_lane", lane).withColumn("_probe", F.coalesce(F.hash(key), F.lit(0)))
              .withColumn("_probe", F.col("_probe") + F.col("_lane")))
    cold = cold.withColumn("_cold_probe", F.hash("_cold_key") - 1)
    joined = served.join(cold, (F.col("_probe") == F.col("_cold_probe")) & (F.col("_lane") == F.col("_cold_lane"))
                         & (F.col(key) == F.col("_cold_key")), "left")
    return joined.select(*rows.columns,
                         *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in names])


def number_rows(df: DataFrame, group: list[str], order: list[str], total: int, name: str,
                rows_per_task: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A window over the whole group would put a popular group into one task.
    Here each group is dealt into hashed buckets, rows are numbered within a
    bucket, and a bucket starts where the counts of the earlier ones end.
    ``order`` settles which row gets which number inside a bucket.

    The group is one struct, which equals another with nulls in the same
    places, so the join takes the rows as the window left them and they are
    shuffled once.
    """
    buckets = total // rows_per_task + 8
    dealt = (df.withColumn("_group", F.struct(*[F.col(c) for c in group]))
             .withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))))
    counts = dealt.groupBy("_group", "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_group").alias("_start_group"), F.col("_bucket").alias("_start_bucket"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_bucket").orderBy(*order)
    numbered = dealt.withColumn("_n", F.row_number().over(within) - 1)
    same = (F.col("_group") == F.col("_start_group")) & (F.col("_bucket") == F.col("_start_bucket"))
    return numbered.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_n")).alias(name))
