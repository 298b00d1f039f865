"""Exact de-duplication behind a two-pass Bloom filter.

Most texts of a corpus occur once, so shuffling every row to find the copies
is wasted work. The first pass sets a bit for each slot that two or more
texts hash to; the second sends only rows whose slots are all taken twice
through a shuffle. All other rows are certainly unique and pass straight
through. The filter has a fixed greatest size: a corpus far beyond it only
makes more rows shuffle, never a different result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.bloom import MAX_SLOTS, filter_words, flag_possible, slots_for
from searchlens.llm.common import join_group_facts, materialize, whole_text

def mark_duplicates(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Every row of ``docs`` with text_sha256, keep_id, group_size and kept.

    Texts are equal when identical; a null text equals an empty one. The row
    with the largest doc_id stays (a null doc_id only if the group has no
    other), and of rows repeated with the same doc_id and text exactly one.
    An empty table gives an empty result. Columns of ``docs`` named like the
    added ones are replaced.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept", "_top_rows"]
    docs = docs.drop(*added)
    total = docs.count()
    slots = slots_for(total, max_slots)
    words = materialize(filter_words(docs, whole_text(), slots, least=2), "repeated-slots")
    flagged = (flag_possible(docs, whole_text(), words, slots, "_possible")
               .withColumn("text_sha256", F.sha2(whole_text(), 256)))
    possible = flagged.filter("_possible").drop("_possible")
    unique = flagged.filter("not _possible").drop("_possible")

    by_id = possible.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows"))
    groups = (by_id.groupBy("text_sha256")
              .agg(F.max(F.struct("doc_id", "rows")).alias("top"), F.sum("rows").alias("group_size"))
              .filter("group_size > 1")
              .select("text_sha256", F.col("top.doc_id").alias("keep_id"), "group_size",
                      F.col("top.rows").alias("_top_rows")))
    groups = materialize(groups, "repeated-texts")

    joined = join_group_facts(possible, groups, "text_sha256", "group_size", total)
    copies = joined.withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                               .otherwise(F.col("keep_id")))
    copies = copies.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    if not groups.filter("_top_rows > 1").isEmpty():
        # The same row delivered several times: number the repeats, keep one.
        tied = F.col("kept") & (F.coalesce("_top_rows", F.lit(1)) > 1)
        order = Window.partitionBy("text_sha256", "doc_id").orderBy(F.lit(0))
        again = copies.filter(tied).withColumn("kept", F.row_number().over(order) == 1)
        copies = copies.filter(~tied).unionByName(again)
    passed = unique.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(None).cast("bigint"),
                                 "kept": F.lit(True)})
    return (copies.drop("_top_rows").unionByName(passed)
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("bigint"))))


def drop_duplicates(docs: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns only."""
    return mark_duplicates(docs, max_slots).filter("kept").select(*docs.columns)
