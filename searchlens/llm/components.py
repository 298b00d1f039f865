"""Connected components by repeated star joins.

Every round points each node at the smallest node it knows and passes that
on to its neighbours, so long chains shrink quickly. Only pairs of node
numbers are moved, and a hub's links never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import join_group_facts, materialize


def _with_smallest(links: DataFrame, total: int) -> DataFrame:
    """Links (u, v) with m, the smallest of u and its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("degree"))
    smallest = smallest.withColumn("m", F.least("u", "m"))
    return join_group_facts(links, smallest, "u", "degree", total).select("u", "v", "m")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is such a
    smaller node: then the links name the components."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
                                          )).alias("e")).select("e.*")
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame, label: str = "links") -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u, v: long), the
    component being its smallest node. Repeated edges and loops do no harm;
    nodes without an edge to another node are left out."""
    links = materialize(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), label)
    while not _only_stars(links):
        total = 2 * links.count()
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours move to the smallest node around u.
        large = (_with_smallest(both, total).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        # Smaller neighbours, and u itself, do the same.
        small = _with_smallest(large, total)
        moved = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        links = materialize(moved, label)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
