"""Sharding by balanced label propagation.

Documents that belong together (copies of one text, pages of one host) should
land in one shard, and every shard should hold the same number of rows. Rows
start in shards dealt by hash. In each round, linked rows look where their
neighbours are now: rows in a shard without room for their whole group move to
the shard with room that holds most of it, and the group asks to stay there. A
shard accepts groups, large ones first, until its quota is full; the others
look again in the next round. So every round cuts fewer links, until no
group fits anywhere. Rows without links fill what is left, so the counts are
even.

Rows of a group that are in the same shard are alike, so a round works on one
row per group with its rows per shard, and the documents move once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.common import join_group_facts, materialize, number_rows

SHARDS = 8
SPLIT = -1  # home of a large group, whose rows are placed by number


def _place_large(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Homes of the large groups (group, members) as ranges of their rows:
    (group, first, end, shard). The largest goes first, to the shard with most
    room; what doesn't fit there goes on in the next. Takes from ``room``."""
    ranges = []
    for group, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        first = 0
        while first < members:
            shard = max(range(len(room)), key=lambda s: (room[s], -s))
            end = min(members, first + room[shard])
            ranges.append((group, first, end, shard))
            room[shard] -= end - first
            first = end
    return ranges


def cut_links(groups: DataFrame) -> int:
    """Pairs of linked rows that are in different shards."""
    together = F.aggregate("held", F.lit(0).cast("bigint"), lambda n, here: n + here * here)
    return groups.agg(F.sum((F.col("members") * F.col("members") - together) / 2)).first()[0] or 0


def _round(groups: DataFrame, room: list[int], total: int) -> DataFrame:
    """One round of ``groups`` (group, members, held: rows per shard): rows move
    towards their neighbours, and home is the shard that accepts the group, or
    null. A shard accepts groups by size and hash while they fit."""
    here = [F.element_at("held", s + 1) for s in range(len(room))]
    fits = [F.col("members") <= n for n in room]
    best = -F.array_max(F.array(*[F.when(fits[s], F.struct(here[s].alias("n"), F.lit(-s).alias("s"))) for s in range(len(room))]))["s"]
    leaving = sum((F.when(fits[s], 0).otherwise(here[s]) for s in range(len(room))), F.lit(0))
    moved = F.array(*[F.when(fits[s], here[s] + F.when(F.col("wanted") == s, F.col("leaving")).otherwise(0)).otherwise(0)
                      for s in range(len(room))])
    asking = (groups.withColumn("wanted", best).withColumn("leaving", leaving)
              .withColumn("held", F.when(F.col("wanted").isNull(), F.col("held")).otherwise(moved)))
    # Buckets in order of size class, then hash, so that no shard's requests meet in one task.
    buckets = total // 200_000 + 8
    size_class = F.lit(63) - F.floor(F.log2("members"))
    asking = asking.withColumn("_bucket", size_class * buckets + F.pmod(F.xxhash64("group"), F.lit(buckets)))
    sums = asking.groupBy("wanted", "_bucket").agg(F.sum("members").alias("_sum"))
    before = Window.partitionBy("wanted").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("wanted").alias("_wanted"), F.col("_bucket").alias("_start_bucket"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    so_far = F.sum("members").over(Window.partitionBy("wanted", "_bucket").orderBy("group"))
    ends = asking.withColumn("_end", so_far).join(
        starts, F.col("wanted").eqNullSafe(F.col("_wanted")) & (F.col("_bucket") == F.col("_start_bucket")))
    limit = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in room]), F.col("wanted") + 1)
    home = F.when(F.col("_start") + F.col("_end") <= limit, F.col("wanted"))
    settled = F.array(*[F.when(F.col("home") == s, F.col("members")).otherwise(0) for s in range(len(room))])
    return materialize(ends.withColumn("home", home)
                       .select("group", "members", F.when(F.col("home").isNull(), F.col("held")).otherwise(settled).alias("held"),
                               "home"), "shard-round")


def propagate(groups: DataFrame, room: list[int], total: int) -> Iterator[DataFrame]:
    """The groups that took part in each round, with their rows per shard after
    it and the home of those accepted. Takes from ``room``."""
    while True:
        asked = _round(groups, room, total)
        taken = asked.filter("home is not null").groupBy("home").agg(F.sum("members").alias("n")).collect()
        if not taken:
            return
        for r in taken:
            room[r["home"]] -= r["n"]
        yield asked
        groups = asked.filter("home is null").drop("home")


def linked_groups(rows: DataFrame, shards: int) -> DataFrame:
    """One row per group of two or more ``rows`` (group, place), with its
    members and how many of them the hash ``place`` puts in each shard."""
    held = F.array(*[F.count_if(F.pmod("place", F.lit(shards)) == s) for s in range(shards)])
    return (rows.filter("group is not null").groupBy("group").agg(F.count("*").alias("members"), held.alias("held"))
                .filter("members > 1"))


def assign_shards(docs: DataFrame, group: str, shards: int = SHARDS, large: int = 1_000) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (its place there,
    gapless from 0).

    Row counts of any two shards differ by at most one. Rows with the same
    value of ``group`` are linked; a null value links a row with nothing. A
    group is split only if no shard has room for all of it when its turn comes.
    Groups above 1 / ``large`` of all rows, fewer than ``large``, are placed
    first, one by one. Rows repeated in full are rows of their own. An empty
    table gives an empty one. Columns of ``docs`` named shard or slot are
    replaced, all others kept; keep ``docs`` narrow, since its rows are shuffled.
    """
    docs = docs.select(*[c for c in docs.columns if c == group or c not in ("shard", "slot")])
    spark, keep = docs.sparkSession, [c for c in docs.columns if c not in ("shard", "slot")]
    # The document travels as one column, so its names can't clash with the ones used here.
    place = F.xxhash64(*docs.columns, F.monotonically_increasing_id())
    rows = materialize(docs.select(F.struct(*keep).alias("doc"), place.alias("place"),
                                   F.when(F.col(group).isNotNull(), F.xxhash64(F.col(group))).alias("group")), "shard-rows")
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    groups = materialize(linked_groups(rows, shards), "shard-groups")
    is_large = F.col("members") > F.lit(total / large)
    ranges = _place_large([(r["group"], r["members"]) for r in groups.filter(is_large).collect()], room)
    homes = groups.filter(is_large).select("group", "members", F.lit(SPLIT).alias("home"))
    for asked in propagate(groups.filter(~is_large), room, total):
        homes = homes.unionByName(asked.filter("home is not null").select("group", "members", "home"))
    rows = materialize(join_group_facts(rows, homes, "group", "members", max(1, total)).drop("members"), "shard-homes")
    first = 0
    for shard, n in enumerate(room):
        ranges.append((None, first, first + n, shard))
        first += n
    table = spark.createDataFrame(ranges, "_lane bigint, _first bigint, _end bigint, shard int")
    others = rows.filter(F.col("home").isNull() | (F.col("home") == SPLIT)).withColumn(
        "lane", F.when(F.col("home") == SPLIT, F.col("group")))
    others = number_rows(others, ["lane"], ["place"], total, "_n").join(
        F.broadcast(table), F.col("lane").eqNullSafe(F.col("_lane")) & (F.col("_n") >= F.col("_first")) & (F.col("_n") < F.col("_end")))
    placed = rows.filter(F.col("home") >= 0).select("doc", "place", F.col("home").alias("shard"))
    return number_rows(placed.unionByName(others.select("doc", "place", "shard")), ["shard"], ["place"], total,
                       "slot").select("doc.*", "shard", "slot")
