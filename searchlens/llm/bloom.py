"""Bloom filters as small tables: bits packed into 64-bit words.

A filter has a fixed greatest size, so its words can be broadcast whatever
the corpus. Beyond the size it was made for it lets more rows pass; it never
holds back a row that belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 2  # hash functions, each with its own bits
SLOTS_PER_ROW = 8
MAX_SLOTS = 1 << 26  # per hash function: at most 2**20 words


def slots_for(rows: int, max_slots: int = MAX_SLOTS) -> int:
    return 1 << max(10, min(max_slots.bit_length() - 1, (rows * SLOTS_PER_ROW).bit_length()))


def _slot(key: Column, i: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(i)), F.lit(slots))


def filter_words(rows: DataFrame, key: Column, slots: int, least: int = 1) -> DataFrame:
    """Words (filter, word, bits) marking the slots that ``least`` or more
    rows hash to. Tasks count before anything is shuffled, and only slot
    numbers travel."""
    hits = rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("filter"), _slot(key, i, slots).alias("slot")) for i in range(FILTERS)])).alias("s"))
    taken = hits.groupBy("s.filter", "s.slot").count().filter(F.col("count") >= least)
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return taken.groupBy("filter", F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))


def flag_possible(rows: DataFrame, key: Column, words: DataFrame, slots: int, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false means certainly not marked."""
    flagged, possible = rows, F.lit(True)
    for i in range(FILTERS):
        bits = words.filter(F.col("filter") == i).select(F.col("word").alias(f"_word{i}"),
                                                         F.col("bits").alias(f"_bits{i}"))
        flagged = flagged.withColumn(f"_slot{i}", _slot(key, i, slots))
        flagged = flagged.join(F.broadcast(bits), F.floor(F.col(f"_slot{i}") / 64) == F.col(f"_word{i}"), "left")
        possible = possible & F.expr(
            f"coalesce(shiftright(_bits{i}, cast(_slot{i} % 64 as int)) & 1L, 0L) = 1L")
    return flagged.select(*rows.columns, possible.alias(name))


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, name: str, max_slots: int = MAX_SLOTS) -> DataFrame:
    """``rows`` with the boolean ``name``: whether ``key`` is in ``listed`` (a
    written table with a column of that name).

    A filter built from the list lets most rows pass where they are; only
    possible members are joined. A null key is never listed.
    """
    slots = slots_for(listed.count(), max_slots)
    words = filter_words(listed, F.col(key), slots)
    flagged = flag_possible(rows, F.col(key), words, slots, "_possible")
    members = listed.select(F.col(key).alias("_listed")).distinct()
    exact = (flagged.filter("_possible").join(members, F.col(key) == F.col("_listed"), "left")
             .select(*rows.columns, F.col("_listed").isNotNull().alias(name)))
    return exact.unionByName(flagged.filter("not _possible").select(*rows.columns, F.lit(False).alias(name)))
