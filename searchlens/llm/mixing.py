"""Mixing sources to target weights by hash thresholds.

Each source gets a token budget. Rather than sort a source's documents in
random order and cut at the budget, every document has a fixed hash and the
cut is a threshold on it: token counts are summed per source and range of
hashes, the range that crosses the budget is found, and only that range is
counted again in finer steps. A document's place never depends on the
others, so a larger budget always holds the smaller one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.common import WORD, materialize, whole_text

WEIGHTS = (5.0, 2.0, 1.0)  # dealt to the sources in order of their names, repeating
BUDGET_SHARE = 1.5  # words to take over all sources, as a share of the words there are
MAX_REPEATS = 2  # no document is taken more often
STEP_BITS = 12  # hash ranges per refinement: 2**12
STEPS = 3


def word_count(text="text"):
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE,
                   max_repeats=MAX_REPEATS) -> DataFrame:
    """Words to take per source: shares by weight, each at most
    ``max_repeats`` times what the source has, the excess shared again.

    With the sources ordered by their limit per weight, the level every
    unlimited source reaches is the largest of the levels that result when
    the first 0, 1, 2, ... of them are held at their limits.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    ranked = (sources.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    up = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    held = F.coalesce(F.sum("limit").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(budget_share)
    levels = ranked.withColumn("level", (budget - held) / open_weight)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame, steps=STEPS, bits=STEP_BITS) -> DataFrame:
    """Per source: ``repeats`` (how often all its documents are taken) and
    ``threshold`` (documents with a smaller place are taken once more)."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cut = (targets.withColumn("repeats", whole.cast("bigint"))
           .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
           .withColumn("range", F.lit(0).cast("bigint")))
    for step in range(steps):
        shift = bits * (steps - 1 - step)
        spot = F.expr(f"shiftright(place, {shift})")
        inside = sizes.select(F.col("source").alias("s"), "size", spot.alias("spot"))
        if step:
            wanted = cut.select(F.col("source").alias("t"), "range")
            inside = inside.join(wanted, F.col("s").eqNullSafe(F.col("t"))
                                 & (F.expr(f"shiftright(spot, {bits})") == F.col("range"))).drop("t", "range")
        sums = inside.groupBy("s", "spot").agg(F.sum("size").alias("words"))
        before = Window.partitionBy("s").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        last = step == steps - 1
        # The last range goes in when most of it fits; earlier ones are only searched.
        fits = F.col("before") + (F.col("words") / 2.0 if last else F.col("words")) <= F.col("left")
        crossing = (cut.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
                    .groupBy("source", "source_size", "target", "repeats", "left", "range")
                    .agg(F.min(F.when(~fits, F.struct("spot", "before"))).alias("at"),
                         F.max("spot").alias("end"), F.max(F.col("before") + F.col("words")).alias("all")))
        cut = materialize(crossing.select(
            "source", "source_size", "target", "repeats",
            # Without a crossing range the whole stretch is taken.
            (F.col("left") - F.coalesce("at.before", "all", F.lit(0))).alias("left"),
            F.coalesce("at.spot", F.col("end") + 1, F.expr(f"shiftleft(range, {bits})")).alias("range")), "mix-cut")
    return cut.select("source", "source_size", "target", "repeats", F.col("range").alias("threshold"))


def mark_mix(docs: DataFrame, weights=WEIGHTS, budget_share=BUDGET_SHARE, max_repeats=MAX_REPEATS,
             seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with size (words), source_size, target and
    ``copies``, the number of times the mix takes it.

    A null source is a source of its own, last in order. A null or blank
    text has size 0. Rows repeated with the same doc_id and text share one
    fate. A source's words come within about one document of its target. An
    empty table gives an empty result; columns of ``docs`` named like the
    added ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "_place")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text()), 64 - STEPS * STEP_BITS)
    sized = docs.withColumn("size", word_count()).withColumn("_place", place)
    sizes = materialize(sized.select("source", "size", F.col("_place").alias("place")), "mix-sizes")
    cuts = hash_thresholds(sizes, source_targets(sizes, weights, budget_share, max_repeats))
    cuts = cuts.withColumnRenamed("source", "_source")
    extra = (F.col("_place") < F.col("threshold")).cast("bigint")
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select(*docs.columns, "size", "source_size", "target",
                    F.least(F.col("repeats") + extra, F.lit(max_repeats)).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    marked = mark_mix(docs, **options).filter("copies > 0")
    return (marked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select(*docs.columns))
