"""Packing token pieces into sequences by exact-complement hashing.

Piece lengths are whole numbers up to the sequence length, so the packing
problem is a table of counts per length however large the corpus is. The
solver works on those counts: for the longest length left it looks up one,
two or three lengths that fill the gap exactly and uses the combination as
often as the counts allow. What has no exact complement goes to the tightest
gap that holds it. Spark counts the lengths, and places the pieces by their
number within their length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import materialize, number_rows
from searchlens.llm.tokens import token_pieces

SEQUENCE_TOKENS = 2048
PLACES = ["_length", "_first", "_end", "_sequence", "offset"]


def exact_complement(gap: int, left: Counter) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``."""
    if left[gap] > 0:
        return (gap,)
    lengths = sorted((n for n, c in left.items() if c > 0 and n < gap), reverse=True)
    free = set(lengths)

    def pair(total: int, top: int):
        for a in lengths:
            if a > top or a >= total:
                continue
            if 2 * a < total:
                return None
            b = total - a
            if b in free and (a != b or left[a] > 1):
                return a, b
        return None

    if found := pair(gap, gap):
        return found
    for a in lengths:
        if 3 * a < gap:
            return None
        if rest := pair(gap - a, a):
            need = Counter((a, *rest))
            if all(left[n] >= c for n, c in need.items()):
                return (a, *rest)
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, lengths in order). Every step uses up a length
    or a group of equal sequences, so the plan's length follows the number of
    distinct lengths, not of pieces."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    done: list[tuple[int, tuple[int, ...]]] = []
    rest: list[tuple[int, int]] = []
    for length in sorted(left, reverse=True):
        while left[length] > 0:
            if length == size:
                done.append((left[length], (length,)))
                left[length] = 0
                break
            left[length] -= 1  # the piece to be completed is not its own complement
            fill = exact_complement(size - length, left)
            left[length] += 1
            if fill is None:
                rest.append((length, left[length]))
                left[length] = 0
                break
            need = Counter((length, *fill))
            times = min(left[n] // c for n, c in need.items())
            left.subtract({n: c * times for n, c in need.items()})
            done.append((times, (length, *fill)))
    return done + best_fit(rest, size)


def best_fit(pieces: list[tuple[int, int]], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit of (length, count), longest first, in bulk: equal pieces fill
    equal gaps together."""
    open_by_gap: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length, count in sorted(pieces, reverse=True):
        while count:
            gap = min((g for g, found in open_by_gap.items() if found and g >= length), default=None)
            if gap is None:
                each = min(size // length, count)
                times = count // each
                open_by_gap[size - each * length].append((times, (length,) * each))
                count -= times * each
                continue
            times, held = open_by_gap[gap].pop()
            used = min(times, count)
            if times > used:
                open_by_gap[gap].append((times - used, held))
            open_by_gap[gap - length].append((used, (*held, length)))
            count -= used
    return [group for found in open_by_gap.values() for group in found]


def placement_rows(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, end number, first sequence, offset)."""
    rows, taken, sequence = [], Counter(), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with the
    sequence_id and the offset each takes there.

    Lengths must lie between 1 and ``size``. Repeated rows are pieces of
    their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(n is None or not 1 <= n <= size for n in counts):
        raise ValueError(f"piece lengths must be between 1 and {size}")
    # From a list of rows, Spark would start more Python workers on the executors only to read it.
    rows = np.array(placement_rows(plan_sequences(counts, size)), dtype=np.int64).reshape(-1, len(PLACES))
    places = spark.createDataFrame(pa.table(dict(zip(PLACES, rows.T))))
    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], sum(counts.values()), "_number")
    # The plan has a few rows per distinct length, at most some tens of thousands.
    placed = numbered.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                           & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
    return placed.select(*pieces.columns,
                         (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``size``
    tokens: one row per piece with its place, and its token ids (binary,
    little-endian 32 bits) if ``with_ids``."""
    pieces = materialize(token_pieces(docs, tokenizer_path, size, end_id, with_ids), "token-pieces")
    return pack_pieces(pieces, size)
