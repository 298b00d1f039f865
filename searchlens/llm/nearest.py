"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block in one cell. A cell holds its queries, and candidates
stream past in tiles. A tile's cosines come from a matrix product of 8-bit
codes; the quantisation error of either vector bounds how far such a cosine
can be off. Only pairs that may still be among a query's nearest are computed
again from the original vectors, and enter the query's heap.

The work is queries times candidates, whatever the data look like, so the
result is exact. At scale, ask for a share of the rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import ship_package

NEIGHBOURS = 5
QUERY_BLOCK = 200_000  # rows a cell holds: about 350 bytes each for 64 numbers, and their heaps
CANDIDATE_BLOCK = 1_000_000  # rows that stream through a cell
LEAST_CELLS = 8
QUERY_TILE = 1_024  # queries multiplied at once
PAIRS_AT_ONCE = 1 << 16
LEVELS = 127  # of an 8-bit code on either side of zero
ROUNDING = 1e-6  # of bounds kept as 32-bit floats

FOUND = "query_row bigint, query_id bigint, vec_id bigint, score double"


class Quantised:
    """Unit vectors as 8-bit codes. ``scale * code`` differs from the unit
    vector by a remainder of length ``error``."""

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(np.float64)
        largest = np.abs(wide).max(axis=1, keepdims=True)
        wide /= largest  # keeps squares of very large or small numbers finite
        unit = wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]
        scale = np.abs(unit).max(axis=1) / LEVELS
        self.codes = np.rint(unit / scale[:, None]).astype(np.int8)
        self.scale = scale.astype(np.float32)
        self.error = np.sqrt(((unit - self.codes * scale[:, None]) ** 2).sum(axis=1)).astype(np.float32)

    def cosines(self, other: "Quantised", rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Approximate cosines of some rows with all of ``other``, and how far
        off they can be. Products of codes are whole numbers that 32-bit
        floats hold exactly up to a thousand dimensions, so the fast
        floating-point product serves; longer vectors take 64 bits."""
        kind = np.float32 if self.codes.shape[1] * LEVELS ** 2 < 1 << 24 else np.float64
        product = self.codes[rows].astype(kind) @ other.codes.astype(kind).T
        product *= self.scale[rows, None]
        product *= other.scale
        mine = self.error[rows, None]
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
        return product, mine + (1 + mine) * other.error + ROUNDING


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def first_copies(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest ids of each distinct vector. Further
    copies score the same, so they come after these for every query."""
    order = np.lexsort((rows, ids))
    raw = np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, group = np.unique(raw, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    nth = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
    return order[by_group[nth < count]]


class Cell:
    """The queries of one cell and the nearest candidates they have met."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int):
        self.vectors, self.ids, self.rows, self.count = vectors, ids, rows, count
        self.quantised = Quantised(vectors)
        self.heaps: list[list] = [[] for _ in ids]  # worst first: (score, -vec_id, -row)
        self.worst = np.full(len(ids), -np.inf)

    def meet(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        chosen = first_copies(vectors, ids, rows, self.count + 1)  # one of them may be the query itself
        vectors, ids, rows = vectors[chosen], ids[chosen], rows[chosen]
        tile = Quantised(vectors)
        for first in range(0, len(self.ids), QUERY_TILE):
            part = slice(first, first + QUERY_TILE)
            near, off = self.quantised.cosines(tile, part)
            own = self.rows[part, None] == rows
            least = self.worst[part]
            if len(ids) > self.count and np.isneginf(least).any():
                # No full heap yet, but this many candidates of the tile reach this cosine for certain.
                sure = np.where(own, -np.inf, near - off)
                least = np.maximum(least, np.partition(sure, -self.count, axis=1)[:, -self.count])
            q, c = np.nonzero((near + off >= least[:, None]) & ~own)
            for at in range(0, len(q), PAIRS_AT_ONCE):
                self.offer(q[at:at + PAIRS_AT_ONCE] + first, c[at:at + PAIRS_AT_ONCE], vectors, ids, rows)

    def offer(self, q: np.ndarray, c: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = cosine(self.vectors[q], vectors[c])
        able = scores >= self.worst[q]
        for query, score, vec_id, row in zip(q[able].tolist(), scores[able].tolist(), ids[c[able]].tolist(), rows[c[able]].tolist()):
            heap, entry = self.heaps[query], (score, -vec_id, -row)
            if len(heap) < self.count:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.count:
                self.worst[query] = heap[0][0]

    def found(self) -> pd.DataFrame:
        kept = [(self.rows[i], self.ids[i], -vec_id, score) for i, heap in enumerate(self.heaps)
                for score, vec_id, _ in heap]
        return pd.DataFrame(kept, columns=["query_row", "query_id", "vec_id", "score"])


def _parts(batches: Iterator[pd.DataFrame]):
    """Runs of rows of one cell and kind: (cell, is candidate, vectors, ids, row numbers)."""
    for batch in batches:
        edge = (batch["cell"] != batch["cell"].shift()) | (batch["candidate"] != batch["candidate"].shift())
        for _, part in batch.groupby(edge.cumsum(), sort=False):
            yield (part["cell"].iat[0], part["candidate"].iat[0], np.stack(part["vector"].to_numpy()),
                   part["vec_id"].to_numpy(), part["row"].to_numpy())


def _nearest_in_cells(count: int):
    def search(batches):
        held, current, cell = [], None, None
        for key, is_candidate, *part in _parts(batches):
            if key != current:
                if cell:
                    yield cell.found()
                held, current, cell = [], key, None
            if not is_candidate:
                held.append(part)
                continue
            if held:
                cell, held = Cell(*(np.concatenate(x) for x in zip(*held)), count), []
            if cell:  # else no query was dealt into this cell
                cell.meet(*part)
        if cell:
            yield cell.found()
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS,
                       query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``count`` rows of ``vectors`` (vec_id, embedding) nearest to each
    row that ``is_query`` holds for, by cosine: query_id, rank (from 1),
    vec_id, score.

    Every row but the query's own is a candidate, copies and rows of the same
    vec_id included. Equal scores go by the smaller vec_id. Rows take no part
    if vec_id or the vector is null, or the vector is empty, all zeros, or
    holds a null, an infinity or a NaN. Vectors of different lengths are never
    compared. An empty table gives an empty result; other columns are not read.
    """
    ship_package(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    across = max(LEAST_CELLS, -(-sizes["rows"] // candidate_block))
    down = max(1, -(-sizes["queries"] // query_block))
    numbered = usable.withColumn("row", F.monotonically_increasing_id())

    def place(x, y, is_candidate: bool) -> Column:
        return F.struct((y * across + x).alias("block"), F.lit(is_candidate).alias("candidate"))

    mine = F.xxhash64("row")
    met = F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda y: place(F.pmod(mine, F.lit(across)), y, True))
    asked = F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda x: place(x, F.pmod(mine, F.lit(down)), False))
    dealt = numbered.select("row", "vec_id", "vector", F.explode(
        F.when(F.col("asks"), F.concat(met, asked)).otherwise(met)).alias("p")).select(
        F.concat_ws("/", F.size("vector"), "p.block").alias("cell"), "p.candidate", "row", "vec_id", "vector")
    found = (dealt.repartition("cell").sortWithinPartitions("cell", "candidate")
             .mapInPandas(_nearest_in_cells(count), FOUND))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, count)
    return (found.groupBy("query_row", "query_id").agg(best.alias("best"))  # ``count`` rows a cell
            .select("query_id", F.posexplode("best").alias("place", "b"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score")))
