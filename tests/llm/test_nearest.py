"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm.nearest import Quantised, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).astype("f4").tolist()) for i in range(300)]
    common = rows[5][1]
    rows += [(1_000 + i, common) for i in range(200)]  # a large group of copies
    rows += [(10, rows[10][1]), (10, rows[11][1])]  # a repeated row and a repeated id
    rows += [(2_000 + i, (np.array(common) * (1 + i)).astype("f4").tolist()) for i in range(3)]  # equal directions
    return rows


def brute_force(rows, count):
    matrix = np.array([v for _, v in rows], dtype=float)
    matrix /= np.sqrt((matrix ** 2).sum(axis=1))[:, None]
    found = []
    for at, (i, _) in enumerate(rows):
        if i % 10 == 0:
            near = sorted((-round(s, 9), j) for k, (s, (j, _)) in enumerate(zip(matrix @ matrix[at], rows)) if k != at)
            found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(near[:count])]
    return sorted(found)


@pytest.mark.parametrize("blocks", [{}, {"query_block": 7, "candidate_block": 40}])
def test_neighbours_match_brute_force(spark, vectors, blocks):
    useless = [(20, None), (None, [1.0] * 8), (30, [0.0] * 8), (40, [1.0, None] * 4), (50, [float("nan")] * 8),
               (60, [float("inf")] * 8), (70, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in vectors + useless], SCHEMA).repartition(4)
    found = nearest_neighbours(df, F.col("vec_id") % 10 == 0, 5, **blocks).collect()
    got = sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in found)
    want = brute_force(vectors, 5)
    # Scores of equal directions may differ in the last digit, which settles their order.
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=2e-9)
    distinct = [(g, w) for g, w in zip(got, want) if w[2] < 300 and w[3] < 0.999]
    assert len(distinct) > 100 and all(g[2] == w[2] for g, w in distinct)


def test_few_rows_and_other_lengths(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [1.0, 0.0, 0.0], 0)], SCHEMA)
    found = nearest_neighbours(df, F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(0, 1), (1, 0)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_error_bounds_hold():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 16)), rng.standard_t(2, size=(60, 16))
    near, off = Quantised(a).cosines(Quantised(b), slice(None))
    exact = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
    assert (np.abs(near - exact) <= off).all() and off.max() < 0.1
