"""Found neighbours equal those of comparing all vectors; keys follow a Hilbert curve."""

from __future__ import annotations

import numpy as np
import pytest

from comercia.llm.vector_search import hilbert_keys, search_nearest


def test_curve_visits_each_cell_and_moves_one_step():
    side = np.arange(8)
    cells = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_neighbours_equal_plain_search(spark, spread):
    draw = np.random.default_rng(8)
    # Made-up vectors: clusters or one cloud, with copies, different lengths and unusable rows.
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(0, 12, 1500)] + spread * 4 * draw.normal(size=(1500, 16))
    points[200:260] = points[200]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    bad = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], []]
    table = spark.createDataFrame(rows + [(10_000 + 20 * i, b, "x") for i, b in enumerate(bad)], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in search_nearest(table, window=128, pack=16).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    for q, found in got.items():
        scores = np.einsum("ij,j->i", points, points[q])
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:20]
        assert [f[0] for f in found] == list(range(1, 21))
        assert [f[2] for f in found] == pytest.approx(scores[order])
        assert [f[1] for f in found] == order


def test_few_or_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in search_nearest(few).collect()] == [(0, 1, 1, 0.5)]
    assert search_nearest(few.where("false")).count() == 0
