"""Hard negatives against all inner products, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.llm import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def _vectors():
    """Clusters of near copies, equal vectors, scattered ones, and odd rows."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * (0.05 if i % 3 else 1)).tolist(), i % 4, "x") for i in range(900)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 3, "x") for i in range(900, 960)]
    rows += [(1000, [0.0] * 6, 1, "x"), (1001, [2.0, 1.0], 2, "x"), (1002, [], 2, "x"), (1100, [-9.0] * 6, 7, "x")]
    rows += [(1200, None, 1, "x"), (1201, [1.0, None], 1, "x"), (1202, [float("nan")], 1, "x"), (1203, [float("inf")], 1, "x"), (1300, [1.0], None, "x")]
    return [*rows, (None, [1.0], 1, "x"), rows[5], rows[100]]


def _plain(rows):
    known = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = label, np.array([*(int(np.floor(256 * x)) for x in vector), *[0] * (6 - len(vector))])
    found = []
    for anchor in (i for i in known if i % 50 == 0):
        label, vector = known[anchor]
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in known.items() if i != anchor)
        others = [(i, -s) for s, i in ranked if known[i][0] != label]
        for positive, score in [(i, -s) for s, i in ranked if known[i][0] == label][:5]:
            fits = [(i, s) for i, s in others if 30 * score <= 100 * s <= 90 * score][:10]
            found += [(anchor, positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 22, 30])
def test_hard_negatives(spark, monkeypatch, block):
    """All anchors at once, and in several blocks."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SHARD", 200)
    rows = _vectors()
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_balls_cover_their_vectors():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(300, 5)), rng.normal(size=(1, 5)) + rng.normal(size=(400, 5)) / 100, np.ones((50, 5))])
    order, centres, radii, spans, below = hard_negatives.cover(points)
    assert sorted(order) == list(range(len(points))) and len(centres) > 3
    for centre, radius, (start, end), (first, last) in zip(centres, radii, spans, below, strict=True):
        assert np.linalg.norm(points[order[start:end]] - points[centre], axis=1).max() <= radius + 1e-9
        assert first == last or [spans[first][0], spans[last - 1][1]] == [start, end]


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") >= 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "x")], VECTORS)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") >= 0).count() == 0
