"""Hard negatives against scoring every pair of vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from textbayes.llm import negatives

VECTORS = "vec_id bigint, embedding array<float>, label int, seeker string"


def plain_negatives(rows, every):
    known = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, v, label in known:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(k, -s) for s, k, other in scored if other != label and -50 * positive <= -100 * s <= -95 * positive]
            found += [(i, j, rank, k, -positive, score) for rank, (k, score) in enumerate(fitting[:3], 1)]
    return found


def made_up(n, width, seed, scale=1.0):
    """Vectors around ten directions, with a third of them equal and some odd rows; all invented."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(10, width))
    points = centres[rng.integers(0, 10, n)] + rng.normal(size=(n, width)) * rng.choice([0.2, 1, 3], (n, 1))
    points *= scale / np.linalg.norm(points, axis=1, keepdims=True)
    points[rng.random(n) < 0.33] = points[0]
    rows = [(i, p.astype(np.float32).tolist(), int(rng.integers(0, 4)), "x") for i, p in enumerate(points)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width, [0.5], []]
    return rows + [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, rows[1][1], 1, "x"), (n + 20, rows[1][1], None, "x")]


@pytest.mark.parametrize(("scale", "limits"), [(1.0, {}), (300.0, {"WALK": 7, "MOST_IN_CLUSTER": 3, "ANCHORS_IN_CLUSTER": 5}), (1e6, {"ANCHORS_IN_BLOCK": 60})])
def test_same_as_scoring_all_pairs(spark, scale, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    rows = made_up(400, 8, int(scale), scale)
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = [tuple(row) for row in negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()]
    expected = plain_negatives(rows, 3)
    assert len(expected) > 500 and sorted(found) == sorted(expected)


def test_a_walk_ends_early():
    """Members stop where the bound is below what they have: far vectors are never scored."""
    near, far = np.tile([256.0, 0, 0], (600, 1)), np.tile([0, 0, 256.0], (6000, 1))
    vectors, one = np.concatenate([near, far]), np.array([1])
    seekers = negatives.Seekers(one * -1, one, np.array([[256.0, 0, 0]]), one * negatives.LOWEST, one * negatives.HIGHEST, one * negatives.LOWEST, one * negatives.HIGHEST)
    cluster = seekers.clusters()[0]
    best = negatives.Best(seekers, cluster[2], 5)
    added = []
    best.add = lambda who, ids, scores, add=best.add: (added.append(len(ids)), add(who, ids, scores))
    negatives.walk(seekers, cluster, best, True, np.arange(6600), np.ones(6600, int), vectors)
    assert sum(added) == 600 and best.ids.tolist() == [0, 1, 2, 3, 4]


def test_no_rows_or_no_anchors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [0.5, 0.5], 1, "x")], VECTORS)
    assert negatives.hard_negatives(one, F.lit(False)).count() == 0
    assert negatives.hard_negatives(one, F.lit(True)).count() == 0
