import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import hard_negatives as module
from tabml.llm.hard_negatives import VectorTree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, k):
    """Every score of every anchor, by the definition."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, label in (r for r in whole if r[0] % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, v, other in whole if i != anchor)
        for positive, pid, _ in [s for s in scores if s[2]][:k]:
            near = [s for s in scores if not s[2] and -80 * positive <= -100 * s[0] <= -100 * positive][:k]
            out += [(anchor, pid, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(out)


def vectors(n, spread):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    rows = []
    for i in range(n):
        # A third of the rows are copies of one vector.
        x = centres[0] if i % 3 == 0 else centres[i % 12] + spread * draw.normal(size=6)
        rows.append((i, [float(np.float32(v)) for v in x / np.linalg.norm(x)], int(draw.integers(4)), "x"))
    odd = [None, [0.1, None], [float("nan")] * 6, [float("inf")] * 6, [], [0.5], [0.25] * 4]
    return rows + [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(n + 10, [0.3] * 6, None, "x")]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "ROWS", 50)
    monkeypatch.setattr(module, "SEARCHES", 20)
    monkeypatch.setattr(module, "FAN", 5)
    rows = vectors(400, spread)
    random.Random(1).shuffle(rows)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_the_tree_leaves_out_most_leaves_of_clustered_rows(spark):
    rows = spark.createDataFrame(vectors(3000, 0.02)[:3000], SCHEMA).selectExpr(
        "vec_id id", "cast(label as long) label", "embedding vector")
    tree = VectorTree(rows)
    anchors = np.stack([r.vector for r in tree.rows.limit(50).collect()])
    scores = (anchors ** 2).sum(1)
    first = np.stack([tree.levels[0].reached(0, a[None], np.array([0.97 * s]), np.array([s])) for a, s in zip(anchors, scores)])
    filled = (tree.levels[0].greatest[0][:, -1] >= 0).sum()
    assert first.any(2).all() and first.sum() < 0.5 * filled * len(anchors)


def test_without_rows_or_anchors(spark):
    rows = spark.createDataFrame(vectors(40, 1.0), SCHEMA)
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows.where("false"), F.lit(True)).count() == 0
