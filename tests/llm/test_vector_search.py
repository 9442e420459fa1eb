import math
import random

import pytest
from pyspark.sql import functions as F

from tabml.llm import vector_search
from tabml.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def brute_force(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if usable(v)}
    out = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    draw = random.Random(3)
    vectors = [[draw.choice([-0.5, 0.25, 0.1, 0.9]) for _ in range(3)] for _ in range(90)]
    vectors += [None, [0.1, None, 0.2], [0.1, float("nan"), 0.2], [float("inf"), 0.0, 0.0], [], [0.5], [0.25]]
    return [(i, v, "other") for i, v in enumerate(vectors)]


@pytest.mark.parametrize(("k", "tile", "exact"), [(10, 2048, 2 ** 53), (4, 16, 2 ** 53), (4, 16, 1)])
def test_matches_brute_force_with_ties_and_odd_vectors(spark, rows, monkeypatch, k, tile, exact):
    monkeypatch.setattr(vector_search, "TILE", tile)
    monkeypatch.setattr(vector_search, "EXACT", exact)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    found = nearest(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, k)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, k)


def test_without_queries_or_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert nearest(docs, F.lit(False)).count() == 0
    assert nearest(docs.where("false"), F.lit(True)).count() == 0
