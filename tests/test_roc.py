"""Exact ROC and AUC on small hand-worked inputs and against brute force."""

from __future__ import annotations

import math
import random

import pytest

from tabml.functions.columns import is_finite
from tabml.operators import roc

# Eight scored rows whose curve and AUC are worked out by hand.
SCORES = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.6, 1.0), (0.4, 0.0), (0.4, 0.0),
          (0.2, 1.0), (0.1, 0.0)]


def frame(spark, rows, group="r"):
    return spark.createDataFrame([(group, s, l) for s, l in rows], "g string, score double, label double")


def test_auc_of_worked_example(spark):
    res = roc.auc(frame(spark, SCORES), ["g"]).collect()
    assert res[0]["auc"] == pytest.approx(0.71875)
    assert (res[0]["positives"], res[0]["negatives"]) == (4, 4)


def test_curve_of_worked_example(spark):
    pts = roc.roc_points(roc.score_histogram(frame(spark, SCORES), ["g"]), ["g"]).collect()
    got = sorted(((p["threshold"], p["fpr"], p["tpr"]) for p in pts), key=lambda x: -x[0])
    expected = [(math.inf, 0, 0), (0.9, 0, 0.25), (0.8, 0.25, 0.5), (0.6, 0.25, 0.75),
                (0.4, 0.75, 0.75), (0.2, 0.75, 1.0), (0.1, 1.0, 1.0)]
    assert got == [(t, pytest.approx(f), pytest.approx(r)) for t, f, r in expected]


def test_nonfinite_scores_ranked_like_spark(spark):
    rows = SCORES + [(float("nan"), 0.0)]
    res = roc.auc(frame(spark, rows), ["g"]).collect()
    assert res[0]["auc"] == pytest.approx(0.575)
    kept = frame(spark, rows + [(float("-inf"), 1.0)]).where(is_finite("score"))
    assert roc.auc(kept, ["g"]).collect()[0]["auc"] == pytest.approx(0.71875)


def test_drop_intermediate_removes_only_even_steps(spark):
    rows = [(4.0, 1.0), (3.0, 1.0), (2.0, 1.0), (1.0, 0.0)]
    pts = roc.roc_points_drop_intermediate(roc.score_histogram(frame(spark, rows), ["g"]), ["g"])
    assert sorted(p["threshold"] for p in pts.collect()) == [1.0, 2.0, 4.0, math.inf]


def test_one_class_gives_null_auc(spark):
    res = roc.auc(frame(spark, [(0.3, 1.0), (0.5, 1.0)]), ["g"]).collect()
    assert res[0]["auc"] is None


def brute_auc(rows):
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("blocks", [1, 3, 17])
def test_many_groups_and_blocks_match_brute_force(spark, blocks):
    rnd = random.Random(blocks)
    data = {g: [(float(rnd.randint(0, 30)), float(rnd.random() < 0.4)) for _ in range(n)]
            for g, n in [("hot", 3000), ("a", 50), ("b", 7), ("c", 400)]}
    df = spark.createDataFrame([(g, s, l) for g, rows in data.items() for s, l in rows],
                               "g string, score double, label double")
    res = {r["g"]: r["auc"] for r in roc.auc(df, ["g"], n_blocks=blocks).collect()}
    for g, rows in data.items():
        assert res[g] == pytest.approx(brute_auc(rows), abs=1e-12)


def test_curve_laws_and_area(spark):
    rnd = random.Random(7)
    rows = [(rnd.random(), float(rnd.random() < 0.3)) for _ in range(2000)]
    hist = roc.score_histogram(frame(spark, rows), ["g"])
    pts = sorted(roc.roc_points(hist, ["g"], n_blocks=5).collect(), key=lambda p: -p["threshold"])
    assert pts[0]["tp"] == 0 and pts[0]["fp"] == 0
    assert all(a["tp"] <= b["tp"] and a["fp"] <= b["fp"] for a, b in zip(pts, pts[1:]))
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(brute_auc(rows), abs=1e-12)


def test_plot_points_are_bounded_and_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.random(), float(rnd.random() < 0.5)) for _ in range(5000)]
    hist = roc.score_histogram(frame(spark, rows), ["g"])
    full = {p["threshold"]: (p["tp"], p["fp"]) for p in roc.roc_points(hist, ["g"]).collect()}
    plot = roc.roc_plot_points(hist, ["g"], n_blocks=4).collect()
    assert len(plot) <= 2002
    counts, exact = (sorted({tp + fp for tp, fp in points}) for points in (
        [(p["tp"], p["fp"]) for p in plot], full.values()))
    after = dict(zip(exact, exact[1:]))
    assert all(b - a <= len(rows) / 1000 or after[a] == b for a, b in zip(counts, counts[1:]))
    assert all(full[p["threshold"]] == (p["tp"], p["fp"]) for p in plot)
    assert math.inf in {p["threshold"] for p in plot}
    assert min(p["threshold"] for p in plot) == min(full)


def test_binned_auc_is_close_to_exact(spark):
    rnd = random.Random(11)
    rows = [(rnd.gauss(l, 1.0), l) for l in (float(rnd.random() < 0.3) for _ in range(20000))]
    hist = roc.score_histogram(frame(spark, rows), ["g"])
    exact = roc.auc_from_histogram(hist, ["g"]).collect()[0]["auc"]
    binned = roc.binned_auc(hist, ["g"], bins=1000).collect()[0]["auc"]
    assert binned == pytest.approx(exact, rel=0.01)


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "g string, score double, label double")
    assert roc.auc(empty, ["g"]).count() == 0
    assert roc.roc_points(roc.score_histogram(empty, ["g"]), ["g"]).count() == 0


def test_other_label_values_count_as_neither_class(spark):
    rows = [(0.9, 1.0), (0.1, 0.0), (0.5, 2.0)]
    res = roc.auc(frame(spark, rows), ["g"]).collect()[0]
    assert (res["positives"], res["negatives"], res["auc"]) == (1, 1, 1.0)
