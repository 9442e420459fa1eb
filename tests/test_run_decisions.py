"""Significance, champions and trade-offs against brute force."""

import math
import os
import random
from collections import defaultdict
from statistics import variance

import pytest
from pyspark.sql import functions as F

from tabml.operators import roc
from tabml.operators.deliveries import Deliveries
from tabml.plans import run_decisions, tracking
from tabml.sources.tables import RUN_METRICS, SCORED_ROWS, TRACKED_RUNS, read_table


def placements(scores):
    """AUC and standard error of (score, label) pairs, by comparing all pairs."""
    pos, neg = ([s for s, y in scores if y == k] for k in (1.0, 0.0))
    share = lambda x, others, sign: sum((sign * (x - o) > 0) + (x == o) / 2 for o in others) / len(others)
    if not pos or not neg:
        return None, None
    v, w = [share(p, neg, 1) for p in pos], [share(n, pos, -1) for n in neg]
    error = math.sqrt(variance(v) / len(v) + variance(w) / len(w)) if min(len(v), len(w)) > 1 else None
    return sum(v) / len(v), error


def test_auc_errors_equal_brute_force_and_depend_on_the_order_only(spark):
    draw = random.Random(9)
    groups = {f"g{i}": [(draw.choice([draw.random(), draw.randrange(4) / 4]), float(draw.random() < share))
                        for _ in range(n)]
              for i, (n, share) in enumerate([(60, 0.3), (3, 0.5), (4, 0.5), (1, 1), (40, 0.0), (90, 0.9), (2, 0.5)])}
    groups["same"] = [(0.5, 1.0), (0.5, 0.0), (0.5, 1.0), (0.5, 0.0)]
    rows = spark.createDataFrame([(g, s, y) for g, own in groups.items() for s, y in own], "g string, score double, label double")
    for df in (rows, rows.withColumn("score", F.exp("score") * 7 - 100)):
        found = {r.g: r for r in roc.auc_with_error(roc.score_histogram(df, ["g"]), ["g"], n_blocks=5).collect()}
        assert set(found) == set(groups)
        for g, own in groups.items():
            auc, error = placements(own)
            assert found[g].auc == pytest.approx(auc) and found[g].std_error == pytest.approx(error)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_significance(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    experiment = {r.run_uuid: r.experiment_id for r in read_table(spark, folder, TRACKED_RUNS).collect()}
    scores = defaultdict(list)
    for r in set(map(lambda r: (r.run_uuid, r.person_id, r.label, tuple(map(repr, r.raw_prediction)), repr(r.probability),
                                r.prediction, r.scored_at), read_table(spark, folder, SCORED_ROWS).collect())):
        score = float(r[3][1])
        if r[2] is not None and math.isfinite(r[2]) and math.isfinite(score) and r[0] in experiment:
            scores[r[0]].append((score, r[2]))
    small = {run: placements(own) for run, own in scores.items() if len(own) < 1200}
    rows = {r.run_uuid: r for r in run_decisions.auc_significance_vs_best(spark, folder).collect()}
    assert set(rows) == set(scores)
    for run, (auc, error) in small.items():
        assert rows[run].auc == pytest.approx(auc) and rows[run].std_error == pytest.approx(error)
    for r in rows.values():
        others = [o for o in rows.values() if o.experiment_id == r.experiment_id and o.std_error is not None]
        best = min(others, key=lambda o: (-o.auc, o.run_uuid), default=None)
        assert r.best_run == (best and best.run_uuid)
        worse = None if best is None or r.std_error is None else (
            best.auc - r.auc > 1.96 * math.hypot(r.std_error, best.std_error))
        assert r.clearly_worse == worse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_champions_deliver_one_current_row_per_person(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    whole = {r.run_uuid for r in tracking.saved_model_catalog(spark, folder).collect()
             if r.classifier_class and not r.corrupt_stages}
    champions = {}
    for r in sorted(tracking.compare_runs(spark, folder).collect(), key=lambda r: r["rank"]):
        if r.run_uuid in whole:
            champions.setdefault(r.experiment_id, r.run_uuid)
    expected, order = {}, {}
    for r in read_table(spark, folder, SCORED_ROWS).collect():
        for experiment in (e for e, run in champions.items() if run == r.run_uuid):
            p = r.probability[1]
            rank = (r.scored_at, -math.inf if math.isnan(p) else p, r.prediction)
            key = (experiment, r.person_id)
            if key not in order or rank > order[key]:
                order[key], expected[key] = rank, (r.run_uuid, r.scored_at, repr(p), r.prediction)
    found = run_decisions.champion_predictions(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.experiment_id, r.person_id): (r.run_uuid, r.scored_at, repr(r.probability_1), r.prediction)
            for r in found} == expected


def test_a_delivery_replaces_the_last_one_or_changes_nothing(spark, tmp_path):
    store = Deliveries(spark, str(tmp_path / "d"), "g", "g long, x string")
    rows = lambda *r: spark.createDataFrame(r, "g long, x string") if r else spark.createDataFrame([], "g long, x string")
    groups = lambda *g: spark.createDataFrame([(i,) for i in g], "g long")
    read = lambda: sorted(map(tuple, store.read().collect()))
    assert read() == []
    store.replace(groups(1, 2), rows((1, "a"), (1, "b"), (2, "c")))
    store.replace(groups(1), rows((1, "new")))
    assert read() == [(1, "new"), (2, "c")]
    fails = rows((2, "half"), (2, "way")).withColumn("x", F.when(F.col("x") == "way", F.raise_error(F.lit("stop"))).otherwise(F.col("x")))
    with pytest.raises(Exception, match="stop"):
        store.replace(groups(2), fails)
    assert read() == [(1, "new"), (2, "c")]
    store.replace(groups(2), rows())
    assert read() == [(1, "new")]


def test_trade_offs_equal_brute_force(spark):
    draw = random.Random(2)
    runs = [(f"r{i}", draw.randrange(12) / 12, [float(draw.randrange(5)) for _ in range(draw.randrange(4))]) for i in range(80)]
    ranked = spark.createDataFrame([(r, 1, "NB", auc) for r, auc, _ in runs], "run_uuid string, experiment_id long, algorithm string, auc double")
    children = [(f"{r}-{k}", r, s) for r, _, cost in runs for k, s in enumerate(cost)]
    children += [("r0-nan", "r0", math.nan), ("r1-inf", "r1", math.inf)]
    tracked = spark.createDataFrame([(c, p) for c, p, _ in children], "run_uuid string, parent_run_uuid string")
    metrics = spark.createDataFrame([(c, "fit_seconds", s) for c, _, s in children], "run_uuid string, key string, value double").selectExpr(
        "*", "timestamp'2024-01-01' as logged_at", "0L as step", "isnan(value) as is_nan")
    known = [(auc, sum(cost), r) for r, auc, cost in runs if cost]
    expected = {r for auc, cost, r in known if not any(
        a >= auc and c <= cost and (a > auc or c < cost) for a, c, _ in known)}
    found = run_decisions.trade_offs_frame(ranked, tracked, metrics)
    assert {r.run_uuid for r in found.collect()} == expected


def test_trade_offs_of_a_folder(spark, sf001):
    rows = sorted(run_decisions.run_trade_offs(spark, sf001).collect(), key=lambda r: r.tuning_seconds)
    assert rows and [r.auc for r in rows] == sorted(r.auc for r in rows)
    assert read_table(spark, sf001, RUN_METRICS).count() > len(rows)


def test_params_keep_their_text(spark):
    content = '{"class": "a.classification.X", "timestamp": 5, "paramMap": {"a": 0.10, "b": "x, \\"}: y", "c": [1.0, "p q"], "d": true}}'
    stages = spark.createDataFrame([("s/run1/artifacts/model/stages/0_x/metadata/part-00000", content)], "path string, content string")
    assert tracking.saved_model_catalog_frame(stages).first().params == {
        "a": "0.10", "b": '"x, \\"}: y"', "c": '[1.0,"p q"]', "d": "true"}
