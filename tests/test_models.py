"""Model jobs on the sf0.01 tables: closed forms, quality floors, saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators import roc
from tabml.operators.models import NAIVE_BAYES, load_model
from tabml.plans import features, training
from tabml.plans.census import modelling_rows


@pytest.fixture(scope="module")
def assembled(spark, sf001):
    rows = features.assembled_features(spark, sf001).collect()
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    return train, test


def closed_form(train, lam):
    x = np.array([r["features"] for r in train])
    y = np.array([r["label"] for r in train])
    k, d = 2, x.shape[1]
    sums = np.stack([x[y == c].sum(axis=0) for c in (0.0, 1.0)])
    theta = np.log(sums + lam) - np.log(sums.sum(axis=1, keepdims=True) + lam * d)
    counts = np.array([(y == c).sum() for c in (0.0, 1.0)])
    prior = np.log(counts + lam) - np.log(len(y) + lam * k)
    return prior, theta


def test_naive_bayes_matches_closed_form(spark, sf001, assembled):
    train, _ = assembled
    prior, theta = closed_form(train, 1.0)
    got = {(r["label"], r["slot"]): r["log_prob"]
           for r in training.fit_naive_bayes(spark, sf001).collect()}
    for c in (0, 1):
        assert got[(float(c), -1)] == pytest.approx(prior[c], abs=1e-12)
        for j in range(theta.shape[1]):
            assert got[(float(c), j)] == pytest.approx(theta[c, j], abs=1e-9)


def test_naive_bayes_scores_match_closed_form(spark, sf001, assembled):
    train, test = assembled
    prior, theta = closed_form(train, 1.0)
    got = {r["person_id"]: r for r in training.naive_bayes_test_scores(spark, sf001).collect()}
    assert len(got) == len(test)
    for r in test[:300]:
        raw = prior + theta @ np.array(r["features"])
        g = got[r["person_id"]]
        assert g["raw_0"] == pytest.approx(raw[0], rel=1e-9)
        assert g["raw_1"] == pytest.approx(raw[1], rel=1e-9)
        assert g["prediction"] == (1.0 if raw[1] > raw[0] else 0.0)


def auc_of(spark, df, score):
    kept = df.where(F.col(score).isNotNull() & ~F.isnan(score)).withColumn("g", F.lit(1))
    return roc.auc(kept, ["g"], score=score).collect()[0]["auc"]


def test_decision_tree_quality_and_repeat(spark, sf001):
    a = training.fit_decision_tree(spark, sf001)
    assert auc_of(spark, a, "probability_1") >= 0.70
    rows = a.collect()
    assert len({r["probability_1"] for r in rows}) <= 64
    b = training.fit_decision_tree(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


def test_random_forest_quality_and_repeat(spark, sf001):
    a = training.fit_random_forest(spark, sf001)
    assert auc_of(spark, a, "probability_1") >= 0.76
    rows = a.collect()
    assert all(abs(r["raw_0"] + r["raw_1"] - 20.0) < 1e-9 for r in rows)
    b = training.fit_random_forest(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


def test_logistic_regression_has_every_slot(spark, sf001):
    coef = training.fit_logistic_regression(spark, sf001).collect()
    layout = features.feature_encoding_train_apply(spark, sf001).count()
    assert len(coef) == layout + 1
    assert any(r["slot"] == -1 and r["slot_name"] == "intercept" for r in coef)


def test_damaged_model_folder_is_refused(spark, tmp_path):
    stage = tmp_path / "model" / "stages" / "0_x" / "metadata"
    stage.mkdir(parents=True)
    # A made-up, truncated metadata file.
    (stage / "part-00000").write_text('{"class": "org.apache.spark.ml.feature.StringIndexerM')
    with pytest.raises(ValueError):
        load_model(spark, str(tmp_path / "model"))


def test_damaged_pipeline_metadata_is_refused(spark, sf001, tmp_path):
    rows = modelling_rows(spark, sf001)
    model = training.full_pipeline(NAIVE_BAYES, {"smoothing": "1"}).fit(
        rows.where(F.col("split") == "train"))
    path = str(tmp_path / "model")
    model.write().save(path)
    assert load_model(spark, path) is not None
    meta = next((tmp_path / "model" / "metadata").glob("part-*"))
    # Made-up damage: the pipeline's own metadata file is cut short.
    meta.write_text(meta.read_text()[:40])
    with pytest.raises(ValueError):
        load_model(spark, path)
