"""Reports on tuning runs, from a small hand-worked store."""

from __future__ import annotations

import pytest

from tabml.plans.tracking import (compare_runs_by_tag_frame, tuning_cost_frame,
                                  winner_consistency_frame)


@pytest.fixture(scope="module")
def store(spark):
    """Main run m with two smoothing candidates; the second is the better one."""
    runs = spark.sql("""select run_uuid, parent_run_uuid, 1L experiment_id, 'FINISHED' status,
        timestamp'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, s) start_time,
        timestamp'2025-01-01 00:01:00' end_time
        from values ('m', null, 0), ('c0', 'm', 1), ('c1', 'm', 2) t(run_uuid, parent_run_uuid, s)""")
    params = spark.createDataFrame(
        [("c0", "smoothing", "0.5"), ("c1", "smoothing", "1.0"), ("m", "Algorithm", "Naive Bayes"),
         ("m", "Smoothing", "1")], "run_uuid string, key string, value string")
    metrics = spark.createDataFrame(
        [(c, "areaUnderROC", v, f) for c, v in (("c0", 0.6), ("c1", 0.7)) for f in range(3)]
        + [("c0", "fit_seconds", 4.0, 0), ("m", "auc", float("nan"), 0)],
        "run_uuid string, key string, value double, step long").selectExpr(
        "*", "timestamp'2025-01-01 00:00:00' logged_at", "isnan(value) is_nan")
    return runs, params, metrics


def test_winner_params(spark, store):
    runs, params, metrics = store
    row = winner_consistency_frame(runs, params, metrics).first()
    assert row.asDict() == {"run_uuid": "m", "algorithm": "Naive Bayes", "logged": {"smoothing": "1"},
                            "best": {"smoothing": "1.0"}, "consistent": True}
    extra = params.union(spark.createDataFrame([("m", "Max Bins", "32")], params.schema))
    assert not winner_consistency_frame(runs, extra, metrics).first().consistent


def test_tuning_cost(store):
    assert [tuple(r) for r in tuning_cost_frame(*store).collect()] == [("naive_bayes", 1, 2, 4.0, 60.0, 4.0)]


def test_nan_passes_no_threshold(spark, store):
    tags = spark.createDataFrame([("m", "version", "0.0.1")], "run_uuid string, key string, value string")
    assert compare_runs_by_tag_frame(*store, tags).count() == 0
