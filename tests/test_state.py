"""Current-state census table and the streaming jobs over several files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_rows
from tabml.operators.bucketed import BucketedTable
from tabml.operators.models import (NAIVE_BAYES, fit_layout, full_pipeline, save_model,
                                    score_columns)
from tabml.plans import scoring
from tabml.plans.census import CurrentStateTable, census_rows, modelling_rows, read_schema
from tabml.plans.scoring_census import nb_prediction, scorable_rows
from tabml.plans.reference_sql import CENSUS_INCREMENTAL_UPSERT_SQL, DAILY_AUC_PER_RUN_SQL
from tabml.session import new_folder
from tabml.sources.census import RECORD_COLUMNS, current_rows
from tabml.sources.tables import read_written
from tabml.streaming import jobs


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_and_restart_free(spark, odd):
    records = census_rows(spark, odd)
    whole = sorted_rows(current_rows(records))
    stepped = CurrentStateTable(spark, new_folder(spark, "test_state"))
    assert sorted_rows(stepped.apply(records, steps=3)) == whole
    again = stepped.apply(records)
    assert sorted_rows(again) == whole
    assert stepped.applied_batches().select("batch_id").distinct().count() == \
        records.select("batch_id").distinct().count()
    partial = CurrentStateTable(spark, new_folder(spark, "test_state"))
    some = records.where(F.pmod(F.xxhash64("batch_id"), F.lit(2)) == 0)
    partial.apply(some)
    partial.apply(some)
    assert sorted_rows(partial.apply(records)) == whole
    assert_same_rows(current_rows(records), odd, CENSUS_INCREMENTAL_UPSERT_SQL)


def split_table(spark, folder, name, target, parts):
    """Copy one table into ``parts`` files of a folder, for a multi-file stream."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(target, f"{name}.parquet"))


def test_streamed_daily_auc_over_many_batches_equals_batch(spark, sf001, tmp_path):
    split_table(spark, sf001, "scored_rows", str(tmp_path), 4)
    stream = jobs.table_stream(spark, str(tmp_path), "scored_rows", max_files=1)
    streamed = jobs.daily_auc_stream(spark, stream, new_folder(spark, "test_stream"))
    batch = scoring.daily_auc_per_run(spark, sf001)
    assert sorted_rows(streamed) == sorted_rows(batch)
    assert_same_rows(streamed, sf001, DAILY_AUC_PER_RUN_SQL)


def test_streamed_upsert_over_many_batches_equals_batch(spark, odd, tmp_path):
    split_table(spark, odd, "census_records", str(tmp_path), 3)
    stream = jobs.table_stream(spark, str(tmp_path), "census_records", max_files=1)
    streamed = jobs.census_upsert_stream(spark, stream, new_folder(spark, "test_stream"))
    assert sorted_rows(streamed) == sorted_rows(current_rows(census_rows(spark, odd)))


def prediction(run, at, predicted, chance):
    """A made-up delivered prediction."""
    return {"run_uuid": run, "person_id": 1, "scored_at": at, "label": 1.0, "prediction": predicted,
            "raw_prediction": [-chance, chance], "probability": [1 - chance, chance]}


PREDICTIONS = ("run_uuid string, person_id bigint, scored_at timestamp, label double, prediction double, "
               "raw_prediction array<double>, probability array<double>")


def write_predictions(spark, folder, rows):
    frame = spark.createDataFrame(rows, PREDICTIONS)
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/scored_rows.parquet")


def test_streamed_counts_of_repeated_late_and_nan_rows(spark, tmp_path):
    day = dt.datetime(2025, 1, 2, 10, 30)
    hour, before = dt.timedelta(hours=1), dt.timedelta(hours=24)
    nan = float("nan")
    write_predictions(spark, tmp_path, [
        prediction("a", day - before, 1.0, 0.75), prediction("a", day - before - hour / 60, 0.0, 0.25),
        prediction("b", day, 0.0, nan)])
    root = new_folder(spark, "test_stream")
    jobs.streaming_prediction_counts(spark, str(tmp_path), root)
    write_predictions(spark, tmp_path, [
        prediction("a", day, 1.0, 0.5), prediction("a", day, 1.0, 0.5), prediction("b", day, 0.0, nan)])
    got = jobs.streaming_prediction_counts(spark, str(tmp_path), root)
    assert got.columns == ["run_uuid", "hour", "rows", "predicted_positive", "mean_probability", "late_rows"]
    top = day.replace(minute=0)
    assert sorted_rows(got) == [("a", top - before, 2, 1, 0.5, 1), ("a", top, 1, 1, 0.5, 0),
                                ("b", top, 1, 0, None, 0)]


@pytest.mark.parametrize("merge", [1, 2])
def test_daily_auc_goes_on_after_a_stop_in_a_merge(spark, sf0001, monkeypatch, merge):
    root, calls, whole = new_folder(spark, "test_stream"), [], BucketedTable.merge

    def stopping(self, *args, **kwargs):
        whole(self, *args, **kwargs)
        calls.append(1)
        if len(calls) == merge:
            raise RuntimeError("stopped")
    monkeypatch.setattr(BucketedTable, "merge", stopping)
    with pytest.raises(StreamingQueryException):
        jobs.streaming_daily_auc(spark, sf0001, root)
    monkeypatch.undo()
    assert sorted_rows(jobs.streaming_daily_auc(spark, sf0001, root)) == \
        sorted_rows(scoring.daily_auc_per_run(spark, sf0001))


def test_a_large_bucket_has_several_files(spark):
    table = BucketedTable(spark, new_folder(spark, "test_bucket"), "id", "id bigint, n bigint", buckets=1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        table.merge(spark.range(200_000).withColumn("n", F.xxhash64("id")), lambda old, new: old.unionByName(new))
    finally:
        spark.conf.set(size, before)
    assert len(table.current().inputFiles()) > 1 and table.current().count() == 200_000


def test_only_a_missing_folder_is_an_empty_table(spark, tmp_path):
    assert read_written(spark, str(tmp_path / "none"), "a int").isEmpty()
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.parquet").write_text("not Parquet")
    with pytest.raises(Exception):
        read_written(spark, str(tmp_path / "damaged"), "a int").collect()


def test_streamed_scoring_over_many_batches_equals_batch(spark, odd, tmp_path):
    train = modelling_rows(spark, odd).where(F.col("split") == "train")
    model = full_pipeline(NAIVE_BAYES, {"smoothing": "1"}).fit(fit_layout(train, "person_id"))
    path = save_model(model, str(tmp_path / "model"))
    split_table(spark, odd, "census_records", str(tmp_path / "in"), 3)
    stream = jobs.table_stream(spark, str(tmp_path / "in"), "census_records", max_files=1)
    streamed = jobs.census_scoring_stream(spark, stream, path, new_folder(spark, "test_stream"))
    current = current_rows(census_rows(spark, odd))
    batch = nb_prediction(score_columns(model.transform(scorable_rows(current).join(
        current.select("person_id", "loaded_at"), "person_id")), ["person_id", "loaded_at"]))
    cols = ["person_id", "loaded_at", "raw_0", "raw_1", "probability_1", "prediction"]
    assert sorted_rows(streamed.select(*cols)) == sorted_rows(batch.select(*cols))


def test_streamed_leaderboard_over_many_batches_equals_batch(spark, sf001, tmp_path):
    from tabml.plans import tracking
    from tabml.sources.tables import read_table
    split_table(spark, sf001, "run_metrics", str(tmp_path), 4)
    stream = jobs.table_stream(spark, str(tmp_path), "run_metrics", max_files=1)
    streamed = jobs.leaderboard_stream(
        spark, stream, read_table(spark, sf001, "tracked_runs"),
        read_table(spark, sf001, "experiment_dirs"), read_table(spark, sf001, "run_params"),
        new_folder(spark, "test_stream"))
    assert sorted_rows(streamed) == sorted_rows(tracking.compare_runs(spark, sf001))


def test_same_instant_versions_prefer_more_hours_then_income(spark):
    t = dt.datetime(2025, 1, 1)
    base = dict.fromkeys(RECORD_COLUMNS)
    rows = []
    # Made-up versions of one person, all loaded at the same instant.
    for hours, income in [(40.0, " <=50K"), (45.0, None), (45.0, " >50K"), (None, "z")]:
        r = dict(base, person_id=1, batch_id=7, loaded_at=t, hours_per_week=hours,
                 income=income)
        rows.append(tuple(r[c] for c in RECORD_COLUMNS))
    df = spark.createDataFrame(rows * 2, read_schema(RECORD_COLUMNS))
    got = current_rows(df).collect()
    assert len(got) == 1
    assert (got[0]["hours_per_week"], got[0]["income"]) == (45.0, " >50K")


def test_leaderboard_drops_an_experiment_whose_only_auc_turns_nan(spark, tmp_path):
    # Made-up metrics: a run logs its AUC, and later logs it again as NaN.
    at = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [("r", None, 1, "FINISHED", "active", at, at, "x")],
        "run_uuid string, parent_run_uuid string, experiment_id bigint, status string, lifecycle_stage string, "
        "start_time timestamp, end_time timestamp, artifact_uri string")
    experiments = spark.createDataFrame([(1, "e", "active")], "experiment_id bigint, name string, lifecycle_stage string")
    params = spark.createDataFrame([("r", "Algorithm", "NB")], "run_uuid string, key string, value string")
    root = new_folder(spark, "test_stream")

    def log(value, logged_at):
        row = spark.createDataFrame([("r", "auc", value, logged_at, 0, value != value)], jobs.METRICS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/run_metrics.parquet")
        return jobs.leaderboard_stream(spark, jobs.table_stream(spark, str(tmp_path), "run_metrics"),
                                       runs, experiments, params, root)
    assert log(0.8, at).count() == 1
    assert log(float("nan"), at + dt.timedelta(days=1)).count() == 0
