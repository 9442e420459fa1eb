"""Structured Streaming versions of the monitoring and serving jobs.

Each job reads a table folder as a file stream, processes micro-batches
with ``foreachBatch`` and keeps its results in bucketed keyed tables
(``tabml.operators.bucketed.BucketedTable``) under a fresh work folder.  Every
merge either recomputes the touched keys from their stored state and the
batch, or is numbered by the batch and applied once, so a micro-batch
replayed after a failure changes nothing.  To go on after a stop, start the
stream again with the same work folder.
``trigger(availableNow=True)`` processes what is in the folder and stops,
which is also how the jobs run on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import element, is_finite
from tabml.operators import roc
from tabml.operators.encoding import INCOME_SPEC
from tabml.operators.models import (NAIVE_BAYES, fit_layout, full_pipeline, load_model,
                                    persisted, save_model, score_columns)
from tabml.operators.sampling import TRAIN
from tabml.operators.bucketed import BucketedTable
from tabml.plans.census import CurrentStateTable, modelling_rows
from tabml.plans.scoring_census import nb_prediction, scorable_rows
from tabml.plans.tracking import compare_runs_frame
from tabml.session import new_folder
from tabml.sources.census import RECORD_COLUMNS
from tabml.sources.tables import (CENSUS_RECORDS, EXPERIMENT_DIRS, RUN_METRICS, RUN_PARAMS,
                                  SCORED_ROWS, TRACKED_RUNS, as_instants, read_table)

def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None):
    """A file stream over one named table (a file or a folder of files)."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The bracket makes the path a glob, which a stream accepts for a single
    # file as well as for a folder of files.
    stream = reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
    return as_instants(stream)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    def handle(batch: DataFrame, epoch: int) -> None:
        # Handlers read a batch several times; unkept, each would repeat its state.
        with persisted(batch) as kept:
            handler(kept, epoch)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


HIST_SCHEMA = "run_uuid string, day date, score double, pos bigint, neg bigint"


def _late_bound(stream: DataFrame, watermark: str | None) -> DataFrame:
    return stream.withWatermark("scored_at", watermark) if watermark else stream


DAILY_AUC_SCHEMA = ("run_uuid string, day date, positives bigint, negatives bigint, "
                    "auc double")


def daily_auc_stream(spark: SparkSession, stream: DataFrame, root: str,
                     watermark: str | None = None) -> DataFrame:
    """Keep exact daily AUC per run while predictions stream in.

    Repeats are removed by streaming deduplication, so a row counts once
    whenever it arrives.  The score histogram and the AUCs are bucketed
    tables keyed by (run, day): a micro-batch adds its histogram, once, to
    the buckets it touches and recomputes the AUC of the (run, day) keys it
    touched from their full histogram only.  Without ``watermark`` the
    result does not depend on arrival order and the dedup state keeps every
    distinct row (use the RocksDB state store at scale); a watermark such
    as "60 days" bounds the state but ignores rows arriving later than that.
    """
    keys = ["run_uuid", "day"]
    hist_table = BucketedTable(spark, f"{root}/histogram", keys, HIST_SCHEMA)
    auc_table = BucketedTable(spark, f"{root}/daily_auc", keys, DAILY_AUC_SCHEMA)
    distinct = _late_bound(stream, watermark).dropDuplicates()

    def add_counts(old: DataFrame, delta: DataFrame) -> DataFrame:
        return (old.unionByName(delta).groupBy(*keys, "score")
                .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = (batch.withColumn("score", element("raw_prediction", 1))
                .where(F.col("label").isNotNull() & is_finite("label") & is_finite("score"))
                .withColumn("day", F.to_date("scored_at")))
        delta = roc.score_histogram(rows, keys).select(*keys, "score", "pos", "neg")
        touched = delta.select(*keys).distinct()
        hist_table.merge(delta, add_counts, touched_keys=touched, epoch=epoch)
        fresh = roc.auc_from_histogram(hist_table.rows_for(touched), keys)

        def replace(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new.select(*keys), keys, "left_anti").unionByName(new)
        auc_table.merge(fresh, replace, touched_keys=touched)

    _run(distinct, handle, f"{root}/checkpoint")
    return auc_table.current()


INSTANTS_SCHEMA = ("run_uuid string, hour timestamp, scored_at timestamp, rows bigint, "
                   "predicted_positive bigint, probability_sum double, probability_rows bigint")
LATE_HOURS = 24


def prediction_counts_stream(spark: SparkSession, stream: DataFrame, root: str,
                             watermark: str | None = None) -> DataFrame:
    """Rows, predicted positives, mean probability and late rows per run and
    hour, updated as predictions arrive.

    Repeats are removed by streaming deduplication.  A row is late if it was
    scored more than 24 hours before its run's newest row, which may still be
    to come; so a bucketed table keeps counts per instant, and they are
    summed up to hours when the result is read.  NaN probabilities do not
    enter the mean.  With a ``watermark`` the deduplication forgets old rows
    and ignores those arriving later than that."""
    keys = ["run_uuid", "hour"]
    sums = ["rows", "predicted_positive", "probability_sum", "probability_rows"]
    table = BucketedTable(spark, f"{root}/instants", keys, INSTANTS_SCHEMA)
    distinct = _late_bound(stream, watermark).dropDuplicates()

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return (old.unionByName(new).groupBy(*keys, "scored_at")
                .agg(*[F.sum(c).alias(c) for c in sums]))

    def handle(batch: DataFrame, epoch: int) -> None:
        chance = F.nanvl(element("probability", 1), F.lit(None))
        counts = (batch.groupBy("run_uuid", F.date_trunc("hour", "scored_at").alias("hour"), "scored_at")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("prediction") == 1.0).alias("predicted_positive"),
                       F.coalesce(F.sum(chance), F.lit(0.0)).alias("probability_sum"),
                       F.count(chance).alias("probability_rows")))
        table.merge(counts, add, epoch=epoch)

    _run(distinct, handle, f"{root}/checkpoint")
    counts = table.current()
    newest = counts.groupBy("run_uuid").agg(F.max("scored_at").alias("newest"))
    late = F.col("scored_at") < F.col("newest") - F.make_dt_interval(hours=F.lit(LATE_HOURS))
    mean = F.try_divide(F.sum("probability_sum"), F.sum("probability_rows"))
    return (counts.join(newest, "run_uuid").groupBy(*keys)
            .agg(F.sum("rows").alias("rows"), F.sum("predicted_positive").alias("predicted_positive"),
                 mean.alias("mean_probability"),
                 F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows")))


def census_upsert_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the current-state census table up to date from landed rows."""
    state = CurrentStateTable(spark, f"{root}/state")

    def handle(batch: DataFrame, epoch: int) -> None:
        # The merge is idempotent, so a replayed batch changes nothing.
        state.merge(batch.select(*RECORD_COLUMNS))

    _run(stream, handle, f"{root}/checkpoint")
    return state.current()


SCORES_SCHEMA = ("person_id bigint, loaded_at timestamp, raw_0 double, raw_1 double, "
                 "probability_1 double, prediction double")


def census_scoring_stream(spark: SparkSession, stream: DataFrame, model_path: str,
                          root: str) -> DataFrame:
    """Score each person's current census row as rows arrive.

    Each micro-batch merges into the bucketed current-state table; the
    persons it touched are rescored from their current row (or lose their
    score when that row cannot be scored) in a bucketed score table, so a
    batch rewrites only the buckets of the persons it touched.  Both merges
    are idempotent, so a replayed batch changes nothing.
    """
    model = load_model(spark, model_path)
    naive_bayes = model.stages[-1].__class__.__name__ == "NaiveBayesModel"
    state = CurrentStateTable(spark, f"{root}/state")
    scores = BucketedTable(spark, f"{root}/scores", "person_id", SCORES_SCHEMA)

    def rescore(old: DataFrame, fresh: DataFrame) -> DataFrame:
        scored = score_columns(model.transform(scorable_rows(fresh).join(
            fresh.select("person_id", "loaded_at"), "person_id")), ["person_id", "loaded_at"])
        if naive_bayes:
            scored = nb_prediction(scored)
        kept = old.join(fresh.select("person_id"), "person_id", "left_anti")
        return kept.unionByName(scored.select(*[c.split()[0] for c in SCORES_SCHEMA.split(", ")]))

    def handle(batch: DataFrame, epoch: int) -> None:
        state.merge(batch.select(*RECORD_COLUMNS))
        touched = batch.select("person_id").distinct()
        scores.merge(state.rows_for(touched), rescore, touched_keys=touched)

    _run(stream, handle, f"{root}/checkpoint")
    return scores.current()


METRICS_SCHEMA = ("run_uuid string, key string, value double, logged_at timestamp, "
                  "step bigint, is_nan boolean")


RANK_SCHEMA = ("experiment_id bigint, experiment_name string, run_uuid string, "
               "algorithm string, auc double, rank int")


def leaderboard_stream(spark: SparkSession, stream: DataFrame, runs: DataFrame,
                       experiments: DataFrame, params: DataFrame, root: str) -> DataFrame:
    """Keep the per-experiment ranking of finished runs by test AUC while
    metrics are logged.

    Only the latest 'auc' metric of each run is kept (a bucketed table keyed
    by run); each micro-batch re-ranks only the experiments whose runs it
    touched and replaces their rankings (a bucketed table keyed by
    experiment).  Both merges are idempotent, so a replayed batch changes
    nothing."""
    aucs = BucketedTable(spark, f"{root}/latest_auc", "run_uuid", METRICS_SCHEMA)
    ranks = BucketedTable(spark, f"{root}/ranking", "experiment_id", RANK_SCHEMA)
    metric_cols = [c.split()[0] for c in METRICS_SCHEMA.split(", ")]

    def keep_latest(old: DataFrame, new: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*metric_cols),
                          F.struct("logged_at", "step", F.when(F.col("is_nan"), F.lit(
                              float("nan"))).otherwise(F.col("value"))))
        return (old.unionByName(new).groupBy("run_uuid", "key").agg(latest.alias("_m"))
                .select("_m.*"))

    def handle(batch: DataFrame, epoch: int) -> None:
        logged = batch.where(F.col("key") == F.lit("auc")).select(*metric_cols)
        touched_runs = logged.select("run_uuid").distinct()
        aucs.merge(logged, keep_latest, touched_keys=touched_runs)
        touched = (touched_runs.join(runs.select("run_uuid", "experiment_id"), "run_uuid")
                   .select("experiment_id").distinct())
        members = runs.join(touched, "experiment_id", "left_semi")
        ranking = compare_runs_frame(members, experiments, params,
                                     aucs.rows_for(members.select("run_uuid")))

        def replace(old: DataFrame, new: DataFrame) -> DataFrame:
            # Also experiments that have no ranked run left lose their old rows.
            return old.join(touched, "experiment_id", "left_anti").unionByName(new)
        ranks.merge(ranking, replace, touched_keys=touched)

    _run(stream, handle, f"{root}/checkpoint")
    return ranks.current()


# Jobs over a folder of tables.  With ``root``, the work folder of an earlier call,
# a job goes on where that one stopped.

def streaming_daily_auc(spark: SparkSession, folder: str,
                        root: str | None = None) -> DataFrame:
    """Daily AUC per run maintained from a stream of predictions."""
    return daily_auc_stream(spark, table_stream(spark, folder, SCORED_ROWS),
                            root or new_folder(spark, "stream_daily_auc"))


def streaming_prediction_counts(spark: SparkSession, folder: str,
                                root: str | None = None) -> DataFrame:
    """Hourly prediction counts per run from a stream of predictions."""
    return prediction_counts_stream(spark, table_stream(spark, folder, SCORED_ROWS),
                                    root or new_folder(spark, "stream_counts"))


def streaming_census_upsert(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """Current-state census maintained from a stream of landed rows."""
    return census_upsert_stream(spark, table_stream(spark, folder, CENSUS_RECORDS),
                                root or new_folder(spark, "stream_census"))


def streaming_census_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of current census rows, from a stream and a saved pipeline.

    The pipeline is a Naive Bayes income model (smoothing 1) fitted on the
    training split and saved first."""
    root = new_folder(spark, "stream_scoring")
    rows = modelling_rows(spark, folder)
    train = rows.where(F.col("split") == F.lit(TRAIN))
    model = full_pipeline(NAIVE_BAYES, {"smoothing": "1"}).fit(fit_layout(train, INCOME_SPEC.key))
    path = save_model(model, f"{root}/model")
    return census_scoring_stream(spark, table_stream(spark, folder, CENSUS_RECORDS), path, root)


def streaming_leaderboard(spark: SparkSession, folder: str,
                          root: str | None = None) -> DataFrame:
    """Per-experiment AUC ranking maintained from a stream of metrics."""
    return leaderboard_stream(spark, table_stream(spark, folder, RUN_METRICS),
                              read_table(spark, folder, TRACKED_RUNS),
                              read_table(spark, folder, EXPERIMENT_DIRS),
                              read_table(spark, folder, RUN_PARAMS),
                              root or new_folder(spark, "stream_leaderboard"))

