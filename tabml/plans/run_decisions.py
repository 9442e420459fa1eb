"""Which run to use: significance of AUC gaps, champions' predictions, trade-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import element, is_finite
from tabml.operators import roc
from tabml.operators.deliveries import Deliveries
from tabml.operators.prefix import segmented_scan
from tabml.plans.scoring import RUN, evaluation_rows
from tabml.plans.tracking import (candidate_runs, compare_runs_frame, latest_metrics_frame,
                                  saved_model_catalog_frame)
from tabml.session import new_folder
from tabml.sources.tables import (EXPERIMENT_DIRS, RUN_METRICS, RUN_PARAMS, SCORED_ROWS, STAGE_METADATA,
                                  TRACKED_RUNS, read_table)

CHAMPION_SCHEMA = ("experiment_id long, person_id long, run_uuid string, scored_at timestamp, "
                   "probability_1 double, prediction double")


def significance_frame(scored: DataFrame, runs: DataFrame, z: float = 1.96) -> DataFrame:
    """Each run's AUC, its standard error, and whether it is clearly worse than
    the best run of its experiment: by more than ``z`` standard errors of the
    difference, the runs taken as independent."""
    errors = roc.auc_with_error(roc.score_histogram(evaluation_rows(scored), RUN), RUN)
    judged = errors.join(runs.select("run_uuid", "experiment_id"), "run_uuid")
    best = (judged.where(F.col("std_error").isNotNull()).groupBy("experiment_id")
            .agg(F.min(F.struct((-F.col("auc")).alias("minus_auc"), "run_uuid", "std_error")).alias("best")))
    gap = -F.col("best.minus_auc") - F.col("auc")
    allowed = z * F.sqrt(F.col("std_error") ** 2 + F.col("best.std_error") ** 2)
    return judged.join(best, "experiment_id", "left").select(
        "run_uuid", "experiment_id", "auc", "std_error", F.col("best.run_uuid").alias("best_run"),
        (gap > allowed).alias("clearly_worse"))


def champions_frame(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """experiment_id, run_uuid: the best-ranked run whose saved model is whole."""
    whole = catalog.where(F.col("classifier_class").isNotNull() & (F.col("corrupt_stages") == 0))
    return (ranked.join(whole.select("run_uuid").distinct(), "run_uuid", "left_semi")
            .groupBy("experiment_id").agg(F.min_by("run_uuid", "rank").alias("run_uuid")))


def current_predictions(scored: DataFrame, champions: DataFrame) -> DataFrame:
    """The latest prediction of every person that a champion scored.

    Of rows scored at the same time the greatest probability wins (NaN lowest),
    then the greatest prediction."""
    probability = element("probability", 1)
    number = F.when(~F.isnan(probability), probability)
    latest = F.max(F.struct("scored_at", number.alias("number"), "prediction", probability.alias("probability_1")))
    return (scored.join(champions, "run_uuid").groupBy("experiment_id", "person_id", "run_uuid")
            .agg(latest.alias("row"))
            .select("experiment_id", "person_id", "run_uuid", "row.scored_at", "row.probability_1", "row.prediction"))


def trade_offs_frame(ranked: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """The runs that no other run beats on AUC without having cost more to tune.

    In order of cost, a run stays if its AUC is above that of all cheaper runs; the
    running maximum is a prefix scan, so no task sees all runs."""
    fit = latest_metrics_frame(metrics).where((F.col("key") == "fit_seconds") & is_finite("value"))
    cost = (candidate_runs(runs).join(fit.select("run_uuid", "value"), "run_uuid")
            .groupBy(F.col("parent_run_uuid").alias("run_uuid")).agg(F.sum("value").alias("tuning_seconds")))
    judged = ranked.join(cost, "run_uuid").select("run_uuid", "experiment_id", "algorithm", "auc", "tuning_seconds")
    steps = segmented_scan(judged.groupBy("tuning_seconds").agg(F.max("auc").alias("auc")), [],
                           [("tuning_seconds", True)], maxima=["auc"])
    unbeaten = steps.where(F.col("earlier_auc").isNull() | (F.col("auc") > F.col("earlier_auc")))
    return judged.join(unbeaten.select("tuning_seconds", "auc"), ["tuning_seconds", "auc"], "left_semi").select(
        "run_uuid", "experiment_id", "algorithm", "auc", "tuning_seconds")


# Jobs over a folder of tables -------------------------------------------------

def _ranked(spark: SparkSession, folder: str) -> DataFrame:
    return compare_runs_frame(*[read_table(spark, folder, t) for t in (TRACKED_RUNS, EXPERIMENT_DIRS,
                                                                       RUN_PARAMS, RUN_METRICS)])


def auc_significance_vs_best(spark: SparkSession, folder: str) -> DataFrame:
    """Which runs are clearly worse than the best of their experiment."""
    return significance_frame(read_table(spark, folder, SCORED_ROWS), read_table(spark, folder, TRACKED_RUNS))


def champion_predictions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Deliver the champion's current predictions of every experiment to ``root``,
    in place of earlier ones, and read what is valid there."""
    champions = champions_frame(_ranked(spark, folder),
                                saved_model_catalog_frame(read_table(spark, folder, STAGE_METADATA)))
    store = Deliveries(spark, root or new_folder(spark, "champions"), "experiment_id", CHAMPION_SCHEMA)
    store.replace(read_table(spark, folder, TRACKED_RUNS),
                  current_predictions(read_table(spark, folder, SCORED_ROWS), champions))
    return store.read().select("experiment_id", "person_id", "run_uuid", "scored_at", "probability_1", "prediction")


def run_trade_offs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that are worth their tuning time."""
    return trade_offs_frame(_ranked(spark, folder), read_table(spark, folder, TRACKED_RUNS),
                            read_table(spark, folder, RUN_METRICS))
