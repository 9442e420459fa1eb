"""Evaluation of delivered predictions (``scored_rows``).

Each scoring run delivers one row per scored person; re-deliveries make
exact repeats, which count once.  The evaluation input of every AUC and ROC
job is the distinct, labelled rows whose label and score are finite.  The
score is element 1 of ``raw_prediction`` (as the original evaluator read
it), or element 1 of ``probability`` where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import element, is_finite
from tabml.operators import roc
from tabml.plans.tracking import latest_metrics_frame
from tabml.session import new_folder
from tabml.sources.census import current_rows
from tabml.sources.tables import (CENSUS_RECORDS, RUN_METRICS, SCORED_ROWS, TRACKED_RUNS,
                                  read_table)

RUN = ["run_uuid"]


def distinct_scored(scored: DataFrame) -> DataFrame:
    """Delivered rows with exact repeats removed (NaN equals NaN)."""
    return scored.dropDuplicates()


def with_scores(df: DataFrame) -> DataFrame:
    return (df.withColumn("score", element("raw_prediction", 1))
            .withColumn("probability_1", element("probability", 1)))


def evaluation_rows(scored: DataFrame, score: str = "score") -> DataFrame:
    """Distinct labelled rows with a finite label and a finite ``score``."""
    rows = with_scores(distinct_scored(scored))
    return rows.where(F.col("label").isNotNull() & is_finite("label") & is_finite(score))


def extract_scores_frame(scored: DataFrame) -> DataFrame:
    rows = with_scores(distinct_scored(scored))
    return rows.select("run_uuid", "person_id", "scored_at", "label", "score", "probability_1")


def finite_filter_report(scored: DataFrame) -> DataFrame:
    """Per run: distinct rows in, rows without label, rows with a non-finite
    score, rows kept (the evaluation input)."""
    rows = with_scores(distinct_scored(scored))
    no_label = F.col("label").isNull()
    nonfinite = ~no_label & ~(is_finite("label") & is_finite("score"))
    return (rows.groupBy("run_uuid")
            .agg(F.count(F.lit(1)).alias("rows_in"),
                 F.sum(no_label.cast("long")).alias("no_label"),
                 F.sum(nonfinite.cast("long")).alias("nonfinite"))
            .withColumn("rows_kept", F.col("rows_in") - F.col("no_label") - F.col("nonfinite")))


def write_evaluation_rows(spark: SparkSession, scored: DataFrame, folder: str | None = None) -> str:
    """Persist the kept rows for the evaluation jobs, partitioned by run."""
    folder = folder or new_folder(spark, "evaluation_rows")
    (evaluation_rows(scored).select("run_uuid", "person_id", "scored_at", "label", "score",
                                    "probability_1")
     .hint("rebalance", F.col("run_uuid")).write.partitionBy("run_uuid").parquet(folder))
    return folder


def auc_per_run_frame(scored: DataFrame) -> DataFrame:
    return roc.auc(evaluation_rows(scored), RUN)


def roc_curve_frame(scored: DataFrame) -> DataFrame:
    return roc.roc_points(roc.score_histogram(evaluation_rows(scored), RUN), RUN)


def confusion_frame(scored: DataFrame) -> DataFrame:
    rows = distinct_scored(scored).where(F.col("label").isNotNull())
    pred1, lab1 = F.col("prediction") == 1.0, F.col("label") == 1.0
    pred0, lab0 = F.col("prediction") == 0.0, F.col("label") == 0.0

    def cnt(c):
        return F.sum(c.cast("long"))
    agg = rows.groupBy("run_uuid").agg(
        cnt(pred1 & lab1).alias("tp"), cnt(pred1 & lab0).alias("fp"),
        cnt(pred0 & lab0).alias("tn"), cnt(pred0 & lab1).alias("fn"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select("run_uuid", "tp", "fp", "tn", "fn",
                      F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                   F.col("_n").cast("double")).alias("accuracy"))


def calibration_frame(scored: DataFrame) -> DataFrame:
    rows = with_scores(distinct_scored(scored))
    rows = rows.where(F.col("label").isNotNull() & ~F.isnan("probability_1")
                      & F.col("probability_1").isNotNull())
    band = F.least(F.floor(F.col("probability_1") * 10), F.lit(9)).cast("int")
    return (rows.groupBy("run_uuid", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("probability_1").alias("mean_probability"),
                 F.avg((F.col("label") == 1.0).cast("double")).alias("positive_rate")))


def daily_auc_frame(scored: DataFrame) -> DataFrame:
    rows = evaluation_rows(scored).withColumn("day", F.to_date("scored_at"))
    return roc.auc(rows, ["run_uuid", "day"])


def segment_of(current: DataFrame) -> DataFrame:
    """person_id -> segment: trimmed, upper-cased sex; '?' or null is UNKNOWN."""
    seg = F.upper(F.trim(F.col("sex")))
    seg = F.when(seg.isNull() | (seg == F.lit("?")), F.lit("UNKNOWN")).otherwise(seg)
    return current.select("person_id", seg.alias("segment"))


def auc_by_segment_frame(scored: DataFrame, records: DataFrame) -> DataFrame:
    segments = segment_of(current_rows(records))
    rows = (evaluation_rows(scored).join(segments, "person_id", "left")
            .withColumn("segment", F.coalesce("segment", F.lit("UNKNOWN"))))
    return roc.auc(rows, ["run_uuid", "segment"])


def auc_raw_vs_probability_frame(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Both AUCs of each run over the same rows, from one scan: the raw and
    the probability score are stacked as (run, kind, score) groups."""
    rows = evaluation_rows(scored).where(is_finite("probability_1"))
    stacked = rows.select("run_uuid", "label", F.explode(F.array(
        F.struct(F.lit("raw").alias("kind"), F.col("score").alias("value")),
        F.struct(F.lit("probability").alias("kind"), F.col("probability_1").alias("value")),
    )).alias("s")).select("run_uuid", "label", "s.kind", F.col("s.value").alias("score"))
    both = roc.auc(stacked, ["run_uuid", "kind"])
    per_run = both.groupBy("run_uuid").agg(
        F.max(F.when(F.col("kind") == "raw", F.col("positives") + F.col("negatives")))
        .alias("rows"),
        F.max(F.when(F.col("kind") == "raw", F.col("auc"))).alias("auc_raw"),
        F.max(F.when(F.col("kind") == "probability", F.col("auc"))).alias("auc_probability"))
    names = runs.select("run_uuid", "run_name")
    return (per_run.join(names, "run_uuid", "left")
            .select("run_uuid", "run_name", "rows", "auc_raw", "auc_probability",
                    (F.col("auc_probability") - F.col("auc_raw")).alias("gap")))


def auc_keeping_nonfinite_frame(scored: DataFrame) -> DataFrame:
    """AUC with NaN and infinite scores kept: NaN ranks above +Infinity,
    which ranks above every number (Spark's own ordering of doubles)."""
    rows = with_scores(distinct_scored(scored)).where(F.col("label").isNotNull())
    counts = rows.groupBy("run_uuid").agg(
        F.sum((~is_finite("score")).cast("long")).alias("nonfinite"))
    res = roc.auc(rows, RUN)
    return res.join(counts, "run_uuid").select("run_uuid", "positives", "negatives",
                                               "nonfinite", "auc")


def approx_distinct_frame(scored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per run (exact) and distinct persons (HyperLogLog++ estimate)."""
    return scored.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("person_id", rsd).cast("long").alias("persons"))


def latest_auc_metric(metrics: DataFrame) -> DataFrame:
    return (latest_metrics_frame(metrics).where(F.col("key") == F.lit("auc"))
            .select("run_uuid", F.col("value").alias("logged_auc")))


def auc_audit_frame(scored: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    main = runs.where(F.col("parent_run_uuid").isNull()).select("run_uuid")
    logged = latest_auc_metric(metrics).where(~F.isnan("logged_auc"))
    scored_auc = auc_per_run_frame(scored).where(F.col("auc").isNotNull()).select(
        "run_uuid", F.col("auc").alias("scored_auc"))
    diff = F.abs(F.col("logged_auc") - F.col("scored_auc"))
    return (main.join(logged, "run_uuid").join(scored_auc, "run_uuid")
            .select("run_uuid", "logged_auc", "scored_auc", diff.alias("abs_diff"),
                    (diff <= 0.005).alias("agrees")))


# Jobs over a folder of tables -------------------------------------------------

def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORED_ROWS)


def extract_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Label and positive-class raw score of every distinct delivered row."""
    return extract_scores_frame(_scored(spark, folder))


def finite_score_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run counts of rows removed by each evaluation filter; the kept
    rows are written (partitioned by run) for the evaluation jobs."""
    scored = _scored(spark, folder)
    write_evaluation_rows(spark, scored)
    return finite_filter_report(scored)


def auc_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of every scoring run."""
    return auc_per_run_frame(_scored(spark, folder))


def auc_raw_vs_probability(spark: SparkSession, folder: str) -> DataFrame:
    """AUC on the raw score against AUC on the probability, per run."""
    return auc_raw_vs_probability_frame(_scored(spark, folder),
                                        read_table(spark, folder, TRACKED_RUNS))


def roc_curve_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC curve of every run: one point per distinct score, written
    as a table partitioned by run and read back."""
    path = write_roc_points(spark, roc_curve_frame(_scored(spark, folder)))
    return spark.read.parquet(path).select("run_uuid", *roc.POINT_COLUMNS)


def write_roc_points(spark: SparkSession, points: DataFrame, folder: str | None = None) -> str:
    """Write curve points as a table partitioned by run."""
    folder = folder or new_folder(spark, "roc_points")
    points.hint("rebalance", F.col("run_uuid")).write.partitionBy("run_uuid").parquet(folder)
    return folder


def roc_curve_drop_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curves without interior points on evenly spaced straight runs."""
    rows = evaluation_rows(_scored(spark, folder))
    return roc.roc_points_drop_intermediate(roc.score_histogram(rows, RUN), RUN)


def roc_curve_plot_points(spark: SparkSession, folder: str) -> DataFrame:
    """At most about a thousand exact curve points per run, for plotting."""
    rows = evaluation_rows(_scored(spark, folder))
    return roc.roc_plot_points(roc.score_histogram(rows, RUN), RUN)


def auc_binned_approx(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from a curve reduced to about 1000 bins, as MLlib's default does."""
    rows = evaluation_rows(_scored(spark, folder))
    return roc.binned_auc(roc.score_histogram(rows, RUN), RUN, bins=1000)


def confusion_matrix_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class against known label, per run."""
    return confusion_frame(_scored(spark, folder))


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted probability against positive rate in ten bands."""
    return calibration_frame(_scored(spark, folder))


def daily_auc_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per run and UTC day of scoring."""
    return daily_auc_frame(_scored(spark, folder))


def auc_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per run and sex segment of the current census row."""
    return auc_by_segment_frame(_scored(spark, folder),
                                read_table(spark, folder, CENSUS_RECORDS))


def auc_with_nonfinite_scores(spark: SparkSession, folder: str) -> DataFrame:
    """AUC as historically reported, NaN and infinite scores kept."""
    return auc_keeping_nonfinite_frame(_scored(spark, folder))


def approx_distinct_scored_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct persons per run."""
    return approx_distinct_frame(_scored(spark, folder))


def auc_audit_logged_vs_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Logged test AUC against the AUC recomputed from delivered rows."""
    return auc_audit_frame(_scored(spark, folder), read_table(spark, folder, TRACKED_RUNS),
                           read_table(spark, folder, RUN_METRICS))
