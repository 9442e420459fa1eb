"""Reports over the experiment-tracking store.

The store has experiments (``experiment_dirs``), runs (``tracked_runs``; a
main run has no parent, its tuning candidates point at it), logged params,
metrics and tags, and the metadata file of every saved pipeline stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import decimal_or_null, ms_to_timestamp
from tabml.operators.prefix import rank_within
from tabml.session import new_folder
from tabml.sources.tables import (EXPERIMENT_DIRS, RUN_METRICS, RUN_PARAMS, RUN_TAGS,
                                  STAGE_METADATA, TRACKED_RUNS, read_table)

# Logged display names of params and the library names they stand for.
DISPLAY_PARAM_NAMES = {"Max Depth": "maxDepth", "Max Bins": "maxBins",
                       "Num Trees": "numTrees", "Smoothing": "smoothing",
                       "Algorithm": "algorithm"}

# Grids by the set of param keys their candidates log: name, size.
GRID_KEYS = [
    ({"regParam", "elasticNetParam", "maxIter"}, "logistic_regression", 27),
    ({"maxDepth", "maxBins"}, "decision_tree", 12),
    ({"smoothing"}, "naive_bayes", 7),
    ({"maxDepth", "maxBins", "numTrees"}, "random_forest", 12),
]

# Logged algorithm names and the fitted classifier class of the same family.
ALGORITHM_CLASSES = {"Logistic Regression": "LogisticRegressionModel",
                     "Decision Tree": "DecisionTreeClassificationModel",
                     "Naive Bayes": "NaiveBayesModel",
                     "Random Forest": "RandomForestClassificationModel"}


def main_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("parent_run_uuid").isNull())


def candidate_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("parent_run_uuid").isNotNull())


def latest_metrics_frame(metrics: DataFrame) -> DataFrame:
    """run_uuid, key -> current value (latest logged_at, then step, then
    value; NaN when flagged), its logged_at, and how often it was logged."""
    value = F.when(F.col("is_nan"), F.lit(float("nan"))).otherwise(F.col("value"))
    latest = F.max(F.struct(F.col("logged_at"), F.col("step"), value.alias("v")))
    agg = metrics.groupBy("run_uuid", "key").agg(latest.alias("_m"),
                                                 F.count(F.lit(1)).cast("int").alias("times"))
    return agg.select("run_uuid", "key", F.col("_m.v").alias("value"),
                      F.col("_m.logged_at").alias("logged_at"), "times")


def latest_auc(metrics: DataFrame) -> DataFrame:
    return (latest_metrics_frame(metrics).where(F.col("key") == F.lit("auc"))
            .select("run_uuid", F.col("value").alias("auc")))


def param_value(params: DataFrame, key: str, name: str) -> DataFrame:
    """run_uuid -> the value logged under ``key`` (one per run)."""
    return (params.where(F.col("key") == F.lit(key)).groupBy("run_uuid")
            .agg(F.max("value").alias(name)))


def params_map(params: DataFrame) -> DataFrame:
    """run_uuid -> map of its params (repeated rows once; one value a key)."""
    one = params.groupBy("run_uuid", "key").agg(F.max("value").alias("value"))
    return one.groupBy("run_uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params"))


def compare_runs_frame(runs, experiments, params, metrics) -> DataFrame:
    cands = (main_runs(runs).where((F.col("status") == F.lit("FINISHED"))
                                   & (F.col("lifecycle_stage") == F.lit("active")))
             .join(latest_auc(metrics), "run_uuid").where(~F.isnan("auc")))
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    algo = param_value(params, "Algorithm", "algorithm")
    ranked = rank_within(cands.select("experiment_id", "run_uuid", "auc"),
                         ["experiment_id"], [("auc", False), ("run_uuid", True)])
    return (ranked.join(names, "experiment_id", "left").join(algo, "run_uuid", "left")
            .select("experiment_id", "experiment_name", "run_uuid", "algorithm", "auc", "rank"))


def compare_runs_by_tag_frame(runs, params, metrics, tags, tag_key="version",
                              tag_value="0.0.1", min_auc=0.8) -> DataFrame:
    tagged = (tags.where((F.col("key") == F.lit(tag_key)) & (F.col("value") == F.lit(tag_value)))
              .select("run_uuid").distinct())
    cands = (main_runs(runs).join(tagged, "run_uuid", "left_semi")
             .join(latest_auc(metrics), "run_uuid").where((F.col("auc") >= min_auc) & ~F.isnan("auc")))
    ranked = rank_within(cands.select("run_uuid", "experiment_id", "status", "auc"), [],
                         [("auc", False), ("run_uuid", True)])
    algo = param_value(params, "Algorithm", "algorithm")
    return ranked.join(algo, "run_uuid", "left").select(
        "run_uuid", "experiment_id", "algorithm", "status", "auc", "rank")


def experiment_status_frame(experiments, runs, metrics) -> DataFrame:
    main = main_runs(runs)

    def status_count(s):
        return F.sum((F.col("status") == F.lit(s)).cast("long"))
    by_status = main.groupBy("experiment_id").agg(
        status_count("FINISHED").alias("finished"), status_count("FAILED").alias("failed"),
        status_count("RUNNING").alias("running"), status_count("KILLED").alias("killed"))
    cands = candidate_runs(runs).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("candidates"))
    best = (main.where(F.col("status") == F.lit("FINISHED")).join(latest_auc(metrics), "run_uuid")
            .where(~F.isnan("auc")).groupBy("experiment_id").agg(F.max("auc").alias("best_auc")))
    last = runs.groupBy("experiment_id").agg(F.max("start_time").alias("last_start"))
    out = (experiments.select("experiment_id", "name", "lifecycle_stage")
           .join(by_status, "experiment_id", "left").join(cands, "experiment_id", "left")
           .join(best, "experiment_id", "left").join(last, "experiment_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select("experiment_id", "name", "lifecycle_stage",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("finished", "failed", "running", "killed", "candidates")],
                      "best_auc", "last_start")


def model_roots(stages: DataFrame) -> DataFrame:
    """artifact_uri values that own a saved model (path '<uri>/model/...')."""
    greedy = F.regexp_extract("path", r"^(.*)/model/", 1)
    first = F.regexp_extract("path", r"^(.*?)/model/", 1)
    return (stages.select(F.explode(F.array_distinct(F.array(greedy, first))).alias("artifact_uri"))
            .where(F.col("artifact_uri") != F.lit("")).distinct())


def failed_run_audit_frame(runs, params, metrics, stages) -> DataFrame:
    main = main_runs(runs)
    algo = param_value(params, "Algorithm", "algorithm")
    has_auc = (latest_auc(metrics).where(~F.isnan("auc")).select("run_uuid")
               .withColumn("_auc", F.lit(True)))
    models = model_roots(stages).withColumn("_model", F.lit(True))
    joined = (main.join(algo, "run_uuid", "left").join(has_auc, "run_uuid", "left")
              .join(models, "artifact_uri", "left"))
    codes = F.array(
        F.when(F.col("status") == F.lit("FAILED"), F.lit("failed")),
        F.when(F.col("status") == F.lit("KILLED"), F.lit("killed")),
        F.when(F.col("status") == F.lit("RUNNING"), F.lit("running")),
        F.when(F.col("end_time").isNull(), F.lit("no_end_time")),
        F.when(F.col("algorithm").isNull(), F.lit("no_algorithm")),
        F.when(F.col("_auc").isNull(), F.lit("no_auc")),
        F.when(F.col("_model").isNull(), F.lit("no_model")))
    issues = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return (joined.select("run_uuid", "experiment_id", "status", issues.alias("issues"))
            .where(F.size("issues") > 0))


def runs_table_frame(runs, experiments, params, metrics, tags, stages) -> DataFrame:
    main = main_runs(runs)
    names = experiments.select("experiment_id", F.col("name").alias("experiment"))
    algo = param_value(params, "Algorithm", "algorithm")
    tag_one = tags.groupBy("run_uuid", "key").agg(F.max("value").alias("value"))
    tag_map = tag_one.groupBy("run_uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("tags"))
    latest = latest_metrics_frame(metrics)
    metric_map = latest.groupBy("run_uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    models = model_roots(stages).withColumn("_model", F.lit(True))
    joined = (main.join(names, "experiment_id", "left").join(algo, "run_uuid", "left")
              .join(tag_map, "run_uuid", "left").join(params_map(params), "run_uuid", "left")
              .join(metric_map, "run_uuid", "left").join(models, "artifact_uri", "left"))
    model_path = F.when(F.col("_model"), F.concat("artifact_uri", F.lit("/model")))
    return joined.select(F.col("run_uuid").alias("run_id"), "experiment", "algorithm", "status",
                         "start_time", "end_time", model_path.alias("model_path"),
                         "tags", "params", "metrics")


def write_runs_table(spark: SparkSession, table: DataFrame, folder: str | None = None) -> str:
    """Write the runs table partitioned by experiment."""
    folder = folder or new_folder(spark, "runs_table")
    table.hint("rebalance", F.col("experiment")).write.partitionBy("experiment").parquet(folder)
    return folder


def cv_trials_frame(runs, params, metrics) -> DataFrame:
    cands = candidate_runs(runs).select("run_uuid", "parent_run_uuid", "start_time")
    indexed = rank_within(cands, ["parent_run_uuid"], [("start_time", True), ("run_uuid", True)],
                          "candidate")
    indexed = indexed.withColumn("candidate", (F.col("candidate") - 1).cast("int"))
    value = F.when(F.col("is_nan"), F.lit(float("nan"))).otherwise(F.col("value"))
    folds = (metrics.where(F.col("key") == F.lit("areaUnderROC"))
             .groupBy("run_uuid", "step")
             .agg(F.max(F.struct(F.col("logged_at"), value.alias("v"))).alias("_m"))
             .select("run_uuid", F.col("step").cast("int").alias("fold"), F.col("_m.v").alias("auc")))
    return (indexed.join(folds, "run_uuid").join(params_map(params), "run_uuid", "left")
            .select(F.col("parent_run_uuid").alias("run_id"), "candidate", "fold",
                    F.coalesce("params", F.create_map().cast("map<string,string>")).alias("params"),
                    "auc"))


def cv_summary_frame(trials: DataFrame) -> DataFrame:
    return (trials.groupBy("run_id", "candidate")
            .agg(F.count(F.lit(1)).cast("int").alias("folds"),
                 F.sum(F.isnan("auc").cast("int")).cast("int").alias("nan_folds"),
                 F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"),
                 F.first("params").alias("params")))


def best_candidate_frame(summary: DataFrame) -> DataFrame:
    ok = summary.where((F.col("folds") == 3) & ~F.isnan("mean_auc"))
    best = F.max_by(F.struct(F.col("mean_auc"), F.col("candidate"), F.col("params")),
                    F.struct(F.col("mean_auc"), (-F.col("candidate")).alias("neg")))
    agg = ok.groupBy("run_id").agg(best.alias("_b"),
                                   F.count(F.lit(1)).cast("int").alias("candidates"))
    return agg.select("run_id", F.col("_b.candidate").alias("candidate"),
                      F.col("_b.mean_auc").alias("mean_auc"), F.col("_b.params").alias("params"),
                      "candidates")


def grid_of(keys_col) -> tuple:
    """Grid name and size from the set of param keys a tuning run's
    candidates logged."""
    name = F.lit("unknown")
    size = F.lit(None).cast("int")
    for keyset, grid, n in reversed(GRID_KEYS):
        wanted = F.array(*[F.lit(k) for k in sorted(keyset)])
        same = F.array_sort(keys_col) == wanted
        name = F.when(same, F.lit(grid)).otherwise(name)
        size = F.when(same, F.lit(n)).otherwise(size)
    return name, size


def grid_coverage_frame(runs, params, metrics) -> DataFrame:
    cands = candidate_runs(runs)
    keys = (cands.select("run_uuid", "parent_run_uuid").join(params, "run_uuid")
            .groupBy("parent_run_uuid").agg(F.collect_set("key").alias("_keys")))
    n_cands = cands.groupBy("parent_run_uuid").agg(F.count(F.lit(1)).cast("int").alias("candidates"))
    trials = cv_trials_frame(runs, params, metrics).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("fold_results"),
        F.sum(F.isnan("auc").cast("int")).cast("int").alias("nan_folds"))
    base = (n_cands.join(keys, "parent_run_uuid", "left")
            .join(trials, n_cands.parent_run_uuid == trials.run_id, "left"))
    name, size = grid_of(F.coalesce("_keys", F.array().cast("array<string>")))
    out = base.select(F.col("parent_run_uuid").alias("run_uuid"), name.alias("grid"),
                      size.alias("grid_size"), "candidates",
                      F.coalesce("fold_results", F.lit(0)).alias("fold_results"),
                      F.coalesce("nan_folds", F.lit(0)).alias("nan_folds"))
    complete = ((F.col("candidates") == F.col("grid_size"))
                & (F.col("fold_results") == F.col("grid_size") * 3))
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def normalised_params_frame(params: DataFrame) -> DataFrame:
    mapping = F.create_map(*[F.lit(x) for kv in DISPLAY_PARAM_NAMES.items() for x in kv])
    rows = params.dropDuplicates()
    norm = F.coalesce(mapping[F.col("key")], F.col("key"))
    picked = (rows.withColumn("norm", norm).groupBy("run_uuid", "norm")
              .agg(F.max(F.struct("key", "value")).alias("_p")))
    return picked.select("run_uuid", F.col("norm").alias("key"), F.col("_p.key").alias("raw_key"),
                         F.col("_p.value").alias("value"),
                         decimal_or_null(F.col("_p.value")).alias("number"))


def winner_consistency_frame(runs, params, metrics) -> DataFrame:
    """Per main run: the winner params it logged and those of its best
    cross-validation candidate; consistent if keys and values agree.

    Values are compared as numbers, or as text where they are none."""
    best = best_candidate_frame(cv_summary_frame(cv_trials_frame(runs, params, metrics)))
    named = normalised_params_frame(params)
    logged = (named.where(F.col("key") != F.lit("algorithm")).groupBy("run_uuid")
              .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("logged")))
    algorithm = (named.where(F.col("key") == F.lit("algorithm"))
                 .select("run_uuid", F.col("value").alias("algorithm")))

    def agrees(key):
        a, b = F.try_element_at("logged", key), F.try_element_at("best", key)
        return F.coalesce(decimal_or_null(a) == decimal_or_null(b), a == b, F.lit(False))
    same_keys = F.array_sort(F.map_keys("logged")) == F.array_sort(F.map_keys("best"))
    return (best.select(F.col("run_id").alias("run_uuid"), F.col("params").alias("best"))
            .join(logged, "run_uuid").join(algorithm, "run_uuid", "left")
            .select("run_uuid", "algorithm", "logged", "best",
                    (same_keys & F.forall(F.map_keys("best"), agrees)).alias("consistent")))


def tuning_cost_frame(runs, params, metrics) -> DataFrame:
    """Per grid: main runs, candidates, their summed and mean fit seconds, and
    the wall seconds of the main runs that have ended."""
    grids = grid_coverage_frame(runs, params, metrics).select("run_uuid", "grid")
    fit = (latest_metrics_frame(metrics).where(F.col("key") == F.lit("fit_seconds"))
           .select("run_uuid", F.col("value").alias("fit")))
    fits = (candidate_runs(runs).select("run_uuid", F.col("parent_run_uuid").alias("parent"))
            .join(fit, "run_uuid", "left").groupBy(F.col("parent").alias("run_uuid"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.count("fit").alias("timed"),
                 F.sum("fit").alias("fit")))
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    wall = main_runs(runs).select("run_uuid", seconds.alias("wall"))
    return (wall.join(grids, "run_uuid").join(fits, "run_uuid").groupBy("grid")
            .agg(F.count(F.lit(1)).alias("main_runs"), F.sum("candidates").alias("candidates"),
                 F.sum("fit").alias("fit_seconds"), F.sum("wall").alias("wall_seconds"),
                 F.try_divide(F.sum("fit"), F.sum("timed")).alias("mean_candidate_seconds")))


METADATA_SCHEMA = "class string, uid string, timestamp bigint"
# JSON text: a string; an object without objects in it; one of its entries.
_STRING = r'"(?:[^"\\]|\\.)*"'
_FLAT_OBJECT = rf'\{{(?:[^"{{}}]|{_STRING})*\}}'
_ENTRY = rf'"((?:[^"\\]|\\.)*)"\s*:\s*({_STRING}|\[(?:[^"\[\]]|{_STRING})*\]|[^\s,}}\]]+)'


def params_as_written(content) -> Column:
    """paramMap of a stage's metadata: each value's own JSON text, blanks removed.

    The text is cut out, as a parser would turn 0.10 into 0.1."""
    whole = F.regexp_extract(content, rf'"paramMap"\s*:\s*({_FLAT_OBJECT})', 1)
    values = F.transform(F.regexp_extract_all(whole, F.lit(_ENTRY), F.lit(2)),
                         lambda v: F.regexp_replace(v, rf"({_STRING})|\s+", "$1"))
    return F.map_from_arrays(F.regexp_extract_all(whole, F.lit(_ENTRY), F.lit(1)), values)


def saved_model_catalog_frame(stages: DataFrame) -> DataFrame:
    model_path = F.regexp_extract("path", r"^(.*?)/stages/", 1)
    run_uuid = F.regexp_extract("path", r"([^/]+)/artifacts/model", 1)
    valid = (F.json_object_keys("content").isNotNull()
             & F.ltrim(F.col("content")).startswith("{"))
    parsed = F.when(valid, F.from_json("content", METADATA_SCHEMA))
    rows = stages.select(model_path.alias("model_path"), run_uuid.alias("run_uuid"),
                         valid.alias("valid"), parsed.alias("m"), "content")
    is_clf = F.col("valid") & F.col("m.class").contains(".classification.")
    clf = F.when(is_clf, F.struct(F.col("m.timestamp").alias("ts"), F.col("m.class").alias("cls"),
                                  params_as_written(F.col("content")).alias("params")))
    # The classifier file of a model; if there were several, the latest.
    clf_order = F.when(is_clf, F.struct(F.col("m.timestamp"), F.col("m.class")))
    agg = rows.groupBy("model_path").agg(
        F.max(F.when(F.col("run_uuid") != F.lit(""), F.col("run_uuid"))).alias("run_uuid"),
        F.count(F.lit(1)).cast("int").alias("stages"),
        F.sum((~F.col("valid")).cast("int")).cast("int").alias("corrupt_stages"),
        F.max_by(clf, clf_order).alias("_c"))
    return agg.select("model_path", "run_uuid", "stages", "corrupt_stages",
                      F.regexp_extract(F.col("_c.cls"), r"([^.]+)$", 1).alias("classifier_class"),
                      F.col("_c.params").alias("params"),
                      ms_to_timestamp(F.col("_c.ts")).alias("saved_at"))


def saved_models_in_folder(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of pipelines saved under ``root`` (``<root>/<model>/stages/
    <stage>/metadata/part-*``), read straight from their metadata files."""
    files = (spark.read.text(f"{root.rstrip('/')}/*/stages/*/metadata/part-*", wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    return saved_model_catalog_frame(files)


def rank_recorded_runs(runs: DataFrame, experiment: str | None = None,
                       tag: tuple[str, str] | None = None, param: tuple[str, str] | None = None,
                       min_metric: tuple[str, float] | None = None,
                       metric: str = "auc") -> DataFrame:
    """Filter a ``runs`` result table by experiment, tag, param or metric and
    rank the finished runs of each experiment by ``metric`` (descending,
    ties by run id)."""
    out = runs.where(F.col("status") == F.lit("FINISHED"))
    if experiment is not None:
        out = out.where(F.col("experiment") == F.lit(experiment))
    if tag is not None:
        out = out.where(F.try_element_at("tags", F.lit(tag[0])) == F.lit(tag[1]))
    if param is not None:
        out = out.where(F.try_element_at("params", F.lit(param[0])) == F.lit(param[1]))
    value = F.try_element_at("metrics", F.lit(metric))
    out = out.withColumn("_metric", value).where(F.col("_metric").isNotNull()
                                                 & ~F.isnan("_metric"))
    if min_metric is not None:
        least = F.try_element_at("metrics", F.lit(min_metric[0]))
        out = out.where((least >= min_metric[1]) & ~F.isnan(least))
    ranked = rank_within(out, ["experiment"], [("_metric", False), ("run_id", True)])
    return ranked.drop("_metric")


def model_lineage_frame(stages, runs, experiments, params, metrics) -> DataFrame:
    catalog = saved_model_catalog_frame(stages)
    info = runs.select("run_uuid", "experiment_id", "status", "lifecycle_stage")
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    algo = param_value(params, "Algorithm", "algorithm")
    family = F.create_map(*[F.lit(x) for kv in ALGORITHM_CLASSES.items() for x in kv])
    out = (catalog.join(info, "run_uuid", "left").join(names, "experiment_id", "left")
           .join(algo, "run_uuid", "left").join(latest_auc(metrics), "run_uuid", "left"))
    known = F.col("algorithm").isNotNull() & F.col("classifier_class").isNotNull()
    matches = F.when(known, F.coalesce(family[F.col("algorithm")] == F.col("classifier_class"),
                                       F.lit(False)))
    return out.select("model_path", "run_uuid", "experiment_name", "status", "lifecycle_stage",
                      "algorithm", "auc", "classifier_class", matches.alias("algorithm_matches"))


# Jobs over a folder of tables -------------------------------------------------

def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def latest_metric_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every metric of every run."""
    return latest_metrics_frame(read_table(spark, folder, RUN_METRICS))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Finished main runs ranked by test AUC within each experiment."""
    return compare_runs_frame(*_t(spark, folder, TRACKED_RUNS, EXPERIMENT_DIRS, RUN_PARAMS,
                                  RUN_METRICS))


def compare_runs_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Main runs tagged version 0.0.1 with AUC >= 0.8, ranked by AUC."""
    return compare_runs_by_tag_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS,
                                         RUN_TAGS))


def experiment_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts by status, best AUC and latest start per experiment."""
    return experiment_status_frame(*_t(spark, folder, EXPERIMENT_DIRS, TRACKED_RUNS, RUN_METRICS))


def failed_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Main runs with a failure status or a missing algorithm, AUC or model."""
    return failed_run_audit_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS,
                                      STAGE_METADATA))


RUNS_COLUMNS = ["run_id", "experiment", "algorithm", "status", "start_time", "end_time",
                "model_path", "tags", "params", "metrics"]


def runs_table_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """The flat runs table: one row per main run with maps of tags, params
    and current metrics, written partitioned by experiment and read back."""
    table = runs_table_frame(*_t(spark, folder, TRACKED_RUNS, EXPERIMENT_DIRS, RUN_PARAMS,
                                 RUN_METRICS, RUN_TAGS, STAGE_METADATA))
    return spark.read.parquet(write_runs_table(spark, table)).select(*RUNS_COLUMNS)


def cv_trials_from_store(spark: SparkSession, folder: str,
                         results: str | None = None) -> DataFrame:
    """One row per tuning candidate and fold, rebuilt from candidate runs
    and appended to the ``cv_trials`` result table under ``results``."""
    trials = cv_trials_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS))
    target = f"{results or new_folder(spark, 'results')}/cv_trials"
    trials.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("run_id", "candidate", "fold", "params", "auc")


def cv_candidate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of fold AUC for every tuning candidate."""
    return cv_summary_frame(cv_trials_from_store(spark, folder))


def best_candidate_from_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Winning candidate of each tuning run (first in grid order on ties)."""
    return best_candidate_frame(cv_candidate_summary(spark, folder))


def grid_coverage_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every grid candidate and fold of a tuning run was logged."""
    return grid_coverage_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS))


def param_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Logged params on one vocabulary of names, with numeric values."""
    return normalised_params_frame(read_table(spark, folder, RUN_PARAMS))


def winner_params_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each main run logged the params of its best candidate."""
    return winner_consistency_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS))


def tuning_cost_by_algorithm(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of hyper-parameter search per grid."""
    return tuning_cost_frame(*_t(spark, folder, TRACKED_RUNS, RUN_PARAMS, RUN_METRICS))


def saved_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Saved models from their stage metadata files."""
    return saved_model_catalog_frame(read_table(spark, folder, STAGE_METADATA))


def model_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Saved models linked to run, experiment, algorithm and test AUC."""
    return model_lineage_frame(*_t(spark, folder, STAGE_METADATA, TRACKED_RUNS, EXPERIMENT_DIRS,
                                   RUN_PARAMS, RUN_METRICS))
