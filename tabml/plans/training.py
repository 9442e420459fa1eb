"""Single-model jobs: fit on encoded training rows, inspect or score.

Encoders are fitted on the training split only; test rows with a category
unseen in training are skipped by the indexer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import is_finite
from tabml.operators import roc
from tabml.operators.encoding import INCOME_SPEC, FeatureSpec, fit_encoders, slot_names
from tabml.operators.models import (DECISION_TREE, DEFAULT_SEED, LOGISTIC_REGRESSION,
                                    NAIVE_BAYES, RANDOM_FOREST, estimator, fit_layout,
                                    full_pipeline, persisted, score_columns)
from tabml.operators.sampling import TEST, TRAIN
from tabml.plans.census import modelling_rows


def encoded_split(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC):
    """(encoders, encoded training rows laid out for fitting and persisted,
    encoded test rows).  Callers unpersist the training rows after fitting."""
    train = rows.where(F.col("split") == F.lit(TRAIN))
    test = rows.where(F.col("split") == F.lit(TEST))
    with persisted(train) as kept:
        encoders = fit_encoders(kept, spec)
        cols = [spec.key, spec.label, "features"]
        tr = fit_layout(encoders.transform(kept).select(*cols), spec.key)
        tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
        tr.count()
    te = encoders.transform(test).select(*cols)
    return encoders, tr, te


def naive_bayes_params_frame(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Log priors (slot -1) and per-slot log probabilities of a fitted
    multinomial Naive Bayes model; model-sized, built from its matrices."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    labels = [float(x) for x in range(len(pi))]
    rows = []
    for c, label in enumerate(labels):
        rows.append((label, -1, "prior", float(pi[c])))
        rows += [(label, j, names[j], float(theta[c][j])) for j in range(len(names))]
    return spark.createDataFrame(rows, "label double, slot int, slot_name string, log_prob double")


def naive_bayes_scores(scored: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Raw class scores, probability 1 / (1 + exp(raw_0 - raw_1)) and the
    argmax class of a scored Naive Bayes transform."""
    base = score_columns(scored, [spec.key, spec.label])
    prob = 1.0 / (1.0 + F.exp(F.col("raw_0") - F.col("raw_1")))
    nan = F.isnan("raw_0") | F.isnan("raw_1")
    return base.select(spec.key, spec.label, "raw_0", "raw_1",
                       F.when(nan, F.lit(float("nan"))).otherwise(prob).alias("probability_1"),
                       F.when(F.col("raw_1") > F.col("raw_0"), 1.0).otherwise(0.0)
                       .alias("prediction"))


def tree_scores(scored: DataFrame, total: float | None = None,
                spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Raw leaf counts (or vote sums), their share for class 1 and the class."""
    base = score_columns(scored, [spec.key, spec.label])
    denom = F.lit(total) if total else F.col("raw_0") + F.col("raw_1")
    p1 = F.col("raw_1") / denom
    return base.select(spec.key, spec.label, "raw_0", "raw_1", p1.alias("probability_1"),
                       F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def converged_regression(reg: float = 0.01, elastic_net: float = 0.0):
    """Logistic regression that stops at its minimum, not at an iteration count."""
    return estimator(LOGISTIC_REGRESSION, {"regParam": reg, "elasticNetParam": elastic_net,
                                           "maxIter": 1000, "tol": 1e-12})


# Jobs over a folder of tables -------------------------------------------------

def fit_naive_bayes(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """Log priors and per-slot log probabilities of Naive Bayes (smoothing 1)."""
    encoders, tr, _ = encoded_split(modelling_rows(spark, folder))
    model = estimator(NAIVE_BAYES, {"smoothing": smoothing}).fit(tr)
    tr.unpersist()
    return naive_bayes_params_frame(spark, model, slot_names(encoders))


def naive_bayes_test_scores(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """Naive Bayes scores of every encodable test row."""
    _, tr, te = encoded_split(modelling_rows(spark, folder))
    model = estimator(NAIVE_BAYES, {"smoothing": smoothing}).fit(tr)
    tr.unpersist()
    return naive_bayes_scores(model.transform(te))


def fit_logistic_regression(spark: SparkSession, folder: str, reg: float = 0.01,
                            elastic_net: float = 0.0) -> DataFrame:
    """Coefficients per slot and the intercept of a converged, regularised
    logistic regression (penalty on standardised coefficients)."""
    encoders, tr, _ = encoded_split(modelling_rows(spark, folder))
    model = converged_regression(reg, elastic_net).fit(tr)
    tr.unpersist()
    names = slot_names(encoders)
    coef = model.coefficients.toArray()
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(j, names[j], float(coef[j])) for j in range(len(names))]
    return spark.createDataFrame(rows, "slot int, slot_name string, coefficient double")


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-6 Gini tree (maxBins 40, seed 100) scoring the test rows."""
    _, tr, te = encoded_split(modelling_rows(spark, folder))
    model = estimator(DECISION_TREE, {"maxDepth": 6, "maxBins": 40}, DEFAULT_SEED).fit(tr)
    tr.unpersist()
    return tree_scores(model.transform(te))


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree forest (depth 6, maxBins 20, seed 100) scoring the test rows."""
    _, tr, te = encoded_split(modelling_rows(spark, folder))
    model = estimator(RANDOM_FOREST, {"maxDepth": 6, "maxBins": 20, "numTrees": 20},
                      DEFAULT_SEED).fit(tr)
    tr.unpersist()
    return tree_scores(model.transform(te), total=20.0)


def holdout_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """How well does logistic regression predict income on held-out rows?

    Model rows -> keyed 70/30 split -> encoders and logistic regression
    (regParam 0.01, maxIter 10) fitted on the training rows -> exact test
    AUC of the raw score.  One row: algorithm, n_train, n_test, auc.
    """
    with persisted(modelling_rows(spark, folder)) as rows:
        train = rows.where(F.col("split") == F.lit(TRAIN))
        test = rows.where(F.col("split") == F.lit(TEST))
        model = full_pipeline(LOGISTIC_REGRESSION, {"regParam": 0.01, "maxIter": 10}).fit(
            fit_layout(train, INCOME_SPEC.key))
        with persisted(score_columns(model.transform(test),
                                     [INCOME_SPEC.key, INCOME_SPEC.label])) as scored:
            kept = scored.where(is_finite("label") & is_finite("raw_1"))
            result = roc.auc(kept, [], score="raw_1").first()
            n_test = scored.count()
        n_train = train.count()
    return spark.createDataFrame(
        [(LOGISTIC_REGRESSION, n_train, n_test, result["auc"] if result else None)],
        "algorithm string, n_train bigint, n_test bigint, auc double")
