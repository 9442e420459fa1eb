"""Classifiers, scoring, and saving / loading pipelines.

The four estimators are MLlib's; this module fixes their seeds, prepares
their input so tree fits are reproducible, and turns their vector outputs
into plain columns.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.encoding import INCOME_SPEC, FeatureSpec, encoder_pipeline

LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree"
NAIVE_BAYES = "Naive Bayes"
RANDOM_FOREST = "Random Forest"
ALGORITHMS = (LOGISTIC_REGRESSION, DECISION_TREE, NAIVE_BAYES, RANDOM_FOREST)

DEFAULT_SEED = 100
#: Rows that one task of a fit reads in a pass.
ROWS_TOGETHER = 200_000

# Parameter types of the tuned estimator params, by MLlib name.
PARAM_TYPES = {"regParam": float, "elasticNetParam": float, "maxIter": int,
               "maxDepth": int, "maxBins": int, "smoothing": float, "numTrees": int,
               "tol": float}


def estimator(algorithm: str, params: dict | None = None, seed: int = DEFAULT_SEED):
    """An MLlib classifier reading ``features`` and ``label``."""
    params = {k: PARAM_TYPES.get(k, str)(v) for k, v in (params or {}).items()}
    common = dict(featuresCol="features", labelCol="label")
    if algorithm == LOGISTIC_REGRESSION:
        return LogisticRegression(**common, **params)
    if algorithm == DECISION_TREE:
        return DecisionTreeClassifier(**common, impurity="gini", seed=seed, **params)
    if algorithm == NAIVE_BAYES:
        return NaiveBayes(**common, modelType="multinomial", **params)
    if algorithm == RANDOM_FOREST:
        return RandomForestClassifier(**common, impurity="gini", bootstrap=True,
                                      featureSubsetStrategy="auto", seed=seed, **params)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def fit_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Lay rows out deterministically for fitting.

    Tree learners sample and bin per partition, so their result depends on
    the input layout even with a fixed seed.  Hash-partitioning by the row
    key into ``partitions`` (by default one for every ``ROWS_TOGETHER`` rows) and
    sorting within them makes a repeated fit on the same rows see the same layout.
    A fit starts one task per partition and pass, hundreds of passes in a grid
    search, so the number follows the rows and not the session.
    """
    n = partitions or max(1, math.ceil(df.count() / ROWS_TOGETHER))
    return df.repartition(n, key).sortWithinPartitions(key)


def fewer_parts(rows: DataFrame) -> DataFrame:
    """Persisted ``rows`` with small partitions joined in place, without a shuffle.

    Every task that encodes or scores rows first sets up the stages' functions,
    which takes longer than a small partition's rows."""
    wanted = math.ceil(rows.count() / ROWS_TOGETHER)
    return rows.coalesce(max(wanted, rows.sparkSession.sparkContext.defaultParallelism))


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` (memory, then disk) while a block reads it several times.

    Pipeline fits make one pass per stage and per iteration; without this
    every pass would recompute the input's lineage.  Lost blocks are
    recomputed from that deterministic lineage."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def full_pipeline(algorithm: str, params: dict | None = None, seed: int = DEFAULT_SEED,
                  spec: FeatureSpec = INCOME_SPEC) -> Pipeline:
    """Encoders followed by the classifier, as one pipeline to fit and save."""
    return Pipeline(stages=[*encoder_pipeline(spec).getStages(),
                            estimator(algorithm, params, seed)])


def score_columns(scored: DataFrame, keep: list[str]) -> DataFrame:
    """raw_0, raw_1, probability_1 and prediction as plain doubles."""
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return scored.select(*keep, raw[0].alias("raw_0"), raw[1].alias("raw_1"),
                         prob[1].alias("probability_1"), "prediction")


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline (encoders included); refuses an existing path."""
    model.write().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Read a saved pipeline, refusing a folder with a damaged stage file.

    The pipeline's and every stage's metadata file must be a JSON object
    naming its class; the check reads these small files before loading.
    """
    try:
        meta = spark.read.text([f"{path}/metadata/part-*", f"{path}/stages/*/metadata/part-*"],
                               wholetext=True)
        damaged = not meta.where(F.json_object_keys("value").isNull()
                                 | F.get_json_object("value", "$.class").isNull()).isEmpty()
    except Exception as err:  # missing or unreadable metadata (e.g. a failed checksum)
        raise ValueError(f"damaged or incomplete model folder {path}") from err
    if damaged:
        raise ValueError(f"damaged stage metadata under {path}")
    return PipelineModel.load(path)


def model_params(model) -> dict[str, str]:
    """The explicitly set and default params of a fitted stage, as text."""
    out = {}
    for p in model.params:
        if model.isDefined(p):
            v = model.getOrDefault(p)
            out[p.name] = v if isinstance(v, str) else json.dumps(v)
    return out
