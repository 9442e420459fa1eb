"""Batch scoring of the current census with a saved income pipeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.encoding import INCOME_SPEC, FeatureSpec
from tabml.operators.models import load_model, score_columns
from tabml.session import new_folder
from tabml.sources.census import current_rows
from tabml.sources.tables import CENSUS_RECORDS, read_table


def scorable_rows(current: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Current persons with all eleven features present and numerics >= 0;
    the income is not needed."""
    ok = F.lit(True)
    for c in (*spec.numeric, *spec.categorical):
        ok = ok & F.col(c).isNotNull()
    for c in spec.numeric:
        ok = ok & (F.col(c) >= 0)
    return current.where(ok).select(spec.key, *spec.numeric, *spec.categorical)


def nb_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", F.when(F.col("raw_1") > F.col("raw_0"), 1.0)
                             .otherwise(0.0))


def score_current_census(spark: SparkSession, folder: str, model_path: str, run_id: str,
                         out: str | None = None) -> DataFrame:
    """Score current persons; write the scores (with run id and scoring
    time) and a one-row report of persons scored and left out."""
    current = current_rows(read_table(spark, folder, CENSUS_RECORDS))
    model = load_model(spark, model_path)
    scored = score_columns(model.transform(scorable_rows(current)), ["person_id"])
    if model.stages[-1].__class__.__name__ == "NaiveBayesModel":
        scored = nb_prediction(scored)
    out = out or new_folder(spark, "census_scores")
    at = dt.datetime.now(dt.timezone.utc)
    (scored.withColumn("run_id", F.lit(run_id)).withColumn("scored_at", F.lit(at))
     .write.parquet(f"{out}/scores"))
    written = spark.read.parquet(f"{out}/scores")
    persons, n_scored = current.count(), written.count()
    spark.createDataFrame([(run_id, persons, n_scored, persons - n_scored)],
                          "run_id string, persons bigint, scored bigint, left_out bigint"
                          ).write.parquet(f"{out}/report")
    return written.select("person_id", "raw_0", "raw_1", "probability_1", "prediction")
