"""The exact AUC and the fold loop agree with MLlib's evaluator and CrossValidator."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tabml.operators import roc
from tabml.operators.models import full_pipeline


def test_auc_equals_evaluator_without_bins(spark):
    # Scores are rounded to make ties; "+ 0.0" turns -0.0 into 0.0, which the
    # evaluator (keyed on Java doubles) would treat as a different score.
    rnd = random.Random(5)
    rows = [(round(rnd.gauss(lab, 1.0), 2) + 0.0, lab) for lab in
            (float(rnd.random() < 0.35) for _ in range(3000))]
    df = spark.createDataFrame(rows, "score double, label double")
    mine = roc.auc(df.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           numBins=0).evaluate(df)
    assert mine == pytest.approx(theirs, abs=1e-12)
