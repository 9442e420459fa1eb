"""Ablation, backtest and experiments on other tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tabml.operators.encoding import  rarer_is_positive


def test_the_rarer_text_is_positive_and_three_texts_are_refused(spark):
    rows = spark.createDataFrame([("no", 1), ("no", 1), ("yes", 1), ("yes", 0), ("yes", 0)], "answer string, used int")
    labelled, positive = rarer_is_positive(rows, "answer", F.col("used") == 1)
    assert positive == "yes" and {(r.answer, r.label) for r in labelled.collect()} == {("no", 0.0), ("yes", 1.0)}
    assert rarer_is_positive(rows.where("used = 0 or answer = 'no'"), "answer", F.lit(False))[1] == "yes"
    for extra in ("perhaps", None):
        with pytest.raises(ValueError, match="exactly two"):
            rarer_is_positive(rows.union(spark.createDataFrame([(extra, 1)], rows.schema)), "answer", F.lit(True))
    with pytest.raises(ValueError, match="exactly two"):
        rarer_is_positive(rows.where("answer = 'no'"), "answer", F.lit(True))
