"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabml.plans import features, scoring
from tabml.plans.census import modelling_rows
from tabml.sources.tables import read_table


def test_distinct_persons_within_five_percent(spark, sf001):
    approx = {r["run_uuid"]: r for r in scoring.approx_distinct_scored_persons(spark, sf001).collect()}
    exact = (read_table(spark, sf001, "scored_rows").groupBy("run_uuid")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("persons"))
             .collect())
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["run_uuid"]]
        assert a["rows"] == r["rows"]
        assert abs(a["persons"] - r["persons"]) <= 0.05 * r["persons"]


def test_deciles_within_rank_error(spark, sf001):
    train = modelling_rows(spark, sf001).where(F.col("split") == "train")
    values = {c: sorted(r[0] for r in train.select(c).collect())
              for c in ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                        "hours_per_week"]}
    got = features.approx_numeric_quantiles(spark, sf001).collect()
    assert len(got) == 54
    for feature, vals in values.items():
        n = len(vals)
        rows = sorted((r for r in got if r["feature"] == feature), key=lambda r: r["q"])
        assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
        for r in rows:
            target = math.ceil(r["q"] * n)
            lo = vals.index(r["value"]) + 1
            hi = n - vals[::-1].index(r["value"])
            assert lo - 0.001 * n <= target <= hi + 0.001 * n
