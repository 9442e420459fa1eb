import numpy as np
import pytest

from tabml.operators import models
from tabml.operators.models import  fewer_parts, fit_layout, persisted
from tabml.operators.prefix import segmented_scan


def test_fits_start_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_TOGETHER", 100)
    for rows, parts in ((0, 1), (100, 1), (101, 2), (1000, 10)):
        laid = fit_layout(spark.range(rows), "id")
        assert laid.rdd.getNumPartitions() == parts and laid.count() == rows


def test_small_partitions_are_joined_without_losing_rows(spark):
    with persisted(spark.range(0, 500, 1, 60)) as rows:
        joined = fewer_parts(rows)
        assert joined.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        assert sorted(r.id for r in joined.collect()) == list(range(500))


def test_a_scan_of_few_rows_is_right_without_a_number_of_blocks(spark):
    scan = segmented_scan(spark.range(500).selectExpr("id % 2 AS g", "id"), ["g"], [("id", True)], sums=["id"])
    rows = scan.collect()
    assert len(rows) == 500 and all(r.cum_id == sum(range(r.g, r.id + 1, 2)) for r in rows)
