"""Category indexes, one-hot slots and the keyed split."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array

from tabml.operators.encoding import FeatureSpec, category_index, fit_encoders
from tabml.operators.sampling import split_counts, with_split

SPEC = FeatureSpec(key="id", label="label", numeric=("n",), categorical=("x",))


def test_frequency_order_and_dropped_last_slot(spark):
    df = spark.createDataFrame([(1, "b", 0.0, 1.0), (2, "a", 1.0, 2.0), (3, "c", 0.0, 3.0),
                                (4, "c", 1.0, 4.0)], "id int, x string, label double, n double")
    idx = {r["category"]: r["index"] for r in category_index(df, SPEC).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    enc = fit_encoders(df, SPEC)
    assert enc.stages[0].labelsArray[0] == ["c", "a", "b"]
    vec = {r["id"]: r["v"] for r in enc.transform(df).select(
        "id", vector_to_array("features").alias("v")).collect()}
    assert vec[3] == [1.0, 0.0, 3.0] and vec[2] == [0.0, 1.0, 2.0] and vec[1] == [0.0, 0.0, 1.0]
    unseen = spark.createDataFrame([(5, "z", 0.0, 1.0), (6, None, 0.0, 1.0)],
                                   "id int, x string, label double, n double")
    assert enc.transform(unseen).count() == 0


def test_split_is_disjoint_complete_and_layout_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "person_id").selectExpr(
        "person_id", "cast(person_id % 3 = 0 as double) as label")
    a = {r["person_id"]: (r["split"], r["fold"]) for r in with_split(df).collect()}
    b = {r["person_id"]: (r["split"], r["fold"])
         for r in with_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 5000
    assert all((s == "train") == (f is not None) for s, f in a.values())
    share = sum(s == "train" for s, _ in a.values()) / 5000
    assert 0.66 < share < 0.74
    counts = {(r["split"], r["fold"]): r["rows"] for r in split_counts(with_split(df)).collect()}
    assert counts[("train", -1)] == sum(counts[("train", f)] for f in range(3))
    assert counts[("train", -1)] + counts[("test", -1)] == 5000


def test_label_indexer_fixes_the_positive_class(spark):
    from tabml.operators.encoding import label_indexer
    df = spark.createDataFrame([(">50K",), ("<=50K",), ("<=50K",)], "t string")
    got = [r["label"] for r in label_indexer("t", ">50K", "<=50K").transform(df).collect()]
    assert got == [1.0, 0.0, 0.0]


def test_keep_gives_unseen_categories_an_empty_block(spark):
    df = spark.createDataFrame([(1, "a", 0.0, 1.0), (2, "b", 1.0, 2.0), (3, "a", 0.0, 3.0)],
                               "id int, x string, label double, n double")
    enc = fit_encoders(df, SPEC, handle_invalid="keep")
    new = spark.createDataFrame([(9, "z", 0.0, 5.0)], "id int, x string, label double, n double")
    vec = enc.transform(new).select(vector_to_array("features").alias("v")).first()["v"]
    assert vec == [0.0, 0.0, 5.0]


def test_random_split_covers_every_row(spark):
    from tabml.operators.sampling import random_split
    df = spark.range(1000)
    train, test = random_split(df)
    assert train.count() + test.count() == 1000
    assert train.join(test, "id").count() == 0
