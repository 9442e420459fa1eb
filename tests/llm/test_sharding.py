from collections import Counter

from pyspark.sql import functions as F

from tabml.llm.sharding import rendezvous_shard, with_slots


def test_one_more_shard_only_takes_rows_into_itself(spark):
    keys = spark.range(20_000).select(
        "id", rendezvous_shard(F.col("id"), {s: 1 for s in range(8)}).alias("old"),
        rendezvous_shard(F.col("id"), {s: 1 for s in range(9)}).alias("new")).collect()
    assert all(r.new in (r.old, 8) for r in keys)
    assert 0.09 < sum(r.new == 8 for r in keys) / len(keys) < 0.13


def test_shares_follow_weights(spark):
    shares = Counter(r[0] for r in spark.range(20_000).select(
        rendezvous_shard(F.col("id"), {0: 1, 1: 2, 2: 5})).collect())
    assert [round(shares[s] / 2500) for s in range(3)] == [1, 2, 5]


def test_null_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,)], "doc_id long")
    shards = [r[0] for r in rows.select(rendezvous_shard(F.col("doc_id"), {3: 1, 4: 1})).collect()]
    assert shards[0] == shards[1] and set(shards) <= {3, 4}
    assert with_slots(rows.where("false"), "doc_id").count() == 0
