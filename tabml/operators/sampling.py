"""Reproducible train/test split and k folds keyed on a row id.

``DataFrame.randomSplit`` depends on how the input is partitioned, so the
same seed can give different rows on another layout.  Keying the split on a
hash of the row id makes it independent of partitioning and reproducible
in any engine: the hash is the first 32 bits of md5('split:<seed>:<key>').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import portable_hash

TRAIN, TEST = "train", "test"


def with_split(df: DataFrame, key: str = "person_id", train_percent: int = 70,
               seed: int = 100, k: int = 3) -> DataFrame:
    """Add ``split`` ('train' when hash % 100 < train_percent, else 'test')
    and ``fold`` (hash('fold:<seed>:key') % k for training rows, else null)."""
    split = F.when(portable_hash("split", seed, key) % 100 < train_percent,
                   F.lit(TRAIN)).otherwise(F.lit(TEST))
    fold = F.when(split == F.lit(TRAIN),
                  (portable_hash("fold", seed, key) % k).cast("int"))
    return df.withColumn("split", split).withColumn("fold", fold)


def split_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and positives per split and per training fold.

    One row per split with ``fold`` -1, and one per (train, fold)."""
    pos = F.sum((F.col(label) == 1.0).cast("long")).alias("positives")
    rows = F.count(F.lit(1)).alias("rows")
    per_fold = df.groupBy("split", "fold").agg(rows, pos)
    whole = (per_fold.groupBy("split")
             .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
             .select("split", F.lit(-1).alias("fold"), "rows", "positives"))
    folds = per_fold.where(F.col("fold").isNotNull())
    return whole.unionByName(folds)


def random_split(df: DataFrame, weights: tuple[float, float] = (0.7, 0.3),
                 seed: int = 100) -> tuple[DataFrame, DataFrame]:
    """(train, test) for a table without a row key.

    ``randomSplit`` samples each partition after a local sort, so the same
    seed gives the same rows only on the same partitioning; prefer
    :func:`with_split` whenever a key exists."""
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test
