"""Mix sources of documents to target weights, to the word.

Documents get a hash-random order within their source.  The order is cut into
ranges of the hash, so a source of any size spreads over many tasks; range
totals become prefix sums, and each source is cut where its running word count
reaches its budget.  A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm.text import count_words
from tabml.session import shuffle_partitions
from tabml.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the total size among the sources by weight.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, null last, take the weights in turn.  No target exceeds
    ``most_epochs`` times its source's size; what is cut off goes to the others
    by weight.  So every target is ``min(limit, level * weight)`` for one common
    level: with the sources sorted by limit / weight, the level is the highest
    that any of them finds if all before it are at their limits."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select(
        "source", "source_size", (F.col("source_size") * most_epochs).alias("_limit"),
        F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("_weight"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"),
                              F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("_limit").over(earlier), F.lit(0)))
    levels = ranked.withColumn("_level", left / F.sum("_weight").over(later))
    target = F.least(F.col("_limit").cast("double"),
                     F.max("_level").over(everything) * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add to each row ``size``, ``source_size``, ``target`` (both its source's)
    and ``taken``, the part of its size that the mix takes, repeats counted.

    All rows stay, also those of which nothing is taken.  ``taken`` sums to the
    rounded target in each source: whole epochs first, then rows in hash order,
    the last one in part.  Null sources form a source of their own, null keys
    and repeated rows count like others, and rows of size 0 take nothing.  Input
    columns named like the added ones are replaced.  The order depends on keys
    alone, so reruns agree."""
    added = ("size", "source_size", "target", "taken")
    ranges = shuffle_partitions(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 1)
    sized = (docs.withColumns({"_size": size, "_draw": draw}).drop(*added)
             .withColumnRenamed("_size", "size")
             .withColumn("_range", F.least((F.col("_draw") / F.lit(2.0 ** 63) * ranges).cast("int"),
                                           F.lit(ranges - 1))))
    totals = (sized.groupBy(F.col(source).alias("source"), "_range")
              .agg(F.sum("size").alias("_range_size")))
    targets = source_targets(totals.groupBy("source")
                             .agg(F.sum("_range_size").alias("source_size")), weights, most_epochs)
    earlier = (Window.partitionBy("source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("source", "_range",
                            F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)).alias("_offset"))
    plan = (offsets.alias("o")
            .join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
            .select(F.col("o.source").alias("_source"), F.col("_range").alias("_piece"),
                    "_offset", "source_size", "target"))
    within = (Window.partitionBy(source, "_range").orderBy("_draw", key, "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("_offset") + F.sum("size").over(within) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - F.col("_epochs") * F.col("source_size")
    cut = F.least(F.greatest(rest - F.col("_before"), F.lit(0)), F.col("size"))
    return (sized.join(plan, F.col(source).eqNullSafe(F.col("_source"))
                       & (F.col("_range") == F.col("_piece")))
            .withColumns({"_before": before, "_epochs": epochs})
            .withColumn("taken", (F.col("_epochs") * F.col("size") + cut).cast("long"))
            .drop("_source", "_piece", "_range", "_draw", "_offset", "_before", "_epochs"))


def take(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: each whole row as often as ``taken`` holds
    its size.  The document at which a source meets its target goes on once more
    if at least half of it was taken."""
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    return (mixed.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
            .drop("_copy"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix(docs, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")
