"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges`` (columns ``a``, ``b``),
    where ``component`` is the smallest id that links lead to.

    Alternating star steps: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until only stars are left.
    The number of passes grows with the logarithm of a component's size.  The
    edges of each pass are checkpointed, so a lost executor costs one pass."""
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (edges.join(least, F.col("lo") == F.col("node"))
                 .select("hi", F.col("least").alias("lo")).distinct())
        least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        joined = large.join(least, F.col("hi") == F.col("node"))
        edges = (joined.select(F.explode(F.array(
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
            F.struct("hi", F.col("least").alias("lo")))).alias("e")).select("e.*")
            .where("hi <> lo").distinct().checkpoint())
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(roots)
