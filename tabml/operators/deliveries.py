"""Tables that are delivered group by group, each delivery replacing the last as a whole.

A delivery is written to a folder of its own.  Only then does a small entry in the
``current`` table name it as the groups' valid one, so readers see either the old
delivery or the new one, never both, and a write that stops half-way changes
nothing.  There is one writer at a time; readers need no lock.  Earlier deliveries
stay, so a reader that has begun can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.tables import read_written


class Deliveries:
    """Deliveries of rows with ``schema`` under ``root``, one per value of ``group`` (a long)."""

    def __init__(self, spark: SparkSession, root: str, group: str, schema: str):
        self.spark, self.root, self.group, self.schema = spark, root.rstrip("/"), group, schema

    def _current(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/current", f"{self.group} long, number long, delivery string")

    def replace(self, groups: DataFrame, rows: DataFrame) -> None:
        """Make ``rows`` all that is valid for ``groups`` (one column, the group).

        A group without rows has none from now on; other groups keep theirs."""
        delivery = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/rows/delivery={delivery}")
        number = (self._current().agg(F.max("number")).first()[0] or 0) + 1
        (groups.select(self.group).distinct().select(self.group, F.lit(number).cast("long").alias("number"),
                                                     F.lit(delivery).alias("delivery"))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/current"))

    def read(self) -> DataFrame:
        """The valid rows of all groups."""
        valid = self._current().groupBy(self.group).agg(F.max_by("delivery", "number").alias("delivery"))
        rows = read_written(self.spark, f"{self.root}/rows", f"{self.schema}, delivery string")
        return rows.join(valid, [self.group, "delivery"], "left_semi").drop("delivery")
