"""Segmented prefix scan: running sums and next-row values within groups.

A window ``partitionBy(group).orderBy(...)`` puts every row of a group into
one task, which fails when one group (a production scoring run, a busy
experiment) holds a large share of the table.  This operator instead

1. range-partitions the rows on (group keys, order) into ``n_blocks`` blocks
   (by default the session's shuffle partitions, fewer for small tables),
   so a hot group is spread over many blocks and every block is a contiguous
   slice of one or more groups;
2. aggregates each (group, block) slice to one row (sums, row count and the
   values of the slice's first row) - a table of at most
   ``n_blocks + groups`` rows;
3. turns those slice rows into exclusive offsets with a small window;
4. joins the offsets back and finishes the scan inside each slice.

Every step is a built-in DataFrame operation, so it stays in whole-stage
codegen.  The block of a row must be the same in the offsets and in the
rows they are joined to, but range bounds come from sampling and may differ
if the exchange is evaluated twice (or again after a lost executor).  The
blocked rows are therefore written once with a reliable ``checkpoint()``
into the session's checkpoint folder, and both branches read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_scan_block"


def _sort_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def segmented_scan(df: DataFrame, keys: Sequence[str],
                   order: Sequence[tuple[str, bool]],
                   sums: Sequence[str] = (), leads: Sequence[str] = (),
                   n_blocks: int | None = None, maxima: Sequence[str] = ()) -> DataFrame:
    """Add running sums, next-row values and positions within each group.

    ``keys`` name the group columns (non-null), ``order`` is a list of
    (column, ascending) pairs that orders rows within a group totally.  For
    every column ``c`` in ``sums`` the result has ``cum_c`` (inclusive running
    sum) and ``total_c`` (group total); for every column in ``leads`` it has
    ``next_c``, the value on the following row of the group (null on the last
    row); for every column in ``maxima`` it has ``earlier_c``, the greatest value on
    the rows before (null on the first).  ``position`` is the 1-based row number and ``group_rows`` the group
    size.  ``leads`` needs all order directions to be equal.
    """
    keys = list(keys)
    if leads and len({asc for _, asc in order}) != 1:
        raise ValueError("leads need one sort direction for all order columns")
    sort_cols = [F.col(k).asc() for k in keys] + _sort_columns(order)
    # Without a number Spark joins neighbouring ranges that are small.
    ranged = (df.repartitionByRange(*([n_blocks] if n_blocks else []), *sort_cols)
              .withColumn(BLOCK, F.spark_partition_id())
              .checkpoint(eager=True))

    block_aggs = [F.count(F.lit(1)).alias("_b_rows")]
    block_aggs += [F.sum(c).alias(f"_b_sum_{c}") for c in sums]
    block_aggs += [F.max(c).alias(f"_b_max_{c}") for c in maxima]
    if leads:
        pick = F.min_by if order[0][1] else F.max_by
        order_key = F.struct(*[F.col(c) for c, _ in order])
        first = pick(F.struct(*[F.col(c) for c in leads]), order_key)
        block_aggs.append(first.alias("_b_first"))
    blocks = ranged.groupBy(*keys, BLOCK).agg(*block_aggs)

    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_group.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    ordered = by_group.orderBy(BLOCK)
    offsets = [F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_o_rows"),
               F.sum("_b_rows").over(by_group).alias("group_rows")]
    for c in sums:
        offsets.append(F.coalesce(F.sum(f"_b_sum_{c}").over(before), F.lit(0))
                       .alias(f"_o_sum_{c}"))
        offsets.append(F.sum(f"_b_sum_{c}").over(by_group).alias(f"total_{c}"))
    for c in maxima:
        offsets.append(F.max(f"_b_max_{c}").over(before).alias(f"_o_max_{c}"))
    for c in leads:
        offsets.append(F.lead(F.col("_b_first")[c]).over(ordered).alias(f"_o_next_{c}"))
    block_offsets = blocks.select(*keys, BLOCK, *offsets)

    in_slice = Window.partitionBy(*keys, BLOCK).orderBy(*_sort_columns(order))
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(block_offsets, on=[*keys, BLOCK], how="inner")
    out = joined.withColumn("position", F.col("_o_rows") + F.row_number().over(in_slice))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_sum_{c}") + F.sum(c).over(running))
    for c in leads:
        out = out.withColumn(f"next_{c}",
                             F.coalesce(F.lead(c).over(in_slice), F.col(f"_o_next_{c}")))
    for c in maxima:
        earlier = F.max(c).over(in_slice.rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn(f"earlier_{c}", F.greatest(F.col(f"_o_max_{c}"), earlier))
    drop = [BLOCK, "_o_rows"] + [f"_o_max_{c}" for c in maxima] + [f"_o_sum_{c}" for c in sums] + [f"_o_next_{c}" for c in leads]
    return out.drop(*drop)


def rank_within(df: DataFrame, keys: Sequence[str],
                order: Sequence[tuple[str, bool]], name: str = "rank",
                n_blocks: int | None = None) -> DataFrame:
    """1-based row number within each group (or over all rows when ``keys``
    is empty), without a single-task window on a large group."""
    scanned = segmented_scan(df, keys, order, n_blocks=n_blocks)
    return (scanned.withColumn(name, F.col("position").cast("int"))
            .drop("position", "group_rows"))
