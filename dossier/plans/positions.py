"""Dense global numbering of rows in a total order, spread over many tasks.

A window over the whole table (`row_number().over(Window.orderBy(...))`) moves every row to one
task. Instead the rows are range-partitioned on the order, numbered inside each partition, and
each partition adds the number of rows in the partitions before it. Only one small row per
partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage

_ROW = "__row_id"
_PART = "__part"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def range_partitioned(df: DataFrame, order: list[Column | str], num_partitions: int | None = None) -> DataFrame:
    """Rows spread over contiguous ranges of `order`, sorted inside each range.

    Without a partition count, adaptive execution merges neighbouring small ranges, which keeps
    the ranges in partition order, so a small input does not become thousands of empty tasks.
    """
    spread = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order)


def with_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    start: int | Column = 1,
    num_partitions: int | None = None,
    presorted: bool = False,
) -> DataFrame:
    """Add `name` = start, start + 1, ... following `order`, which must be a total order.

    With `presorted`, the existing partition order and row order inside partitions is the order
    (for example lines of a text file) and no sort is done.
    """
    if presorted:
        ordered = df
    else:
        ordered = range_partitioned(df, order, num_partitions)
    ordered = cut_lineage(ordered.withColumn(_ROW, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW), 33)
    counts = ordered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered.join(F.broadcast(offsets), part == F.col(_PART), "left")
    position = (start_col + F.col(_OFFSET) + F.col(_ROW).bitwiseAND(F.lit(_LOW_BITS))).cast("bigint")
    return numbered.withColumn(name, position).drop(_ROW, _PART, _OFFSET)


def with_running_start(
    df: DataFrame,
    order: list[Column | str],
    length: str,
    name: str = "start",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `name` = the sum of `length` over all rows before this one in `order` (a total order).

    Rows are range-partitioned on the order; each partition sums its own rows with a window over
    that partition alone (bounded by the partition size), and adds the totals of the partitions
    before it, which are one small row per partition.
    """
    ordered = range_partitioned(df, order, num_partitions)
    ordered = cut_lineage(ordered.withColumn(_ROW, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW), 33)
    ordered = ordered.withColumn(_PART, part)
    totals = ordered.groupBy(_PART).agg(F.sum(length).alias("__total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias(_OFFSET))
    inside = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(length).over(inside), F.lit(0))
    numbered = ordered.withColumn("__local", local).join(F.broadcast(offsets), _PART, "left")
    return numbered.withColumn(name, (F.col(_OFFSET) + F.col("__local")).cast("bigint")).drop(
        _ROW, _PART, _OFFSET, "__local"
    )
