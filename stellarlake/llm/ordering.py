"""Positions of rows in a global order, without a task that sees them all."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_PARTITION_BITS = 33


def with_positions(df: DataFrame, order: list[Column], position: str) -> DataFrame:
    """``df`` with ``position``, a gapless 0-based long in the given order.

    Rows are range-partitioned and sorted; each then knows its partition and its place there, and
    a table with one row per partition holds how many rows come before it. The sorted rows are
    checkpointed, so a lost executor cannot renumber them. ``order`` should separate the rows
    of any frequent value, or those rows share a partition.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", _ROWS_PER_PARTITION_BITS)
    inside = F.col("_place").bitwiseAND(F.lit((1 << _ROWS_PER_PARTITION_BITS) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(position, F.col("_start") + inside)
            .drop("_part", "_place", "_start"))
