"""Gapless numbers for the rows of a table in a given order, without a window over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir


def number_rows(rows: DataFrame, order: list[Column], start: int = 1, name: str = "number") -> DataFrame:
    """Add a column ``name`` that counts up from ``start`` in ``order``, which must tell all rows apart.

    The rows are sorted into ranges side by side; a row's number is its place in
    its range plus the rows of the ranges before.  Only the sizes of the ranges,
    one row per partition, meet in one task.
    """
    checkpoint_dir(rows.sparkSession)
    # the id holds the partition in its upper bits and the place within it in the lower 33
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    place = F.col("_at") - F.shiftleft("_part", 33)
    return numbered.withColumn(name, F.lit(start) + F.col("_before") + place).drop("_at", "_part", "_before")
