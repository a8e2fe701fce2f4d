"""Row numbers over a whole table without gathering it in one task.

Rows are sorted by range over all tasks and numbered within their range; the
sizes of the ranges before are then added. Only these sizes, one per range, meet
in one task. The sorted rows are written to the checkpoint folder first, so the
ranges stay as they are when an executor is lost and its tasks run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.session import checkpoint_root

RANGE_BITS = 33


def number_rows(df: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """``df`` with the place of each row in the given order, from 0.

    End the order with columns that tell rows apart: equal rows share a range,
    however many there are, and come in any order.
    """
    checkpoint_root(df.sparkSession)
    place = F.monotonically_increasing_id()
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_place", place).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.shiftright("_place", RANGE_BITS).alias("_range"))
              .agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << RANGE_BITS) - 1))
    return (rows.withColumn("_range", F.shiftright("_place", RANGE_BITS))
            .join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + inside)
            .drop("_place", "_range", "_start"))
