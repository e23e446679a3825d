"""Running sums and running maxima within a group, without one task per group.

A plain ``Window.partitionBy(group).orderBy(order)`` sends a whole group to one
task, which fails when one archive holds a large share of all records. These
helpers split each group into fixed-size blocks of the (integer) order column:
block totals are small and combined per group, and the in-block pass only
ever sees one block. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 14


def _block(order_col: str, block_size: int):
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")


def exclusive_running_sum(df: DataFrame, group_col: str, order_col: str,
                          value_col: str, out_col: str,
                          block_size: int = BLOCK_SIZE) -> DataFrame:
    """Adds ``out_col``: sum of ``value_col`` over earlier rows of the group.

    ``order_col`` must be unique within a group.
    """
    d = df.withColumn("_blk", _block(order_col, block_size))
    totals = d.groupBy(group_col, "_blk").agg(F.sum(value_col).alias("_bt"))
    wb = (Window.partitionBy(group_col).orderBy("_blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(group_col, "_blk",
                           F.coalesce(F.sum("_bt").over(wb), F.lit(0)).alias("_bo"))
    wi = (Window.partitionBy(group_col, "_blk").orderBy(order_col)
          .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_io", F.coalesce(F.sum(value_col).over(wi), F.lit(0)))
    return (d.join(totals, [group_col, "_blk"])
            .withColumn(out_col, (F.col("_bo") + F.col("_io")).cast("bigint"))
            .drop("_blk", "_bo", "_io"))


def inclusive_running_max(df: DataFrame, group_col: str, order_col: str,
                          value_col: str, out_col: str,
                          block_size: int = BLOCK_SIZE) -> DataFrame:
    """Adds ``out_col``: max of ``value_col`` over this and earlier rows
    of the group (nulls ignored; null when all are null)."""
    d = df.withColumn("_blk", _block(order_col, block_size))
    maxima = d.groupBy(group_col, "_blk").agg(F.max(value_col).alias("_bm"))
    wb = (Window.partitionBy(group_col).orderBy("_blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    maxima = maxima.select(group_col, "_blk", F.max("_bm").over(wb).alias("_bp"))
    wi = (Window.partitionBy(group_col, "_blk").orderBy(order_col)
          .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_im", F.max(value_col).over(wi))
    return (d.join(maxima, [group_col, "_blk"])
            .withColumn(out_col, F.greatest("_im", "_bp"))
            .drop("_blk", "_bp", "_im"))
