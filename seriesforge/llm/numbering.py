"""Gapless numbers within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, and the least number of cells per group.
CELL_ROWS = 1_000_000
LEAST_CELLS = 64


def numbered(rows: DataFrame, group: str, spread: str, order: list[str], weight: str | None = None) -> DataFrame:
    """``rows`` with ``rank``, which counts from 0 within ``group`` without gaps.

    ``spread`` is a column of values in [0, 1) that deals a group's rows into
    cells; ranks follow the cells, and ``order`` within a cell.  With
    ``weight``, a row takes that many numbers and ``rank`` is its first.  A
    task holds one cell, never a whole group.  ``rows`` is read three times,
    so it should be a stored table.
    """
    cells = max(LEAST_CELLS, rows.count() // CELL_ROWS)
    dealt = rows.withColumn("_cell", F.floor(F.col(spread) * cells).cast("int"))
    amount = F.col(weight) if weight else F.lit(1)
    sizes = dealt.groupBy(group, "_cell").agg(F.sum(amount).alias("_size"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    earlier = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(starts, [group, "_cell"])
        .withColumn("rank", F.col("_start") + F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
        .drop("_cell", "_start")
    )
