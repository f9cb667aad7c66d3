"""Ranks and running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group's order is cut into.
CELLS = 4096


def order_cell(order: Column, cells: int = CELLS) -> Column:
    """The part of the order that a 64-bit hash falls in; parts follow the hash's order."""
    return F.floor((order.cast("double") / 2.0**64 + 0.5) * cells).cast("int")


def running_totals(
    rows: DataFrame, groups: list[str], cell: str, order: list[str], value: str | None = None, name: str = "before"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` (or the number of rows) before each row of its group.

    No task ever gets a whole group: ``cell`` cuts each group's order into parts.
    The totals of the parts, one row for each, give where a part begins, and
    ranking happens within parts.  ``rows`` is read twice, so it should be a
    written table or cheap to compute, and the same each time.  ``groups`` and
    ``cell`` hold no NULL.  Rows that are equal in ``order`` follow each other in
    any order.
    """
    amount = F.col(value) if value else F.lit(1).cast("long")
    keys = [*groups, cell]
    parts = rows.groupBy(*keys).agg(F.sum(amount).alias("_part"))
    before_part = Window.partitionBy(*groups).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, F.coalesce(F.sum("_part").over(before_part), F.lit(0)).alias("_start"))
    before_row = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_within", F.coalesce(F.sum(amount).over(before_row), F.lit(0)))
    return ranked.join(starts, keys).withColumn(name, F.col("_start") + F.col("_within")).select(*rows.columns, name)
