"""Nearest other point of a group, without comparing all pairs.

The plane is cut into square cells at several sizes, each twice the last.  The
smallest size at which a point has a neighbour in its own or an adjoining cell
bounds the distance of the nearest one: it lies within three cell sides.  So
only points in cells four times as wide, again its own and the adjoining ones,
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of the smallest cells, in the unit of the coordinates.
CELL = 1000.0
#: Number of cell sizes; one cell without bounds follows the largest.
SIZES = 14


def _cells(level: Column, x: Column, y: Column, reach: int) -> Column:
    """The cell of a point at a level and those up to ``reach`` cells away, as an array."""
    side = F.lit(CELL) * F.pow(F.lit(2.0), level)
    steps = F.array(*[F.lit(i) for i in range(-reach, reach + 1)])
    around = F.flatten(
        F.transform(
            steps,
            lambda i: F.transform(
                steps, lambda j: F.struct(level.alias("level"), (F.floor(x / side) + i).alias("cx"), (F.floor(y / side) + j).alias("cy"))
            ),
        )
    )
    zero = F.lit(0).cast("bigint")
    everywhere = F.array(F.struct(F.lit(SIZES).alias("level"), zero.alias("cx"), zero.alias("cy")))
    return F.when(level < SIZES, around).otherwise(everywhere)


def nearest_other(points: DataFrame, targets: DataFrame, group: str, name: str, x: str = "x", y: str = "y") -> DataFrame:
    """For each point the nearest target of its group with another name.

    Both tables have one row for each (group, name).  Returns the group, the
    name, ``nearest`` and ``distance``; of equally near targets the least name
    counts, and both are NULL for points without a target.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(SIZES))).alias("level")
    placed = targets.select(F.col(group), F.col(name).alias("t"), F.col(x).alias("tx"), F.col(y).alias("ty"), levels)
    placed = placed.withColumn("cell", _cells(F.col("level"), F.col("tx"), F.col("ty"), 0)[0]).drop("level")
    # Two names tell whether a cell holds another target than the point itself.
    filled = placed.groupBy(group, "cell").agg(F.min("t").alias("least"), F.max("t").alias("greatest"))
    probes = points.select(group, name, x, y, levels)
    probes = probes.select(group, name, x, y, F.explode(_cells(F.col("level"), F.col(x), F.col(y), 1)).alias("cell"))
    bounds = (
        probes.join(filled, [group, "cell"])
        .where((F.col("least") != F.col(name)) | (F.col("greatest") != F.col(name)))
        .groupBy(group, name, x, y)
        .agg(F.least(F.min("cell.level") + 2, F.lit(SIZES)).alias("level"))
    )
    near = bounds.select(group, name, x, y, F.explode(_cells(F.col("level"), F.col(x), F.col(y), 1)).alias("cell"))
    apart = F.sqrt(F.pow(F.col(x) - F.col("tx"), 2) + F.pow(F.col(y) - F.col("ty"), 2))
    found = (
        near.join(placed, [group, "cell"])
        .where(F.col("t") != F.col(name))
        .groupBy(group, name)
        .agg(F.min(F.struct(apart.alias("distance"), F.col("t").alias("nearest"))).alias("best"))
        .select(group, name, "best.nearest", "best.distance")
    )
    return points.select(group, name).join(found, [group, name], "left")
