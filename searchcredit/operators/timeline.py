"""Running totals along timelines of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How values are combined in a piece, and a piece with those before it.
COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running(
    df: DataFrame,
    keys: list[str],
    piece: str,
    at: str,
    value: Column,
    how: str,
    name: str,
    backwards: bool = False,
    own: bool = True,
) -> DataFrame:
    """Add ``name``: the ``how`` ("sum", "max" or "min") of ``value`` over the rows of
    the same ``keys`` at or before each row.

    ``at`` places a row on its timeline, and ``piece`` is a non-null number that never
    falls as ``at`` grows. Each piece is ordered by itself, and what earlier pieces
    come to is joined to it, so no task orders a whole timeline. Rows at one place count
    for each other. ``backwards`` takes the rows at or after each row; without ``own`` a
    row doesn't count for itself, and rows at one place are in no fixed order.
    """
    combine, merge = COMBINE[how]

    def order(column: str) -> Column:
        return F.col(column).desc() if backwards else F.col(column).asc()

    inside = Window.partitionBy(*keys, piece).orderBy(order(at))
    if not own:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(order(piece)).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, piece).agg(combine(value).alias("__total"))
    carried = totals.select(*keys, piece, combine("__total").over(earlier).alias("__carried"))
    joined = df.withColumn("__inside", combine(value).over(inside)).join(carried, [*keys, piece])
    return joined.withColumn(name, merge(F.col("__inside"), F.col("__carried"))).drop("__inside", "__carried")
