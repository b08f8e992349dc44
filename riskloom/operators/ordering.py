"""Places of values in their group's order: rows below a value, mean ranks and exact quantiles.

All start from one row per group and distinct value with its number of rows.
These are cut into ordered ranges; running totals are taken within each range,
and a table with one row per range says how many rows lie below it. No task
sorts or holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.curves import cuts_below

RANGES = 64


def rows_below(counts: DataFrame, group: Sequence[str], value: str, n: str, ranges: int = RANGES, accuracy: int = 10000) -> DataFrame:
    """Add ``below``, the rows of the group with a smaller value, and ``total``, all of the group's rows.

    Groups are categories such as bands or models: their cuts, one row each, are broadcast.
    """
    group = list(group)
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(*group).agg(F.percentile_approx(value, cuts, accuracy).alias("_cuts"))
    placed = counts.join(F.broadcast(bounds), group).withColumn("_range", cuts_below("_cuts", F.col(value), len(cuts))).drop("_cuts")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_range").orderBy(value)
    across = Window.partitionBy(*group).orderBy("_range")
    sizes = placed.groupBy(*group, "_range").agg(F.sum(n).alias("_size"))
    starts = sizes.select(
        *group, "_range", F.coalesce(F.sum("_size").over(earlier(across)), F.lit(0)).alias("_start"), F.sum("_size").over(Window.partitionBy(*group)).alias("total")
    )
    within = placed.withColumn("below", F.coalesce(F.sum(n).over(earlier(inside)), F.lit(0)))
    return within.join(starts, [*group, "_range"]).withColumn("below", F.col("below") + F.col("_start")).drop("_range", "_start")


def mean_rank(below: str = "below", n: str = "n") -> Column:
    """The mean of the ranks, counted from 1, that rows with one value share."""
    return F.col(below) + (F.col(n) + 1) / 2


def exact_quantiles(counts: DataFrame, group: Sequence[str], value: str, n: str, probs: dict[str, float]) -> DataFrame:
    """Per group ``total`` and one column per entry of ``probs``, interpolated at position ``p * (total - 1)`` of the sorted rows."""
    placed = rows_below(counts, group, value, n)
    picked = []
    for name, p in probs.items():
        position = F.lit(p) * (F.col("total") - 1)
        for end, rank in (("low", F.floor(position)), ("high", F.ceil(position))):
            picked.append(F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col(n)), F.col(value))).alias(f"_{name}_{end}"))
    found = placed.groupBy(*group).agg(F.first("total").alias("total"), *picked)

    def between(name: str, p: float) -> Column:
        low, high, position = F.col(f"_{name}_low"), F.col(f"_{name}_high"), F.lit(p) * (F.col("total") - 1)
        mixed = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        return F.when(low == high, low).otherwise(mixed).alias(name)

    return found.select(*group, "total", *[between(name, p) for name, p in probs.items()])
