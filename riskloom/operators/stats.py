"""Statistical tests over grouped counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.special import chi2_sf


def chi_square_independence(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson chi-square test of each feature against ``label``: ``feature, statistic, dof, p_value``.

    The features are stacked into one (feature, value, label) table and counted
    once, so every test shares a single scan. Rows with a NULL feature value are
    left out of that feature's table only. The statistic uses
    ``sum(O^2 / E) - n`` over observed cells, which equals the sum of
    ``(O - E)^2 / E`` over the full grid, zero cells included.
    """
    stacked = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]
    )
    cells = (
        df.select(F.inline(stacked), F.col(label).alias("_y"))
        .where(F.col("value").isNotNull() & F.col("_y").isNotNull())
        .groupBy("feature", "value", "_y")
        .agg(F.count(F.lit(1)).cast("double").alias("_o"))
    )
    by_feature = Window.partitionBy("feature")
    cells = cells.withColumns(
        {
            "_row": F.sum("_o").over(Window.partitionBy("feature", "value")),
            "_col": F.sum("_o").over(Window.partitionBy("feature", "_y")),
            "_n": F.sum("_o").over(by_feature),
        }
    )
    tests = cells.groupBy("feature").agg(
        (F.sum(F.col("_o") * F.col("_o") * F.col("_n") / (F.col("_row") * F.col("_col"))) - F.first("_n")).alias(
            "statistic"
        ),
        ((F.count_distinct("value") - 1) * (F.count_distinct("_y") - 1)).cast("int").alias("dof"),
    )
    return tests.withColumn("p_value", chi2_sf(F.col("statistic"), F.col("dof")))
