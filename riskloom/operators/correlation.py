"""Linear and rank correlation of many columns at once."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookup import is_frequent, lookup, spread
from riskloom.operators.ordering import mean_rank, rows_below
from riskloom.operators.reshape import melt
from riskloom.workspace import write_table


def _matrix(df: DataFrame):
    vectors = VectorAssembler(inputCols=df.columns, outputCol="features").transform(df)
    return Correlation.corr(vectors.select("features"), "features").first()[0].toArray()


def correlations(df: DataFrame, columns: Sequence[str], folder: str) -> DataFrame:
    """One row per pair of ``columns``, in their order: ``feature_a, feature_b, pearson, spearman``.

    Ranks of all columns are found together: values are counted, placed in
    ordered ranges and looked up by the rows, so no column is sorted as a whole.
    Tied values share their mean rank. One aggregate over the values and one
    over the ranks then give every correlation. Both are NULL for columns with fewer than two
    distinct values. Columns must hold no NULL or NaN. Tables used more than
    once go to ``folder``.
    """
    columns = list(columns)
    rows = write_table(df.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).cast("double").alias(c) for c in columns]), f"{folder}/rows")
    values = melt(rows, ["row"], columns, "feature", "value")
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = rows_below(counts, ["feature"], "value", "n")
    ranks = write_table(placed.select("feature", "value", "total", mean_rank().alias("rank"), is_frequent("n", "total").alias("frequent")), f"{folder}/ranks")

    seen = {r.feature: r for r in ranks.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    varied = [c for c in columns if c in seen and seen[c].low < seen[c].high]
    found = {}
    if len(varied) > 1:
        # all scaled to 0..1, which leaves correlations as they are and keeps sums of squares in range
        scaled = rows.select(*[((F.col(c) - seen[c].low) / (seen[c].high - seen[c].low)).alias(f"v{i}") for i, c in enumerate(varied)])
        ranked = lookup(values.where(F.col("feature").isin(varied)), ranks, ["feature", "value"], "frequent")
        place = F.array_position(F.lit(varied), F.col("feature")).cast("int") - 1
        # a row's ranks meet only after the shuffle: before it, every task would hold a wide group for each of its rows
        cells = spread(ranked.select("row", place.alias("column"), (F.col("rank") / F.col("total")).alias("r")), "row")
        wide = cells.groupBy("row").agg(*[F.max(F.when(F.col("column") == i, F.col("r"))).alias(f"r{i}") for i in range(len(varied))]).drop("row")
        linear, ordered = _matrix(scaled), _matrix(wide)
        for i, j in combinations(range(len(varied)), 2):
            found[varied[i], varied[j]] = [None if math.isnan(x) else min(1.0, max(-1.0, float(x))) for x in (linear[i, j], ordered[i, j])]
    pairs = [(a, b, *found.get((a, b), (None, None))) for a, b in combinations(columns, 2)]
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, pearson double, spearman double")
