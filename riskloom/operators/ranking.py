"""Latest row per key and top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregate.

    ``max_by`` over a struct keeps one candidate per key in each map task before
    the shuffle, so a key holding a large share of all rows still moves one row
    per task instead of all of its rows.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys] if cols is None else list(cols)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per group under ``order``, numbered 1 to ``k``.

    The ``row_number() <= k`` filter is planned with a partial per-task limit
    before the shuffle, so at most ``k`` rows per group leave each task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table under ``order``, numbered 1 to ``k``.

    The limit is taken first (each task keeps its own best ``k``), so the
    numbering window only ever sees ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
