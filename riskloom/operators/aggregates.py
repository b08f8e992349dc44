"""Grouped counts, shares, sums, rates and box-plot statistics.

Every operator aggregates before it joins or windows, so the data that moves
after the first partial aggregation is one row per group (or per group and
distinct value), never one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import share_percent
from riskloom.operators.ordering import exact_quantiles


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_count(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per key, as ``count``."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("count"))


def group_share(df: DataFrame, keys: str | Sequence[str], scale: int = 2) -> DataFrame:
    """``count`` per key and ``ratio = round(count / total * 100, scale)``.

    The total is the sum of the grouped counts, taken with a window over the
    grouped table (one row per category) so the input is scanned once. Empty
    input gives no rows.
    """
    counts = group_count(df, keys)
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("ratio", share_percent(F.col("count"), total, scale))


def group_sum(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-key sums, each named after its input."""
    return df.groupBy(*_keys(keys)).agg(*[F.sum(c).alias(c) for c in cols])


def group_rate(
    df: DataFrame,
    keys: str | Sequence[str],
    flag: str | Column,
    positive=1,
    n: str = "n",
    hits: str = "defaults",
    rate: str = "default_rate",
) -> DataFrame:
    """Rows per key, rows whose flag equals ``positive``, and their ratio as a double."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return (
        df.groupBy(*_keys(keys))
        .agg(F.count(F.lit(1)).alias(n), F.count_if(flag == F.lit(positive)).alias(hits))
        .withColumn(rate, F.col(hits) / F.col(n))
    )


def _value_counts(df: DataFrame, keys: list[str], value: str, skip_null_keys: bool) -> DataFrame:
    v = F.col(value).cast("double")
    rows = df.select(*keys, v.alias(value)).where(F.col(value).isNotNull() & ~F.isnan(value))
    if skip_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def _quartiles(vc: DataFrame, keys: list[str], value: str) -> DataFrame:
    found = exact_quantiles(vc, keys, value, "_n", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return found.withColumnRenamed("total", "n")


def box_fences(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    whis: float = 1.5,
    skip_null_keys: bool = True,
) -> DataFrame:
    """Per group: ``n``, exact quartiles and the fences ``q1 - whis*iqr`` and ``q3 + whis*iqr``.

    Quartiles interpolate linearly at position ``p*(n-1)`` of the sorted values.
    They are picked by rank from (group, distinct value, count) rows in ordered
    ranges, so no task holds all values of a group.
    """
    keys = _keys(keys)
    q = _quartiles(_value_counts(df, keys, value, skip_null_keys), keys, value)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns(
        {"low_fence": F.col("q1") - F.lit(whis) * iqr, "high_fence": F.col("q3") + F.lit(whis) * iqr}
    )


def box_summary(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    whis: float = 1.5,
    skip_null_keys: bool = True,
) -> DataFrame:
    """Box-plot statistics per group.

    ``n, q1, median, q3, whisker_low, whisker_high, n_outliers``: whiskers reach
    the furthest value inside a fence but never into the box, and outliers lie
    strictly outside the fences. NULL and NaN values are skipped.
    """
    keys = _keys(keys)
    vc = _value_counts(df, keys, value, skip_null_keys)
    q = _quartiles(vc, keys, value)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns(
        {"_lo": F.col("q1") - F.lit(whis) * iqr, "_hi": F.col("q3") + F.lit(whis) * iqr}
    )
    v = F.col(value)
    return (
        vc.join(F.broadcast(fences), keys)
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("_wlo"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("_whi"),
            F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_n")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
        .select(
            *keys,
            "n",
            "q1",
            "median",
            "q3",
            F.least("q1", "_wlo").alias("whisker_low"),
            F.greatest("q3", "_whi").alias("whisker_high"),
            F.col("n_outliers").cast("bigint").alias("n_outliers"),
        )
    )


def box_outliers(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    cols: Sequence[str] = (),
    whis: float = 1.5,
) -> DataFrame:
    """The input rows strictly outside their group's fences, with ``low_fence`` and ``high_fence``.

    Groups are categories such as age bands, so the fence table (one row per
    group) is broadcast and the rows stay where they are.
    """
    keys = _keys(keys)
    fences = box_fences(df, keys, value, whis).select(*keys, "low_fence", "high_fence")
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    v = F.col(value)
    out = rows.join(F.broadcast(fences), keys).where((v < F.col("low_fence")) | (v > F.col("high_fence")))
    return out.select(*cols, "low_fence", "high_fence") if cols else out


def approx_quantiles_by_group(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Exact ``n`` and approximate quantiles per group, with rank error at most ``n / accuracy``."""
    keys = _keys(keys)
    q = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    return (
        df.where(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles over the whole table: one row per probability, ``(i, p, cut)``."""
    q = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    pairs = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(probs))).alias("i"),
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
        F.col("_q").alias("cut"),
    )
    return (
        df.where(F.col(value).isNotNull() & ~F.isnan(value))
        .agg(q.alias("_q"))
        .select(F.inline(pairs))
    )


def approx_distinct_by_group(
    df: DataFrame, keys: str | Sequence[str], c: str, rsd: float = 0.01
) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ``c`` per group."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(c, rsd).cast("double").alias("estimated_distinct"),
    )
