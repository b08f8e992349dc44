"""Field-by-field comparison of two tables that should hold the same things."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookup import is_frequent, lookup


def _known(df: DataFrame, c: str) -> Column:
    """The value, with NaN as NULL."""
    return F.nanvl(c, F.lit(None)) if df.schema[c].dataType.simpleString() in ("double", "float") else F.col(c)


def reconcile(left: DataFrame, right: DataFrame, key: str, fields: Mapping[str, str], only_left: str, only_right: str) -> DataFrame:
    """One row per key on either side: ``key, status, differing``.

    ``left`` has one row per key, ``right`` any number of versions. ``fields``
    maps each field of ``left`` to the one it is held against; it agrees if any
    version has its value, NULL and NaN being the same. ``status`` is 'equal',
    'different', or the given word for keys on one side only; ``differing``
    names the fields that disagree, NULL for keys on one side only. Versions are
    compared where they lie and only the verdict per key is brought together,
    so a key with very many versions is no burden to one task.
    """
    names = list(fields)
    mine = left.select(F.col(key).alias("_key"), F.struct(*[_known(left, f).alias(f) for f in names]).alias("_left"))
    theirs = right.select(F.col(key).alias("_key"), *[_known(right, c).alias(f) for f, c in fields.items()])
    versions = theirs.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    often = versions.where(is_frequent("_n", versions.agg(F.sum("_n")).scalar())).select("_key", F.lit(True).alias("_often"))
    marked = mine.join(F.broadcast(often), "_key", "left").withColumn("_often", F.coalesce("_often", F.lit(False)))

    met = lookup(theirs, marked, ["_key"], "_often", "left", wide=True)
    agree = [F.bool_or(F.col("_left")[f].eqNullSafe(F.col(f))).alias(f) for f in names]
    verdicts = met.groupBy("_key").agg(F.bool_or(F.col("_left").isNotNull()).alias("_both"), *agree)
    differing = F.array_compact(F.array(*[F.when(~F.col(f), F.lit(f)) for f in names]))
    compared = verdicts.select(
        F.col("_key").alias(key),
        F.when(~F.col("_both"), F.lit(only_right)).when(F.size(differing) == 0, F.lit("equal")).otherwise(F.lit("different")).alias("status"),
        F.when(F.col("_both"), differing).alias("differing"),
    )
    missing = mine.join(versions, "_key", "left_anti")
    return compared.unionByName(missing.select(F.col("_key").alias(key), F.lit(only_left).alias("status"), F.lit(None).cast("array<string>").alias("differing")))
