"""Projections, renames, casts and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import is_missing


def drop_by_position(df: DataFrame, index: int = 0) -> DataFrame:
    """Remove the column at ``index`` of the stored order, whatever its name."""
    names = df.columns
    if not -len(names) <= index < len(names):
        raise IndexError(f"no column at position {index}; the table has {len(names)}")
    keep = [F.col(f"`{n}`") for i, n in enumerate(names) if i != index % len(names)]
    return df.select(*keep)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position in one projection.

    A list whose length differs from the column count is an error, never a
    partial rename. Renaming first also makes dotted source names usable.
    """
    if len(names) != len(df.columns):
        raise ValueError(
            f"rename list has {len(names)} names but the table has {len(df.columns)} columns"
        )
    return df.toDF(*names)


def filter_unknown_codes(df: DataFrame, codes: Mapping[str, Sequence[int]]) -> DataFrame:
    """Keep rows whose columns hold none of their unknown codes; NULL also drops the row."""
    cond = None
    for c, bad in codes.items():
        keep = F.col(c).isNotNull() & ~F.col(c).isin(list(bad))
        cond = keep if cond is None else cond & keep
    return df if cond is None else df.where(cond)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating-point column, in any of ``subset``."""
    cols = list(subset) if subset is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for c in cols:
        is_double = isinstance(types[c], (T.DoubleType, T.FloatType))
        ok = ~is_missing(F.col(f"`{c}`"), is_double)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def select_columns(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Project ``include`` (all columns if None) minus ``exclude``, keeping stored order."""
    wanted = list(include) if include is not None else df.columns
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    drop = set(exclude)
    return df.select(*[F.col(f"`{c}`") for c in wanted if c not in drop])


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast the named columns in place."""
    return df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items()})
