"""Joining grouped results, imposing category order, and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summaries(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of two grouped results; the key appears once and a NULL key is lost."""
    return left.join(right, on, "inner")


def order_categories(df: DataFrame, c: str, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add the 1-based place of each label in ``order``; unlisted labels keep their text and get NULL."""
    listed = F.array(*[F.lit(v) for v in order])
    pos = F.nullif(F.array_position(listed, F.col(c)), F.lit(0)).cast("int")
    return df.withColumn(out, pos)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    var: str = "type",
    value: str = "amount",
) -> DataFrame:
    """Wide to long over ``values`` (all non-id columns if None), keeping NULL values."""
    ids = list(ids)
    values = [c for c in df.columns if c not in ids] if values is None else list(values)
    return df.unpivot(ids, values, var, value)


def unpivot_groups(
    df: DataFrame,
    ids: Sequence[str],
    groups: Mapping[str, Mapping[str, str]],
    key: str,
    key_index: str | None = None,
) -> DataFrame:
    """Wide to long over aligned column groups in a single pass.

    ``groups`` maps each key value (for example a month) to the output columns
    it fills, ``{"sep": {"bill_amt": "bill_amt_sep", ...}, ...}``. Every input
    row gives one output row per key value, in the mapping's order; the optional
    ``key_index`` is that order, 1-based.
    """
    structs = []
    for i, (k, cols) in enumerate(groups.items(), start=1):
        fields = [F.lit(k).alias(key)]
        if key_index is not None:
            fields.append(F.lit(i).alias(key_index))
        fields += [F.col(src).alias(dst) for dst, src in cols.items()]
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))
