"""Joins with a table of unique keys that stay balanced when few keys hold many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is frequent if at least one row in so many has it; there are at most as many such keys.
FREQUENT = 1000


def is_frequent(rows_of_key: str | Column, rows: str | Column) -> Column:
    """Whether a key with ``rows_of_key`` of all ``rows`` is frequent."""
    count = lambda c: F.col(c) if isinstance(c, str) else c
    return count(rows_of_key) * FREQUENT >= count(rows)


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], frequent: str, how: str = "inner", wide: bool = False) -> DataFrame:
    """``rows`` joined with ``table``, which has every key once and a flag ``frequent`` for those that many rows have.

    The entries of frequent keys are broadcast, as there are at most
    ``FREQUENT`` of them, so their rows stay where they are; only the others
    are shuffled by key. ``how`` is ``inner`` or ``left``. ``wide`` rows are
    spread over all shuffle partitions (see :func:`spread`).
    """
    keys = list(keys)
    often = table.where(F.col(frequent)).drop(frequent)
    seldom = table.where(~F.col(frequent)).drop(frequent)
    here = rows.join(F.broadcast(often), keys)
    others = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti")
    return here.unionByName((spread(others, *keys) if wide else others).join(seldom, keys, how))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into all shuffle partitions of the session, which stay apart.

    Otherwise small partitions are merged by their compressed size. Wide rows
    that compress well may then need many times that size in one task, to sort
    or to group them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
