"""Scalar column functions used by the operators and reports."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map codes to labels; codes outside ``mapping`` get ``default`` (NULL if None)."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def bin_right_closed(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding the value.

    Values at or below the first edge, NULL and NaN get NULL. The last test is
    kept as ``<= inf`` on purpose: NaN compares above every number in Spark, so a
    bare ``> 70`` would band NaN as the top interval.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        hi_test = c <= F.lit(float(hi)) if math.isinf(hi) else c <= F.lit(hi)
        cond = (c > F.lit(lo)) & hi_test
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def row_total(cols: Sequence[str | Column]) -> Column:
    """Sum across columns of one row; one NULL makes it NULL, else one NaN makes it NaN."""
    return reduce(add, [_col(c) for c in cols])


def share_percent(count: str | Column, total: str | Column, scale: int = 2) -> Column:
    """``round(count / total * 100, scale)``, halves away from zero on the double's decimal form."""
    return F.round(_col(count) / _col(total) * F.lit(100), scale)


def is_missing(c: str | Column, is_double: bool) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def keyed_bucket(key: str | Column, seed: int, buckets: int = 10000) -> Column:
    """Repeatable bucket of a key: the first 8 hex digits of md5('<seed>:<key>') modulo ``buckets``.

    It depends only on the key, never on layout or order, so rows sharing a key
    always fall on the same side of a split.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("bigint")


def positive_probability(c: str | Column = "probability") -> Column:
    """Element 1 of a class-probability vector, as a double, without a Python worker."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(c))[1]


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with fractions, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
