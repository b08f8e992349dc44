"""Column expressions, all built from Spark's own functions so they stay in generated code."""

from riskloom.functions.columns import (
    bin_right_closed,
    decode_labels,
    is_missing,
    keyed_bucket,
    positive_probability,
    row_total,
    share_percent,
    utc_date,
    utc_month,
    seconds_between,
)

__all__ = [
    "bin_right_closed",
    "decode_labels",
    "is_missing",
    "keyed_bucket",
    "positive_probability",
    "row_total",
    "share_percent",
    "utc_date",
    "utc_month",
    "seconds_between",
]
