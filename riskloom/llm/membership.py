"""A filter of fixed size that tells rows whose key may be among given ones from rows whose key is not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It sorts out rows well up to some millions of keys; beyond, it lets more and more through.
BITS = 1 << 24


def mark_possible(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``possible``: true if the 64-bit hash in ``column`` is among those in ``key`` of ``keys``, and seldom otherwise.

    The filter has one bit per remainder of a hash, 64 to a row, so it is
    broadcast with at most ``BITS / 64`` rows, however many keys there are. It is
    meant to keep most rows out of a join.
    """
    words = keys.select(F.pmod(key, F.lit(BITS)).alias("filter_place")).groupBy(F.shiftright("filter_place", 6).alias("filter_word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(filter_place & 63 as int))")).alias("filter_bits"))
    placed = rows.withColumn("filter_place", F.pmod(column, F.lit(BITS))).withColumn("filter_word", F.shiftright("filter_place", 6))
    bit = F.expr("shiftright(filter_bits, cast(filter_place & 63 as int)) & 1")
    found = placed.join(F.broadcast(words), "filter_word", "left")
    return found.withColumn("possible", F.coalesce(bit == 1, F.lit(False))).drop("filter_place", "filter_word", "filter_bits")
