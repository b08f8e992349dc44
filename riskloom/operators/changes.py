"""Change-feed operators: dedup, latest event, merge into a base table, history, as-of.

Events are ordered by ``(event_time, change_id)``; arrival order never
decides. Redelivered copies of an event are identical rows, so "latest event
per key" gives the same answer with or without deduplicating first, and it is
computed with ``max_by``, first among the events of each key and time bucket,
then per key. That keeps hot keys (one account may own a large share of the
feed) cheap: no task gets all events of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.lookup import spread
from riskloom.operators.ranking import latest_per_key


def distinct_events(df: DataFrame, event_id: str = "change_id", copies_identical: bool = True) -> DataFrame:
    """One row per event id.

    Redelivered copies share the id and every value, so by default whole-row
    ``distinct`` removes them (a hash aggregate over the row). With
    ``copies_identical=False`` an arbitrary row per id is kept instead.
    """
    return df.distinct() if copies_identical else df.dropDuplicates([event_id])


def latest_events(
    df: DataFrame,
    key: str = "account_id",
    order: Sequence[str] = ("event_time", "change_id"),
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """The latest event per key under ``order``, all other columns kept.

    ``max_by`` over whole rows sorts them in memory. The events are spread
    before that, so a task sorts its share of them and not all that it reads
    from a large file.
    """
    order = list(order)
    cols = [c for c in df.columns if c != key] if cols is None else list(cols)
    kept = list(dict.fromkeys([*order, *cols]))
    dealt = spread(df.select(key, *kept, F.xxhash64(order[0]).alias("_part")), key, "_part")
    candidates = latest_per_key(dealt, [key, "_part"], order, kept)
    return latest_per_key(spread(candidates.select(key, *kept), key), [key], order, cols)


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    value_cols: Sequence[str],
    base_key: str = "id",
    key: str = "account_id",
    op: str = "op",
    delete_op: str = "D",
    event_id: str = "change_id",
    event_time: str = "event_time",
) -> DataFrame:
    """Merge a change feed into a base table: the latest event per key wins.

    A key whose latest event is an upsert has exactly that snapshot; a key whose
    latest event is a delete has no row; keys without events keep every base
    row unchanged, repeats included. Output: ``key``, ``value_cols``,
    ``last_change_id`` and ``last_event_time`` (NULL for untouched rows).
    Rerunning on the same inputs gives the same table.
    """
    value_cols = list(value_cols)
    latest = latest_events(changes, key, (event_time, event_id), [op, event_id, event_time, *value_cols])
    live = latest.where(F.col(op) != F.lit(delete_op)).select(
        key,
        *value_cols,
        F.col(event_id).alias("last_change_id"),
        F.col(event_time).alias("last_event_time"),
    )
    touched = changes.select(F.col(key).alias("_touched")).distinct()
    untouched = base.join(touched, base[base_key] == touched["_touched"], "left_anti").select(
        F.col(base_key).alias(key),
        *value_cols,
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp").alias("last_event_time"),
    )
    return untouched.unionByName(live)


def time_bucketed(df: DataFrame, key: str, ts: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add the time bucket ``_tb`` of ``ts`` and hash-partition rows by ``(key, _tb)``.

    A hot key spreads over as many partitions as it has busy buckets.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    return df.withColumn("_tb", bucket).repartition(key, "_tb")


def next_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    out: str = "next_time",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add the ``ts`` of the next row of the same key under ``(ts, tiebreak)``, NULL for the last.

    A plain ``lead`` over ``partitionBy(key)`` would put every row of a hot key
    into one task. Rows are instead windowed per key and time bucket; the last
    row of a bucket takes the first time of the key's next non-empty bucket from
    a per-(key, bucket) table, which stays small even for the busiest key.
    Input already bucketed by :func:`time_bucketed` is used as it is, so the
    window and the per-bucket table share its shuffle.
    """
    rows = df if "_tb" in df.columns else time_bucketed(df, key, ts, bucket_seconds)
    w = Window.partitionBy(key, "_tb").orderBy(ts, tiebreak)
    rows = rows.withColumn("_next_in", F.lead(ts).over(w))
    firsts = rows.groupBy(key, "_tb").agg(F.min(ts).alias("_first"))
    firsts = firsts.withColumn(
        "_next_b", F.lead("_first").over(Window.partitionBy(key).orderBy("_tb"))
    ).select(key, "_tb", "_next_b")
    return (
        rows.join(firsts, [key, "_tb"])
        .withColumn(out, F.coalesce("_next_in", "_next_b"))
        .drop("_tb", "_next_in", "_next_b")
    )


def previous_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: str,
    out: str = "previous",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``value`` of the row before, of the same key under ``(ts, tiebreak)``; NULL for the first.

    Works per key and time bucket like :func:`next_in_order`, so a hot key is
    spread over many tasks. ``value`` must not be NULL.
    """
    rows = df if "_tb" in df.columns else time_bucketed(df, key, ts, bucket_seconds)
    rows = rows.withColumn("_in", F.lag(value).over(Window.partitionBy(key, "_tb").orderBy(ts, tiebreak)))
    lasts = rows.groupBy(key, "_tb").agg(F.max_by(value, F.struct(ts, tiebreak)).alias("_last"))
    lasts = lasts.select(key, "_tb", F.lag("_last").over(Window.partitionBy(key).orderBy("_tb")).alias("_before"))
    return rows.join(lasts, [key, "_tb"]).withColumn(out, F.coalesce("_in", "_before")).drop("_tb", "_in", "_before")


def count_before(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    flag: str,
    out: str = "n_before",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add how many earlier rows of the same key under ``(ts, tiebreak)`` have the boolean ``flag`` set.

    Counted within each key and time bucket, then raised by the totals of the
    key's earlier buckets, so a hot key is spread over many tasks.
    """
    rows = df if "_tb" in df.columns else time_bucketed(df, key, ts, bucket_seconds)
    set_ = F.col(flag).cast("bigint")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.sum(set_).over(earlier(Window.partitionBy(key, "_tb").orderBy(ts, tiebreak))))
    totals = rows.groupBy(key, "_tb").agg(F.sum(set_).alias("_n"))
    totals = totals.select(key, "_tb", F.sum("_n").over(earlier(Window.partitionBy(key).orderBy("_tb"))).alias("_before"))
    total = F.coalesce("_in", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return rows.join(totals, [key, "_tb"]).withColumn(out, total).drop("_tb", "_in", "_before")


def change_history(
    feed: DataFrame,
    key: str = "account_id",
    event_id: str = "change_id",
    event_time: str = "event_time",
    op: str = "op",
    delete_op: str = "D",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Validity intervals of each upsert: ``valid_from`` its time, ``valid_to`` the next event's time.

    Redelivered copies are removed first, with map-side partial aggregation,
    so even an event delivered a huge number of times reaches the shuffle as
    one row per task; the distinct events are then partitioned by (key, time
    bucket) for the window. A delete gives no row but ends the version before
    it; ``is_current`` marks versions with no later event.
    """
    events = time_bucketed(feed.distinct(), key, event_time, bucket_seconds)
    nxt = next_in_order(events, key, event_time, event_id, "valid_to", bucket_seconds)
    return (
        nxt.where(F.col(op) != F.lit(delete_op))
        .withColumn("valid_from", F.col(event_time))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def state_as_of(
    changes: DataFrame,
    as_of: Column,
    value_cols: Sequence[str],
    key: str = "account_id",
    event_id: str = "change_id",
    event_time: str = "event_time",
    op: str = "op",
    delete_op: str = "D",
) -> DataFrame:
    """Each key's latest upsert among events strictly before ``as_of``; deleted keys give no row."""
    before = changes.where(F.col(event_time) < as_of)
    latest = latest_events(before, key, (event_time, event_id), [op, event_id, event_time, *value_cols])
    return latest.where(F.col(op) != F.lit(delete_op)).drop(op)
