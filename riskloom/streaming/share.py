"""Incrementally maintained share of current accounts per default flag, as the change feed streams in.

An account contributes to the flag counts: at the start, the flags of its rows
in the base table; after an event, the flag of its latest event (nothing after
a delete). Each micro-batch keeps the latest event per account, looks up what
those accounts contributed before, and adds the difference to the totals of
the previous batch. The latest events are logged per batch in four narrow
columns and merged into one table now and then.

All of it is joins and aggregates of built-in functions. Only one event per
account and task is shuffled, so an account with a large share of the feed is
no burden to one task. The stream itself keeps no state: a batch consults the
outputs of earlier batches only, so one replayed after a restart gives the
same totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schema as S
from riskloom.functions import share_percent
from riskloom.operators.ranking import latest_per_key
from riskloom.streaming.common import batch_paths, last_batch_before, merge_log, read_log_before, read_paths, run_query, write_batch
from riskloom.streaming.feed import EVENT_ORDER, feed_stream
from riskloom.workspace import path_exists, write_table

_TOTALS = f"{S.LABEL} bigint, count bigint"
_LATEST = f"account_id bigint, event_time timestamp, change_id bigint, {S.LABEL} bigint"


def _latest(events: DataFrame) -> DataFrame:
    return latest_per_key(events, ["account_id"], EVENT_ORDER, [*EVENT_ORDER, S.LABEL])


def start_share_table(base: DataFrame, table: str) -> None:
    """Write the starting totals and the flags each account starts with (once, before the stream)."""
    spark = base.sparkSession
    if path_exists(spark, f"{table}/start_totals/_SUCCESS"):
        return
    flagged = base.where(F.col(S.RAW_LABEL).isNotNull()).groupBy(F.col("id").alias("account_id"), F.col(S.RAW_LABEL).alias(S.LABEL))
    flags = write_table(flagged.agg(F.count(F.lit(1)).alias("count")), f"{table}/start_flags")
    write_table(flags.groupBy(S.LABEL).agg(F.sum("count").alias("count")), f"{table}/start_totals")


def _changed(events: DataFrame, known: DataFrame) -> DataFrame:
    """Accounts whose latest event is among ``events``, with the flag of the one before and whether there was one."""
    before = known.select(
        F.col("account_id").alias("_id"), F.struct(*EVENT_ORDER).alias("_order"), F.col(S.LABEL).alias("_flag_before"), F.lit(True).alias("_known")
    )
    met = _latest(events).join(before, F.col("account_id").eqNullSafe(F.col("_id")), "left")
    return met.where(F.col("_known").isNull() | (F.struct(*EVENT_ORDER) > F.col("_order"))).drop("_id", "_order")


def _moved(changed: DataFrame, start_flags: DataFrame) -> DataFrame:
    """Per flag, by how much the changed accounts raise or lower its count."""
    first = changed.where(F.col("_known").isNull()).select("account_id")
    deltas = (
        changed.select(S.LABEL, F.lit(1).alias("count"))
        .union(changed.select("_flag_before", F.lit(-1)))
        .union(start_flags.join(first, "account_id", "left_semi").select(S.LABEL, -F.col("count")))
    )
    return deltas.where(F.col(S.LABEL).isNotNull())


def share_batch(spark: SparkSession, events: DataFrame, table: str, batch_id: int) -> None:
    """Apply one batch of ``account_id, event_time, change_id`` and flag to the totals under ``table``."""
    log = f"{table}/latest"
    known = _latest(read_log_before(spark, log, batch_id, _LATEST))
    changed = _changed(events, known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(changed.drop("_flag_before", "_known"), log, batch_id)
        before = last_batch_before(spark, f"{table}/totals", batch_id) or f"{table}/start_totals"
        totals = spark.read.schema(_TOTALS).parquet(before).union(_moved(changed, spark.read.parquet(f"{table}/start_flags")))
        write_batch(totals.groupBy(S.LABEL).agg(F.sum("count").alias("count")).coalesce(1), f"{table}/totals", batch_id)
    finally:
        changed.unpersist()
    merge_log(spark, log, batch_id, _LATEST, _latest)


def incremental_share_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-flag totals of the current account table under ``table/totals`` as the feed lands.

    Needs :func:`start_share_table` first.
    """
    flag = F.when(F.col("op") != "D", F.col(S.RAW_LABEL)).alias(S.LABEL)
    events = feed_stream(spark, source, files_per_batch).select("account_id", *EVENT_ORDER, flag)

    def each(batch: DataFrame, batch_id: int) -> None:
        share_batch(spark, batch, table, batch_id)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now, processing_time)


def read_share(spark: SparkSession, table: str) -> DataFrame:
    """``def_pay, count, ratio`` from the totals of the latest batch (the starting totals before any)."""
    done = batch_paths(spark, f"{table}/totals")
    totals = read_paths(spark, [done[-1][1]], _TOTALS) if done else spark.read.schema(_TOTALS).parquet(f"{table}/start_totals")
    present = totals.where(F.col("count") > 0)
    return present.withColumn("ratio", share_percent(F.col("count"), F.sum("count").over(Window.partitionBy())))
