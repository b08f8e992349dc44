"""Structured Streaming jobs over the account change feed.

Sources are folders of Parquet files that land over time (the feed in arrival
order). Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Outputs written from ``foreachBatch`` go to one
folder per micro-batch id, and a batch replayed after a failure finds its
complete output and writes nothing more (see ``riskloom.streaming.common``).

The current account table is kept as a base snapshot plus a log of per-batch
changes and read by merging the two (latest event per account wins). The
streaming state holds each account's latest event, so an event older than the
stored one never replaces it, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schema as S
from riskloom.operators.changes import apply_changes
from riskloom.streaming.common import batch_writer, read_batches, run_query
from riskloom.workspace import path_exists, write_table

EVENT_ORDER = ["event_time", "change_id"]


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream over the Parquet files landing in ``source``."""
    reader = spark.readStream.schema(S.UPDATES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# --- deduplication -------------------------------------------------------------


def dedup_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    redelivery_horizon: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each change event once, at its first arrival, to the Parquet table ``out``.

    Without ``redelivery_horizon`` every change id seen is kept in state, so a
    copy is dropped however late it comes (exact; state grows with the feed and
    belongs in a RocksDB state store at scale). With a horizon such as
    ``"3 days"``, only copies arriving within that time of the first one are
    recognised and the state stays bounded.
    """
    events = feed_stream(spark, source, files_per_batch)
    if redelivery_horizon:
        events = events.withWatermark("ingest_time", redelivery_horizon).dropDuplicatesWithinWatermark(["change_id"])
    else:
        events = events.dropDuplicates(["change_id"])
    writer = (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_query(writer, available_now, processing_time)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(S.UPDATES_SCHEMA).parquet(out)


# --- current account table ---------------------------------------------------------


def start_account_table(base: DataFrame, table: str) -> DataFrame:
    """Write the starting snapshot of the current account table; a table already started is kept as it is."""
    path = f"{table}/base"
    if path_exists(base.sparkSession, f"{path}/_SUCCESS"):
        return base.sparkSession.read.parquet(path)
    return write_table(base, path)


def _latest_by_account(events: DataFrame) -> DataFrame:
    cols = ["op", "change_id", "event_time", *S.SNAPSHOT_COLUMNS]
    return events.groupBy("account_id").agg(
        F.max_by(F.struct(*cols), F.struct(*EVENT_ORDER)).alias("_r")
    ).select("account_id", *[F.col("_r")[c].alias(c) for c in cols])


_CHANGE_SCHEMA = S.change_log_schema()


def current_accounts(spark: SparkSession, table: str) -> DataFrame:
    """The current account table: the base snapshot merged with every logged change."""
    base = spark.read.parquet(f"{table}/base")
    changes = read_batches(spark, f"{table}/changes", _CHANGE_SCHEMA)
    return apply_changes(base, changes, S.SNAPSHOT_COLUMNS, base_key="id", key="account_id")


def upsert_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    on_batch: Callable[[SparkSession, str, int], None] | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert the feed into the current account table at ``table`` (started by :func:`start_account_table`).

    The stream keeps each account's latest event (by event time, then change
    id) in state and, per micro-batch, writes the accounts it touched to
    ``changes/batch=<id>``. A redelivered or older event leaves the state as it
    was; a delete is kept as the latest event and removes the account on read.
    ``on_batch`` runs after each batch is written, for derived tables.
    """
    latest = _latest_by_account(feed_stream(spark, source, files_per_batch))
    write = batch_writer(f"{table}/changes")

    def each(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if on_batch is not None:
            on_batch(spark, table, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, available_now, processing_time)


# --- hourly counts -------------------------------------------------------------------


def hourly_counts_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per (event hour, account) counts of distinct events, updated as late events arrive.

    Copies are dropped by change id first; there is no watermark, so every
    event counts however late. Each batch writes the (hour, account) counts it
    changed to ``out/batch=<id>``; :func:`read_hourly_counts` rolls them up.
    """
    per_key = (
        feed_stream(spark, source, files_per_batch)
        .select("change_id", "account_id", "event_time")
        .dropDuplicates(["change_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "account_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "account_id", "n")
    )
    writer = (
        per_key.writeStream.outputMode("update").foreachBatch(batch_writer(out)).option("checkpointLocation", checkpoint)
    )
    return run_query(writer, available_now, processing_time)


_HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, account_id bigint, n bigint"


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per hour: distinct events and distinct accounts, from the latest count of each (hour, account)."""
    rows = read_batches(spark, out, _HOURLY_SCHEMA)
    latest = rows.groupBy("window_start", "window_end", "account_id").agg(F.max("n").alias("n"))
    return latest.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_accounts")
    )


def watermarked_counts_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    delay: str = "1 hour",
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hourly event counts behind an event-time watermark, each window emitted once when it closes.

    Events arriving more than ``delay`` behind the latest event time seen are
    dropped, and copies within the watermark are counted once. State stays
    bounded: a window's state is freed when it is emitted.
    """
    counts = (
        feed_stream(spark, source, files_per_batch)
        .select("change_id", "event_time")
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_events")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_query(writer, available_now, processing_time)


def read_watermarked_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("window_start timestamp, window_end timestamp, n_events bigint").parquet(out)


__all__ = [
    "current_accounts",
    "dedup_stream",
    "hourly_counts_stream",
    "read_deduplicated",
    "read_hourly_counts",
    "read_watermarked_counts",
    "start_account_table",
    "upsert_stream",
    "watermarked_counts_stream",
]
