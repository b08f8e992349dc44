"""Helpers shared by the streaming jobs: starting queries and per-batch output folders.

A ``foreachBatch`` output of micro-batch ``N`` goes to
``<out>/batch=N/attempt=<id>``. A batch replayed after a failure first looks
for a complete attempt (one with Spark's ``_SUCCESS`` file) and writes nothing
if it finds one; readers take the first complete attempt of every batch. So a
replay never adds rows twice and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.workspace import list_folders, path_exists

#: Batches after which a log that later batches look up is merged into one table.
MERGE_EVERY = 10


def run_query(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a configured writer: drain what has landed and stop, or keep running on a timer."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    for name in list_folders(spark, folder, "attempt="):
        if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def write_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows once: a batch that already has a complete attempt is skipped."""
    folder = f"{out}/batch={batch_id}"
    if _complete_attempt(batch.sparkSession, folder) is None:
        batch.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch with :func:`write_batch`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return write


def batch_paths(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """``(batch id, folder)`` of the first complete attempt of every batch written under ``out``."""
    found = []
    for name in list_folders(spark, out, "batch="):
        attempt = _complete_attempt(spark, f"{out}/{name}")
        if attempt is not None:
            found.append((int(name.split("=", 1)[1]), attempt))
    return sorted(found)


def last_batch_before(spark: SparkSession, out: str, batch_id: int) -> str | None:
    """The folder of the last batch before ``batch_id`` written under ``out``, or None; looks at no earlier ones."""
    for b in range(batch_id - 1, -1, -1):
        attempt = _complete_attempt(spark, f"{out}/batch={b}")
        if attempt is not None:
            return attempt
    return None


def _merged(log: str) -> str:
    return f"{log}_merged"


def read_log_before(spark: SparkSession, log: str, batch_id: int, schema) -> DataFrame:
    """What batches before ``batch_id`` logged under ``log``: the last merged table and the batches after it."""
    merged = sorted(b for b in (int(n.split("=", 1)[1]) for n in list_folders(spark, _merged(log), "batch=")) if b < batch_id)
    while merged and _complete_attempt(spark, f"{_merged(log)}/batch={merged[-1]}") is None:
        merged.pop()
    start = merged[-1] if merged else -1
    paths = [_complete_attempt(spark, f"{log}/batch={b}") for b in range(start + 1, batch_id)]
    if merged:
        paths.append(_complete_attempt(spark, f"{_merged(log)}/batch={start}"))
    return read_paths(spark, [p for p in paths if p], schema)


def merge_log(spark: SparkSession, log: str, batch_id: int, schema, merge: Callable[[DataFrame], DataFrame]) -> None:
    """After every ``MERGE_EVERY`` batches, write all that was logged so far as one table, reduced by ``merge``.

    A batch then reads that table and a few batches, however long the stream has run.
    """
    if (batch_id + 1) % MERGE_EVERY == 0:
        write_batch(merge(read_log_before(spark, log, batch_id + 1, schema)), _merged(log), batch_id)


def read_paths(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The Parquet folders ``paths`` as one table with ``schema`` (empty when there are none)."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """All batches written under ``out`` as one table."""
    return read_paths(spark, [p for _, p in batch_paths(spark, out)], schema)


__all__ = [
    "batch_paths",
    "batch_writer",
    "last_batch_before",
    "merge_log",
    "path_exists",
    "read_batches",
    "read_log_before",
    "read_paths",
    "run_query",
    "write_batch",
]
