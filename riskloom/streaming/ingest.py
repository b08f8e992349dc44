"""Streaming load of landed CSV files: copies are picked up as they land and appended as typed rows.

Each micro-batch parses its lines with the batch parser's rules. A file name
that an earlier batch already read is skipped when it lands again; the names
read so far live in ``files/batch=<id>`` folders, merged into one table now and
then, and a batch only consults the names of earlier batches, so a batch
replayed after a restart decides exactly as it did the first time. A replayed batch whose outputs are complete
writes nothing again, so no row is appended twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import schema as S
from riskloom.sources.csv_lines import classify_lines, load_manifest, loaded_rows, quarantined_lines, with_fields
from riskloom.streaming.common import merge_log, read_batches, read_log_before, run_query, write_batch

_FILES_SCHEMA = "file_name string"


def lines_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed line rows as a stream over the Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(S.LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def load_batch(spark: SparkSession, lines: DataFrame, out: str, batch_id: int) -> None:
    """Parse one batch of landed lines and write its accounts, quarantine, manifest and file names."""
    lines = with_fields(lines.distinct())
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("_first"))
    seen = read_log_before(spark, f"{out}/files", batch_id, _FILES_SCHEMA).distinct().withColumn("_seen", F.lit(True))
    flagged = (
        lines.join(first, "file_name")
        .join(seen, "file_name", "left")
        .withColumn("is_read", (F.col("landed_at") == F.col("_first")) & F.col("_seen").isNull())
        .drop("_first", "_seen")
    )
    parsed = classify_lines(flagged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(loaded_rows(parsed), f"{out}/accounts", batch_id)
        write_batch(quarantined_lines(parsed), f"{out}/quarantine", batch_id)
        write_batch(load_manifest(parsed), f"{out}/manifest", batch_id)
        write_batch(parsed.where("is_read").select("file_name").distinct(), f"{out}/files", batch_id)
        merge_log(spark, f"{out}/files", batch_id, _FILES_SCHEMA, lambda names: names.distinct().coalesce(1))
    finally:
        parsed.unpersist()


def ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the streaming load from ``source`` into ``out`` with progress kept in ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, out, batch_id)

    writer = lines_stream(spark, source, files_per_batch).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    return run_query(writer, available_now, processing_time)


_ACCOUNT_COLUMNS = "file_name string, line_no bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMA.fields
)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows appended so far."""
    return read_batches(spark, f"{out}/accounts", _ACCOUNT_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines appended so far, with their reasons."""
    return read_batches(spark, f"{out}/quarantine", "file_name string, line_no bigint, line string, reason string")
