"""Token ids in binary files: every document compressed by itself with one shared zstandard dictionary.

A corpus is a folder of shards plus a Parquet table ``shards`` that lists
them. A shard holds documents in ascending key order:

- 8 bytes ``TOKENZD1``, then the 32-byte SHA-256 of the dictionary;
- one zstandard frame per document: its ids as little-endian unsigned 32-bit integers;
- the index, five little-endian 64-bit integers per document: 1 if it has a key or else 0, the key, id position in the shard, byte offset, number of ids;
- 16 bytes: the index's offset and its number of documents.

With the index, a single short document is read by one seek and one small
decompression. The dictionary is trained on the id arrays of a bounded sample
of documents. Tasks write shards under names of their own and only finished
ones are listed, so a repeated task leaves no double rows.

Defined cases: NULL or empty texts hold just the end id; documents with equal
keys are all kept, next to each other; documents with a NULL key come first;
an empty table gives an empty corpus.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskloom.llm.bpe import encode_text, tokenizer_json
from riskloom.llm.encoder import worker_encoder
from riskloom.llm.store import open_store
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

MAGIC = b"TOKENZD1"
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on at most about this many documents and ids of each.
SAMPLE_DOCS, SAMPLE_IDS = 2000, 4096
LEVEL = 3
INDEX = np.dtype([("keyed", "<i8"), ("key", "<i8"), ("start", "<i8"), ("offset", "<i8"), ("n_ids", "<i8")])
#: Documents are read back together up to about this many ids.
READ_IDS = 1 << 20


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary for id arrays; empty when the sample is too small for one."""
    total = docs.count()
    if not total:
        return b""
    sample = docs.sample(min(1.0, SAMPLE_DOCS / total), seed=1).select(F.slice(encode_text("text", tokenizer), 1, SAMPLE_IDS).alias("ids"))
    samples = [np.array([*r.ids, end_id], "<u4").tobytes() for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` and write them to ``folder``; returns the table of shards.

    Rows are dealt to shards by key range, equal keys by text; each shard is sorted by key.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    dictionary = train_dictionary(rows, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).digest()
    write_table(spark.createDataFrame([(digest.hex(), bytearray(dictionary))], "sha256 string, dictionary binary"), f"{folder}/dictionary", 1)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_dict_id=False)
        store, root = open_store(folder)
        path, index, start = f"{root}/shard-{uuid.uuid4().hex}.bin", [], 0
        file, offset = None, len(MAGIC) + len(digest)
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                file = store.open_output_stream(path)
                file.write(MAGIC + digest)
            ids, ends = encoder.encode(batch.column(1))
            for name, a, b in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                frame = compressor.compress(np.append(ids[a:b], end_id).astype("<u4").tobytes())
                file.write(frame)
                index.append((name is not None, name or 0, start, offset, b - a + 1))
                start, offset = start + b - a + 1, offset + len(frame)
        if file is not None:
            file.write(np.array(index, INDEX).tobytes() + np.array([offset, len(index)], "<u8").tobytes())
            file.close()
            yield pa.RecordBatch.from_pydict({"shard": [os.path.basename(path)], "n_docs": [len(index)], "n_ids": [start]})

    ordered = rows.repartitionByRange(F.col("key").asc_nulls_first(), F.xxhash64("text")).sortWithinPartitions(F.col("key").asc_nulls_first(), F.xxhash64("text"))
    written = ordered.select("key", "text", F.spark_partition_id().alias("place")).mapInArrow(_with_place(write_shard), "place bigint, shard string, n_docs bigint, n_ids bigint")
    return write_table(written, f"{folder}/shards")


def _with_place(write):
    """Adds the partition's number to the row that ``write`` returns, as shards follow each other in that order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: list[int] = []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows and not place:
                    place.append(batch.column(2)[0].as_py())
                yield batch

        for row in write(noted()):
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), *row.columns], ["place", *row.schema.names])

    return run


class ShardReader:
    """One shard, open for reading documents by position."""

    def __init__(self, folder: str, shard: str, dictionary: bytes):
        store, root = open_store(folder)
        self.file = store.open_input_file(f"{root}/{shard}")
        size = self.file.size()
        if self.file.read_at(len(MAGIC) + 32, 0) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{shard} was written with another dictionary or is no token file")
        self.index_at, n = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        self.index = np.frombuffer(self.file.read_at(n * INDEX.itemsize, self.index_at), INDEX)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompressor = zstandard.ZstdDecompressor(dict_data=shared)

    def ids(self, i: int) -> np.ndarray:
        """The ids of the shard's document number ``i``, end id included."""
        begin = int(self.index["offset"][i])
        end = int(self.index["offset"][i + 1]) if i + 1 < len(self.index) else self.index_at
        return np.frombuffer(self.decompressor.decompress(self.file.read_at(end - begin, begin)), "<u4")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus from its files: ``key, start, n_tokens, ids``; ``start`` counts the ids of all documents before it."""
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first().dictionary)
    shards = spark.read.parquet(f"{folder}/shards")
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = ShardReader(folder, shard, dictionary)
                groups = (np.cumsum(reader.index["n_ids"]) - 1) // READ_IDS
                cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
                for first, end in zip(cuts, cuts[1:]):
                    part = reader.index[first:end]
                    ends = np.concatenate([[0], np.cumsum(part["n_ids"])]).astype(np.int32)
                    values = pa.array(np.concatenate([reader.ids(i) for i in range(first, end)]).view("<i4"))
                    columns = [pa.array(part["key"], mask=part["keyed"] == 0), pa.array(base + part["start"]), pa.array(part["n_ids"]), pa.ListArray.from_arrays(pa.array(ends), values)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    placed = shards.select("shard", before.alias("base")).repartition(max(1, shards.count()))  # a shard per task
    return placed.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids array<int>")


@F.arrow_udf(LongType())
def ids_crc32(arrays: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each id array as little-endian unsigned 32-bit integers."""
    ends, values = arrays.offsets.to_numpy(), arrays.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    folder = f"{run_dir(spark, 'token_files')}/corpus"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    write_token_files(docs, folder, tokenizer_json("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_files(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
