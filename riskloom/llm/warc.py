"""Web archives (WARC): from whole-file gzip streams to one gzip member per record, with an offset index.

Pages are first captured into archives that are a single gzip stream each,
which is cheap to write but has to be inflated from its start to reach any
record. The normaliser inflates every such stream once, writes each record as
a gzip member of its own to a new archive, and puts an index of offsets
beside it (``<archive>.idx``), so that one record is read by one seek.

While an archive is normalised, records whose payload another page has too
become ``revisit`` records that name it. Which page keeps its payload is
decided from digests and keys alone; page texts are never shuffled.

Archives hold a bounded amount of text, and tasks write them under names of
their own. Only archives of finished tasks are listed, so a repeated task
leaves no double records.

Defined cases: a NULL page has an empty payload; a NULL url gives a record
without a target; rows with the same key and payload are all kept with their
payload; rows with a NULL key revisit a row with a key, if there is one with
the same payload; an empty table gives an empty archive list.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import time
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.store import open_store
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

#: A new archive is begun after this many bytes of payload.
ARCHIVE_BYTES = 32 << 20
#: Bytes copied at a time, so that memory does not depend on the length of a record.
PIECE = 1 << 20
#: Compression levels of the passing whole-file streams and of the lasting members.
STREAM_LEVEL, MEMBER_LEVEL = 1, 6
#: A payload that at least one in so many rows share is joined by broadcast: there are at most as many such payloads.
HOT_PAYLOADS = 1000
KEY_NAME = "urn:page:"
_UNSAFE = re.compile(rb"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response_record(key: int | None, url: bytes | None, payload: bytes, digest: str, date: str) -> bytes:
    """A response record: the archive's header, the server's header and the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    target = b"" if url is None else b"WARC-Target-URI: %s\r\n" % _UNSAFE.sub(lambda c: b"%%%02X" % ord(c[0]), url)
    head = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{KEY_NAME}{'' if key is None else key}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n"
    )
    return b"".join([head.encode(), target, b"\r\n", http, payload, b"\r\n\r\n"])


def read_headers(file: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The first line and the named fields of a header, which an empty line ends; None at the end of the file."""
    first = file.readline()
    while first in (b"\r\n", b"\n"):  # what ended the record before
        first = file.readline()
    if not first:
        return None
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return first.strip(), fields


def capture(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page as a response record into archives of one gzip stream each.

    Returns ``archive, record, key, digest, n_bytes``, one row per record in its archive's order.
    """
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        file, name, written, rows = None, "", 0, []

        def listed() -> pa.RecordBatch:
            keys, digests, sizes = zip(*rows)
            return pa.RecordBatch.from_pydict(
                {"archive": [name] * len(rows), "record": range(len(rows)), "key": pa.array(keys, pa.int64()), "digest": digests, "n_bytes": sizes}
            )

        for batch in batches:
            for page, address, text in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    name, written, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                    file = gzip.GzipFile(fileobj=store.open_output_stream(f"{root}/{name}", compression=None), mode="wb", compresslevel=STREAM_LEVEL, mtime=0)
                digest = payload_digest(text)
                file.write(response_record(page, address, text, digest, date))
                rows.append((page, digest, len(text)))
                written += len(text)
                if written >= ARCHIVE_BYTES:
                    _close(file)
                    file = None
                    yield listed()
        if file is not None:
            _close(file)
            yield listed()

    open_store(folder)[0].create_dir(open_store(folder)[1])
    rows = pages.select(F.col(key).cast("bigint"), F.col(url).cast("binary"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")))
    return rows.toDF("key", "url", "payload").mapInArrow(write, "archive string, record bigint, key bigint, digest string, n_bytes bigint")


def _close(file: gzip.GzipFile) -> None:
    target = file.fileobj
    file.close()
    target.close()


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``archive, record, refers_to``: the largest key with the same payload, or NULL for records that keep theirs.

    Payloads of fewer than ``min_bytes`` bytes are always kept.
    """
    groups = records.where(F.col("n_bytes") >= min_bytes).groupBy("digest", "n_bytes").agg(F.max("key").alias("holder"), F.count("*").alias("copies"))
    groups = groups.where("copies > 1").select(F.col("digest").alias("same_digest"), F.col("n_bytes").alias("same_bytes"), "holder", "copies")
    groups = write_table(groups, f"{run_dir(records.sparkSession, 'web_archives')}/shared_payloads")
    often = F.col("copies") >= records.count() / HOT_PAYLOADS
    same = (F.col("digest") == F.col("same_digest")) & (F.col("n_bytes") == F.col("same_bytes"))
    hot = groups.where(often).select("same_digest", "same_bytes", F.col("holder").alias("hot_holder"))
    found = records.join(F.broadcast(hot), same, "left").drop("same_digest", "same_bytes")
    # hot payloads find no partner here, and their digests are made to differ, so that they are dealt out evenly
    spread = F.when(F.col("hot_holder").isNull(), F.col("digest")).otherwise(F.concat("archive", F.lit(" "), "record"))
    found = found.withColumn("digest", spread).join(groups.where(~often), same, "left")
    holder = F.coalesce("hot_holder", "holder")
    return found.select("archive", "record", F.when(~F.col("key").eqNullSafe(holder), holder).alias("refers_to"))


def normalise_archive(source: BinaryIO, target: BinaryIO, refers_to: list[int | None]) -> list[tuple[int, int, str, str]]:
    """Copy every record of the gzip stream ``source`` to ``target`` as a gzip member of its own.

    A record with an entry in ``refers_to`` becomes a revisit of that page and
    loses its payload. Returns ``offset, length, record type, record id`` per record.
    """
    records = io.BufferedReader(gzip.GzipFile(fileobj=source), PIECE)
    index, offset = [], 0
    for holder in refers_to:
        version, fields = read_headers(records)
        left = int(fields["content-length"])
        body = b""
        if holder is not None:
            while not body.endswith(b"\r\n\r\n"):
                body += records.readline()
            left -= len(body)
            fields |= {"warc-type": "revisit", "warc-refers-to": f"<{KEY_NAME}{holder}>", "content-length": str(len(body))}
            fields["warc-profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        member, length = zlib.compressobj(MEMBER_LEVEL, zlib.DEFLATED, 31), 0
        head = b"".join(b"%s: %s\r\n" % (name.encode(), value.encode()) for name, value in fields.items())
        length += target.write(member.compress(version + b"\r\n" + head + b"\r\n" + body))
        while left:
            piece = records.read(min(left, PIECE))
            if not piece:
                raise EOFError("the archive ends within a record")
            left -= len(piece)
            if holder is None:
                length += target.write(member.compress(piece))
        length += target.write(member.compress(b"\r\n\r\n") + member.flush())
        index.append((offset, length, fields["warc-type"], fields["warc-record-id"]))
        offset += length
    return index


def normalise(revisits: DataFrame, source: str, folder: str) -> DataFrame:
    """Normalise the archives that ``revisits`` lists from ``source`` to ``folder``; returns ``archive, n_records, n_bytes``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("record")
        (store, root), (target, goal) = open_store(source), open_store(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_input_file(f"{root}/{table.column('archive')[0]}") as old, target.open_output_stream(f"{goal}/{name}", compression=None) as new:
            index = normalise_archive(old, new, table.column("refers_to").to_pylist())
        with target.open_output_stream(f"{goal}/{name}.idx") as beside:
            beside.write("".join("%d\t%d\t%s\t%s\n" % row for row in index).encode())
        return pa.table({"archive": [name], "n_records": [len(index)], "n_bytes": [sum(row[1] for row in index)]})

    open_store(folder)[0].create_dir(open_store(folder)[1])
    tasks = max(1, revisits.select("archive").distinct().count())
    return revisits.repartition(tasks, "archive").groupBy("archive").applyInArrow(run, "archive string, n_records bigint, n_bytes bigint")


def read_index(folder: str, archive: str) -> list[tuple[int, int, str, str]]:
    """``offset, length, record type, record id`` of every record of an archive, from the index beside it."""
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/{archive}.idx") as file:
        rows = [line.split("\t") for line in file.read().decode().splitlines()]
    return [(int(offset), int(length), kind, name) for offset, length, kind, name in rows]


def parse_member(member: bytes) -> dict:
    """The record in one gzip member: ``key, url, record_type, refers_to, payload_digest, payload_bytes, payload``."""
    file = io.BytesIO(zlib.decompress(member, 31))
    _, fields = read_headers(file)
    page = lambda name: int(number) if (number := name.strip("<>").removeprefix(KEY_NAME)) else None
    n_bytes = int(read_headers(file)[1]["content-length"])
    payload = file.read(n_bytes) if fields["warc-type"] == "response" else None
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and (len(payload) != n_bytes or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    return {
        "key": page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "payload": payload,
    }


RECORD = pa.schema(
    [("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives (see :func:`parse_member`); the payload is NULL for revisits, and for all without ``payloads``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_file(f"{root}/{archive}") as file:
                    for offset, length, _, _ in read_index(folder, archive):
                        rows.append(parse_member(file.read_at(length, offset)) | ({} if payloads else {"payload": None}))
                        held += rows[-1]["payload_bytes"] if payloads else 64
                        if held >= PIECE:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    schema = "key bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as normalised web archives under ``folder``; returns the list of archives, which is also written there."""
    captured = write_table(capture(pages, f"{folder}/streams", key, url, html), f"{folder}/captured")
    return write_table(normalise(mark_revisits(captured, min_bytes), f"{folder}/streams", f"{folder}/archives"), f"{folder}/list")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archives."""
    folder = f"{run_dir(spark, 'web_archives')}/pages"
    archives = archive_pages(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(archives, f"{folder}/archives", payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
