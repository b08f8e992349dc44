"""Web archives: every page comes back byte for byte, equal payloads are kept once, and any record is read by one seek."""

import base64
import gzip
import hashlib
import os

import pytest

from riskloom.llm import warc


def expected(rows):
    """(key, size, digest, type, refers_to) of (key, html) rows, worked out in plain Python."""
    holders = {}
    for key, html in rows:
        holders.setdefault(html or "", []).append(key)
    out = []
    for key, html in rows:
        data = (html or "").encode()
        holder = max((k for k in holders[html or ""] if k is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((key, len(data), digest, "response" if key == holder else "revisit", None if key == holder else holder))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_pages_come_back(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(os.path.join(path, "pages.parquet")).collect()]
    got = warc.page_archives(spark, path)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_odd_pages_in_small_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "HOT_PAYLOADS", 4)
    long = "<p>" + "line\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [(1, "a b", "same"), (9, "u", "same"), (4, None, "same"), (5, "é\r\nX: y", "é"), (6, "u", None), (7, "u", ""), (None, "u", "same"), (None, "u", "only"), (2, "u", long), (3, "u", "twice"), (8, "u", "twice")]
    rows += [(100 + i, "u", "same") for i in range(10)] + [(8, "u", "twice")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    archives = warc.archive_pages(pages, f"file://{tmp_path}/w")
    got = warc.read_archives(archives, f"file://{tmp_path}/w/archives").collect()
    assert sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == expected([(k, h) for k, _, h in rows])
    assert {r.key: bytes(r.payload).decode() for r in got if r.record_type == "response" and r.key} == {5: "é", 7: "", 2: long, 8: "twice", 109: "same"}
    assert {r.key: r.url for r in got if r.key in (1, 4, 5)} == {1: "a%20b", 4: None, 5: "é%0D%0AX:%20y"}
    for archive in archives.collect():
        whole = (tmp_path / "w/archives" / archive.archive).read_bytes()
        index = warc.read_index(f"{tmp_path}/w/archives", archive.archive)
        assert len(index) == archive.n_records and sum(i[1] for i in index) == archive.n_bytes == len(whole)
        assert b"".join(gzip.decompress(whole[a : a + n]) for a, n, _, _ in index) == gzip.decompress(whole)


def test_short_payloads_are_not_shared(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id bigint, url string, html string")
    archives = warc.archive_pages(pages, f"{tmp_path}/w", min_bytes=3)
    got = {r.key: r.record_type for r in warc.read_archives(archives, f"{tmp_path}/w/archives").collect()}
    assert got == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert warc.read_archives(warc.archive_pages(pages.where("false"), f"{tmp_path}/none"), f"{tmp_path}/none/archives").count() == 0
