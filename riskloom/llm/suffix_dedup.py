"""Removing every byte of a passage that occurs more than once, by merging Burrows-Wheeler transforms.

A passage is a string of ``WINDOW_BYTES`` bytes. Windows that could repeat are
found by anchors (see ``anchors``); where whole segments are equal, their
hashes settle them, and so they do for parts of segments with very common
anchors. The other segments that share an anchor but differ are dealt to
shards by anchor. The parts of a shard are sorted and transformed separately,
and the transforms are merged without sorting all suffixes again: an
interleave of the parts starts as one block, and each refinement orders it by
the ``STEP`` bytes that stand before each suffix. After k refinements, the
suffixes in one block have k * ``STEP`` first bytes in common; blocks that
still hold two suffixes after ``WINDOW_BYTES`` bytes are repeated passages.
``STEP`` bytes count as one sign of a large alphabet, ordered by 64-bit hashes:
which suffixes are equal does not depend on the alphabet's order.

Defined cases: texts are UTF-8 bytes, NULL is empty; texts shorter than a
passage are kept whole; all copies of a repeated text lose their bytes, also
repeated rows; passages that overlap are all removed; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.anchors import FOLDED, KNOWN, OPEN, REPORT, Windows, covered, identity, look_up, settle_crowded, settle_segments, with_ranges
from riskloom.llm.groups import whole_groups
from riskloom.llm.words import scramble, window_hashes
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

WINDOW_BYTES, ANCHOR_BYTES = 200, 24
STEP = 40
#: Bytes of a shard that are transformed together before merging.
PART_BYTES = 1 << 20

WINDOWS = Windows(WINDOW_BYTES, ANCHOR_BYTES, lambda grams, _: (grams >> np.uint64(32)).astype(np.uint32))
_BYTE_SYMBOLS = scramble(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end, and each text's end after a leading 0."""
    data = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    buffer = data.buffers()[2]
    values = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer and len(data) else np.zeros(0, np.uint8)
    return values, offsets - offsets[0]


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, ends = text_bytes(texts)
    return _BYTE_SYMBOLS[values], ends


def _groups_of_content(found: dict[str, np.ndarray], order: np.ndarray) -> np.ndarray:
    """Number of the segment's (anchor, content) pair, for rows in ``order``."""
    anchor, content = found["anchor"][order], found["content"][order]
    new = np.ones(len(order), np.int64)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    return np.cumsum(new) - 1


def _settle(found: dict[str, np.ndarray]) -> np.ndarray:
    """In one batch: equal segments are all reported, one of them travels on as known to repeat."""
    order = np.lexsort((found["content"], found["anchor"]))
    group = _groups_of_content(found, order)
    first = np.concatenate([[True], group[1:] != group[:-1]]) if len(group) else np.zeros(0, bool)
    state = np.empty(len(order), np.int64)
    state[order] = np.where(np.bincount(group, minlength=1)[group] == 1, OPEN, np.where(first, KNOWN, REPORT))
    return state


def _resolve(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Segments that repeat, and one of each content where an anchor has several or the segment could repeat within itself."""
    rows = np.arange(len(found["anchor"]))
    live = rows[found["state"] != REPORT]
    group = _groups_of_content(found, live)
    known = np.bincount(group, found["state"][live] == KNOWN) if len(live) else np.zeros(0)
    repeats = (np.bincount(group, minlength=1)[group] > 1) | (known[group] > 0)
    first = live[np.concatenate([[True], group[1:] != group[:-1]])] if len(live) else live
    anchor = found["anchor"][first]
    same = anchor[1:] == anchor[:-1]
    several = found["mixed"][first] | (found["content"][first] & FOLDED > 0)
    several[1:] |= same
    several[:-1] |= same
    return np.concatenate([rows[found["state"] == REPORT], live[repeats]]), first[several]


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` in order and the places they come from, for keys so small that both fit in one number, which sorts faster."""
    bits = len(keys).bit_length()
    both = np.sort(keys << bits | np.arange(len(keys)))
    return both >> bits, both & (1 << bits) - 1


def _ranks(keys: np.ndarray) -> np.ndarray:
    """For each key, how many different keys are smaller."""
    ordered, places = _sorted(keys)
    ranks = np.zeros(len(keys), np.int64)
    ranks[places[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks


class Transform:
    """Sorted suffixes of some texts, each followed by ``STEP`` end signs, and the ``STEP`` bytes before every suffix as one sign."""

    def __init__(self, texts: list[bytes]):
        end = bytes(STEP)
        self.begin = np.cumsum([0] + [len(t) + STEP for t in texts])[:-1]
        data = _BYTE_SYMBOLS[np.frombuffer(b"".join(t + end for t in texts), np.uint8)]
        for i in range(1, STEP + 1):
            data[np.append(self.begin[1:], len(data)) - i] = 0
        ahead = window_hashes(np.concatenate([data, data[: STEP - 1]]), STEP)
        rank, step = np.unique(ahead, return_inverse=True)[1].astype(np.int64), STEP
        while step * 2 < WINDOW_BYTES + STEP:
            rank, step = _ranks(rank * len(rank) + np.roll(rank, -step)), step * 2
        self.suffixes = _sorted(rank * len(rank) + np.roll(rank, -step))[1]
        self.before = ahead[self.suffixes - STEP]


def merge_transforms(parts: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """The parts' suffixes in common order: each one's part, and the block of suffixes with ``WINDOW_BYTES`` equal first bytes it is in."""
    sizes = [len(p.before) for p in parts]
    part = np.repeat(np.arange(len(parts), dtype=np.int16), sizes)
    _, before = np.unique(np.concatenate([p.before for p in parts]), return_inverse=True)
    place = np.arange(len(part))
    block = np.zeros(len(part), np.int32)
    for _ in range(0, WINDOW_BYTES, STEP):
        sign = np.empty_like(before)
        sign[np.argsort(part, kind="stable")] = before
        ordered = np.sort(sign << 32 | place)  # by sign, then as before
        order, sign = ordered & 0xFFFFFFFF, ordered >> 32
        part, block = part[order], block[order]
        block = np.concatenate([[0], np.cumsum((sign[1:] != sign[:-1]) | (block[1:] != block[:-1]), dtype=np.int32)])
    return part, block


def repeated_windows(segments: pa.Table) -> pa.Table | None:
    """Windows of one shard's segments whose bytes occur at least twice in the shard."""
    texts = segments.column("symbols").to_pylist()
    part_of = np.cumsum([0] + [len(t) for t in texts])[:-1] // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(texts)]
    parts = [Transform(texts[a:b]) for a, b in zip(cuts, cuts[1:])]
    part, block = merge_transforms(parts)
    rows, at = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    for i, (transform, first) in enumerate(zip(parts, cuts)):
        text = np.searchsorted(transform.begin, transform.suffixes, side="right") - 1
        rows[part == i], at[part == i] = first + text, transform.suffixes - transform.begin[text]
    starts = np.flatnonzero(at < segments.column("n").to_numpy()[rows])
    found = starts[np.bincount(block[starts], minlength=1)[block[starts]] > 1]
    if not len(found):
        return None
    order = found[np.lexsort((at[found], rows[found]))]
    rows, at = rows[order], at[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)]))
    count = np.diff(np.append(new, len(rows))).astype(np.int32)
    rows, at = rows[new], at[new]
    return pa.table({"doc": segments.column("doc").to_numpy()[rows], "text_hash": segments.column("text_hash").to_numpy()[rows], "lo": segments.column("lo").to_numpy()[rows] + at, "n": count})


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept_bytes`` (what is left, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""
    folder = run_dir(docs.sparkSession, "repeated_passages")
    texts = docs.select(*identity(docs, key, text))
    found = write_table(settle_segments(texts, WINDOWS, byte_symbols, _settle, _resolve), f"{folder}/segments")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, ["anchor"]):
            result = repeated_windows(shard)
            if result is not None:
                yield from result.to_batches()

    requests, settled = settle_crowded(texts, found, WINDOWS, byte_symbols, _settle, _resolve, folder)
    segments = look_up(texts, requests, WINDOW_BYTES, text_bytes)
    matched = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(merge, "doc bigint, text_hash bigint, lo bigint, n int")
    matched = write_table(matched, f"{folder}/matched")

    @F.arrow_udf("struct<kept_bytes:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        data, ends = text_bytes(texts)
        rows = []
        for a, b, marked in zip(ends, ends[1:], ranges):
            gone = covered([(r["lo"], r["n"]) for r in marked.as_py() or []], WINDOW_BYTES, int(b - a))
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append({"kept_bytes": data[a:b][~gone].tobytes(), "n_bytes": int(b - a), "n_removed": int(gone.sum()), "n_spans": spans})
        return pa.array(rows, pa.struct([("kept_bytes", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    marks = settled.union(matched)
    new = ("kept_bytes", "n_bytes", "n_removed", "n_spans", "ranges", "cut")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new or c in (key, text)])
    return with_ranges(kept, marks, key, text).withColumn("cut", cut(text, "ranges")).select(*kept.columns, "cut.*")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
