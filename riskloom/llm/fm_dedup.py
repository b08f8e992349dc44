"""Removing passages that an earlier document already has, with compressed FM-indexes.

A window of ``WINDOW_WORDS`` words is removed when the same words also start
in a document with a smaller key. Segments of windows that could repeat (see
``anchors``) are dealt to shards by anchor. Passages with equal content are
settled by hash, and so are parts of segments with very common anchors. For the
rest, each shard builds an FM-index of the segments that a later document could
repeat: their Burrows-Wheeler transform, stored as bit-packed wavelet levels
with sampled ranks. The segments that could repeat an earlier document stream
through it from their last word to their first. Backward search gives their
matching statistics: at every word the longest match that starts there, found
by extending the match at the word after it, which loses words at its end only
where it has to. Matches of a whole window are reported if the smallest
document among them comes before the segment's own.

Defined cases: NULL and blank texts have no words; texts shorter than a window
are kept whole; documents with equal keys do not remove from each other; a
NULL key comes last; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.anchors import LAST_KEY, OPEN, REPORT, Windows, covered, identity, look_up, settle_crowded, settle_segments, with_ranges
from riskloom.llm.groups import whole_groups
from riskloom.llm.quality import WORD
from riskloom.llm.words import word_hashes
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

WINDOW_WORDS, ANCHOR_WORDS = 13, 3


def _long_words_first(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grams of long words come first: they are rare, so few unrelated windows share an anchor."""
    lengths = (words & np.uint64(63)).astype(np.uint32)
    total = sum(lengths[i : i + len(grams)] for i in range(ANCHOR_WORDS))
    return (np.uint32(255) - total) << np.uint32(24) | (grams >> np.uint64(40)).astype(np.uint32)


WINDOWS = Windows(WINDOW_WORDS, ANCHOR_WORDS, _long_words_first)


class BitRank:
    """A bit string packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FmIndex:
    """Matching statistics over the wavelet levels of a Burrows-Wheeler transform.

    ``codes`` are symbols from 1 up, each of them in use, with a 0 after each
    text. Suffixes are sorted by their first ``depth`` symbols or more, enough
    for matches of up to that length.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        self.depth, self.ranks, step = depth, [codes.astype(np.int64)], 1
        while step < depth:
            rank = self.ranks[-1]
            later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])[: len(rank)]
            self.ranks.append(np.unique(rank * (int(rank.max()) + 1) + later, return_inverse=True)[1])
            step *= 2
        self.suffixes = np.argsort(self.ranks[-1], kind="stable")
        self.blocks: dict[int, np.ndarray] = {0: np.array([0, len(codes)])}
        column = codes[self.suffixes - 1]
        self.levels: list[tuple[int, BitRank, int]] = []
        for level in reversed(range(int(codes.max()).bit_length())):
            bits = (column >> level & 1).astype(bool)
            self.levels.append((level, BitRank(bits), int(np.count_nonzero(~bits))))
            column = np.concatenate([column[~bits], column[bits]])
        counts = np.bincount(codes)
        self.offset = np.cumsum(counts) - counts - self.descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def descend(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Where a position of the transform ends up when the wavelet levels sort it along with each symbol."""
        for level, bits, zeros in self.levels:
            ones = bits.ones(position)
            position = np.where(symbol >> level & 1, zeros + ones, position - ones)
        return position

    def before(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The suffix before which those at ``position`` stand once the symbol is put in front of them."""
        return self.offset[symbol] + self.descend(symbol, position)

    def shorten(self, low: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that share their first ``length`` symbols with the suffix at ``low``."""
        starts, ends = np.empty_like(low), np.empty_like(low)
        for size in np.unique(length).tolist():
            if size not in self.blocks:
                power = size.bit_length() - 1  # two overlapping parts of 2**power symbols cover the first ``size``
                head = self.ranks[power][self.suffixes]
                tail = self.ranks[power][np.minimum(self.suffixes + size - 2**power, len(self.suffixes) - 1)]
                cuts = np.flatnonzero((head[1:] != head[:-1]) | (tail[1:] != tail[:-1])) + 1
                self.blocks[size] = np.concatenate([[0], cuts, [len(self.suffixes)]])
            mine = np.flatnonzero(length == size)
            block = np.searchsorted(self.blocks[size], low[mine], side="right")
            starts[mine], ends[mine] = self.blocks[size][block - 1], self.blocks[size][block]
        return starts, ends

    def stream(self, codes: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Matching statistics of the texts ``codes[begin : begin + size]``, all in step from their ends.

        Yields ``text, at, length, low, high``: from symbol ``at`` of the text
        on, ``length`` symbols (``depth`` at most) match, and no more; the
        suffixes from ``low`` to ``high`` start with them. Code 0 is a symbol
        that the index lacks.
        """
        text = np.argsort(-sizes, kind="stable")
        left = -sizes[text]
        low, high, length = np.zeros(len(text), np.int64), np.full(len(text), len(self.suffixes)), np.zeros(len(text), np.int64)
        for back in range(1, int(sizes.max(initial=0)) + 1):
            running = np.searchsorted(left, -back, side="right")
            text, low, high, length = text[:running], low[:running].copy(), high[:running].copy(), length[:running].copy()
            at = sizes[text] - back
            symbol = codes[begin[text] + at]
            length[symbol == 0] = 0
            shorter = np.flatnonzero((length == self.depth) | (symbol == 0))
            length[shorter] = np.minimum(length[shorter], self.depth - 1)
            open_ = np.flatnonzero(symbol)
            while True:
                low[shorter], high[shorter] = self.shorten(low[shorter], length[shorter])
                if not len(open_):
                    break
                sign = symbol[open_]
                first, last = self.before(sign, low[open_]), self.before(sign, high[open_])
                longer = last > first
                done, shorter = open_[longer], open_[~longer]
                low[done], high[done] = first[longer], last[longer]
                length[done] += 1
                length[shorter] -= 1
                open_ = shorter
            yield text, at, length, low, high


def range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value in each range [low, high), none of them empty."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    level = np.frexp((high - low).astype(float))[1] - 1
    out = np.empty(len(low), values.dtype)
    for i in np.unique(level):
        mine = level == i
        out[mine] = np.minimum(table[i][low[mine]], table[i][high[mine] - 2**i])
    return out


def _settle(found: dict[str, np.ndarray]) -> np.ndarray:
    """In one batch: segments that an earlier document also has are reported at once."""
    order = np.lexsort((found["doc"], found["content"], found["anchor"]))
    return _after_first(found, order, np.full(len(order), OPEN))


def _after_first(found: dict[str, np.ndarray], order: np.ndarray, state: np.ndarray) -> np.ndarray:
    anchor, content, doc = (found[c][order] for c in ("anchor", "content", "doc"))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    first = doc[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else doc
    state[order[doc > first]] = REPORT
    return state


def _resolve(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Segments that repeat an earlier document's, and those whose anchor also has other content."""
    rows = np.arange(len(found["anchor"]))
    reported = found["state"] == REPORT
    state = _after_first(found, rows, found["state"].copy())
    _, codes = np.unique(found["anchor"], return_inverse=True)
    low, high = np.full(codes.max() + 1, 2**63 - 1), np.full(codes.max() + 1, -(2**63))
    np.minimum.at(low, codes, found["content"])
    np.maximum.at(high, codes, found["content"])
    return rows[state == REPORT], rows[~reported & (state == OPEN) & ((low != high)[codes] | found["mixed"])]


def search_shard(segments: pa.Table) -> pa.Table | None:
    """Windows of one shard's segments that also start in an earlier document."""
    doc, n = segments.column("doc").to_numpy(), segments.column("n").to_numpy()
    _, anchor = np.unique(segments.column("anchor").to_numpy(), return_inverse=True)
    first, last = np.full(anchor.max() + 1, LAST_KEY), np.full(anchor.max() + 1, -LAST_KEY - 1)
    np.minimum.at(first, anchor, doc)
    np.maximum.at(last, anchor, doc)
    earlier, later = np.flatnonzero(doc < last[anchor]), np.flatnonzero(doc > first[anchor])
    if not len(later):
        return None
    symbols = segments.column("symbols")
    known, asked = (np.frombuffer(b"".join(symbols.take(pa.array(rows)).to_pylist()), np.uint64) for rows in (earlier, later))
    sizes = n[earlier].astype(np.int64) + WINDOW_WORDS  # with the 0 after each text
    text = np.zeros(sizes.sum(), np.int64)
    inside = np.ones(len(text), bool)
    inside[np.cumsum(sizes) - 1] = False
    vocabulary, codes = np.unique(known, return_inverse=True)
    text[inside] = codes + 1
    index = FmIndex(text, WINDOW_WORDS)
    owner = np.repeat(doc[earlier], sizes)[index.suffixes]

    place = np.minimum(np.searchsorted(vocabulary, asked), len(vocabulary) - 1)
    codes = np.where(vocabulary[place] == asked, place + 1, 0)
    sizes = n[later].astype(np.int64) + WINDOW_WORDS - 1
    found = []
    for row, at, length, low, high in index.stream(codes, np.cumsum(sizes) - sizes, sizes):
        whole = np.flatnonzero(length == WINDOW_WORDS)
        found.append(np.stack([later[row[whole]], at[whole], low[whole], high[whole]]))
    row, at, low, high = np.concatenate(found, axis=1)
    known = np.flatnonzero(range_minimum(owner, low, high) < doc[row])
    if not len(known):
        return None
    row, at = row[known], at[known]
    return pa.table({"doc": doc[row], "text_hash": segments.column("text_hash").to_numpy()[row], "lo": segments.column("lo").to_numpy()[row] + at, "n": np.ones(len(row), np.int32)})


def drop_known_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept_text`` (the words left, joined by spaces), ``n_words`` and ``n_removed``."""
    folder = run_dir(docs.sparkSession, "known_passages")
    texts = docs.select(*identity(docs, key, text))
    found = write_table(settle_segments(texts, WINDOWS, word_hashes, _settle, _resolve), f"{folder}/segments")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches, ["anchor"]):
            result = search_shard(shard)
            if result is not None:
                yield from result.to_batches()

    requests, settled = settle_crowded(texts, found, WINDOWS, word_hashes, _settle, _resolve, folder)
    segments = look_up(texts, requests, WINDOW_WORDS, word_hashes)
    matched = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc bigint, text_hash bigint, lo bigint, n int")
    matched = write_table(matched, f"{folder}/matched")

    @F.arrow_udf("struct<kept_text:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for value, marked in zip(texts, ranges):
            words = WORD.findall(value.as_py() or "")
            gone = covered([(r["lo"], r["n"]) for r in marked.as_py() or []], WINDOW_WORDS, len(words))
            rows.append({"kept_text": " ".join(w for w, g in zip(words, gone.tolist()) if not g), "n_words": len(words), "n_removed": int(gone.sum())})
        return pa.array(rows, pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    marks = settled.union(matched)
    new = ("kept_text", "n_words", "n_removed", "ranges", "cut")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new or c in (key, text)])
    return with_ranges(kept, marks, key, text).withColumn("cut", cut(text, "ranges")).select(*kept.columns, "cut.*")


def documents_without_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of documents before it."""
    left = drop_known_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
