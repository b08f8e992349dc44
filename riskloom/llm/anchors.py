"""Which windows of a fixed width could repeat in a corpus: anchored segments and their resolution.

Every window of ``width`` symbols (bytes or words) has an anchor: its smallest
short gram by a fixed order. Equal windows have equal anchors at the same
place, so repeats can only occur between windows with the same anchor.
Neighbouring windows with one anchor form a segment, also where that gram comes
again and again as in a line of dashes; a segment travels as two hashes, of its
anchor and of its content, not as text.

Segments with equal content are settled by their hashes. Only where segments
share an anchor but differ in content, at the edges of repeated passages, is
the content itself looked up (``requests``) and handed to an index, and where a
segment holds its anchor twice, as its own windows could be equal. An anchor
with many such segments, as at the edges of a passage that a large part of the
documents share, would make one huge index. They are divided into blocks of
windows that hold the anchor at about the same place, and a block is dealt by all
that its windows have in common, not by the anchor alone. Most blocks so stand
alone or equal another one; the few others go to the index, or, where even a
block has very many variants, are settled window by window, by two independent
hashes of their whole content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.groups import whole_groups
from riskloom.llm.words import scramble, window_hashes
from riskloom.workspace import write_table

#: Symbols looked at together; longer texts are taken in pieces that overlap by one window.
PIECE = 1 << 20
_RATE = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
_POSITION = np.uint64(2**32 - 1)
LAST_KEY = 2**63 - 1
#: Differing segments of one anchor that are indexed together; those of more crowded anchors are divided first.
CROWDED = 500
#: Windows in a segment at most; only periodic text has longer runs of windows with one anchor.
RUN = 256
#: The lowest bit of a content hash tells whether the segment holds its anchor more than once.
FOLDED = np.int64(1)


def _powers(rate: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, rate, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Spans:
    """Hashes of any stretches of ``symbols``, equal for equal stretches wherever they lie."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * _powers(_RATE, len(symbols)))])
        self.back = _powers(_BACK, len(symbols))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` symbols with anchors of ``gram`` symbols; ``order`` ranks grams by 32-bit numbers, smallest first."""

    width: int
    gram: int
    order: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def segments(self, symbols: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Segments of texts laid end to end: ``text, lo`` (first window, counted in the text), ``n`` (windows), ``anchor``, ``content``."""
        parts = []
        for a, b in self._pieces(ends):
            first, last = np.searchsorted(ends, [a, b - 1], side="right") - 1
            inner = np.clip(ends[first : last + 2], a, b) - a
            parts.append((self._piece(symbols[a:b], inner), a, first))
        columns = {name: np.concatenate([p[name] for p, _, _ in parts]) if parts else np.zeros(0, np.int64) for name in ("text", "lo", "n", "anchor", "content")}
        if parts:
            sizes = [len(p["lo"]) for p, _, _ in parts]
            columns["text"] = columns["text"] + np.repeat([f for _, _, f in parts], sizes)
            columns["lo"] = columns["lo"] + np.repeat([a for _, a, _ in parts], sizes) - ends[columns["text"]]
        return columns

    def _pieces(self, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of symbols of about ``PIECE``: whole texts together, or overlapping parts of a long text."""
        start = 0
        while start < len(ends) - 1:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE, side="right")) - 1)
            a, b = int(ends[start]), int(ends[stop])
            while b - a > 2 * PIECE:
                yield a, a + PIECE + self.width - 1
                a += PIECE
            if b > a:
                yield a, b
            start = stop

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every gram, and for every window the place of its anchor: the first of its smallest grams."""
        n = len(symbols) - self.width + 1
        grams = window_hashes(symbols, self.gram)
        least = self.order(grams, symbols).astype(np.uint64) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        reach, span = self.width - self.gram + 1, 1
        while 2 * span <= reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        return grams, (np.minimum(least[:n], least[reach - span : reach - span + n]) & _POSITION).astype(np.int64)

    def _piece(self, symbols: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        n = len(symbols) - self.width + 1
        empty = {name: np.zeros(0, np.int64) for name in ("text", "lo", "n", "anchor", "content")}
        if n <= 0:
            return empty
        grams, anchors = self.anchors(symbols)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:n]
        starts = np.flatnonzero(np.arange(n) + self.width <= ends[text + 1])
        if not len(starts):
            return empty
        place = anchors[starts]
        anchor = grams[place]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)])
        along = np.arange(len(starts))
        along -= np.maximum.accumulate(np.where(new, along, 0))
        cuts = np.append(np.flatnonzero(along % RUN == 0), len(starts))
        lo, count = starts[cuts[:-1]], np.diff(cuts)
        content = Spans(symbols).hashes(lo, lo + count - 1 + self.width)
        shape = ((place[cuts[:-1]] - lo) * 2**20 + count).astype(np.uint64)
        content = scramble(content ^ scramble(shape)).view(np.int64)
        folded = place[cuts[1:] - 1] != place[cuts[:-1]]
        return {"text": text[lo], "lo": lo, "n": count, "anchor": anchor[cuts[:-1]].view(np.int64), "content": content & ~FOLDED | folded}


def identity(docs: DataFrame, key: str, text: str) -> list[Column]:
    """What tells rows apart: the key (NULL last) and a hash of the text."""
    return [F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY)).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")]


SEGMENT = "anchor bigint, content bigint, doc bigint, text_hash bigint, lo bigint, n int, state int"
#: States of a segment: to be settled; known to repeat, sent to inform others; known to repeat, only to be reported.
OPEN, KNOWN, REPORT = 0, 1, 2


def settle_segments(
    docs: DataFrame,
    windows: Windows,
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[dict[str, np.ndarray]], np.ndarray],
    resolve: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Rows ``anchor, doc, text_hash, lo, n, state``: windows that repeat (state REPORT) and requests for content (OPEN or KNOWN).

    ``docs`` comes from ``identity``. ``settle`` gives the states of the
    segments of one batch, -1 for those that need not travel; ``resolve``
    tells for segments sorted by anchor, content and key which of them repeat
    and which have to be looked up. As equal segments of a batch are settled
    before the shuffle, a passage found in a third of all documents sends
    about one row per batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = windows.segments(*symbols_of(batch.column(2)))
            rows = found.pop("text")
            found |= {"doc": batch.column(0).to_numpy()[rows], "text_hash": batch.column(1).to_numpy()[rows]}
            yield from _sent(found, settle)

    return _meet(docs.mapInArrow(cut, SEGMENT), resolve)


def _sent(found: dict[str, np.ndarray], settle: Callable[[dict[str, np.ndarray]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The segments of one batch that have to travel, with their states; neighbours that are only to be reported travel as one."""
    found["state"] = settle(found)
    if not len(found["state"]):
        return
    follows = (found["state"][1:] == REPORT) & (found["state"][:-1] == REPORT) & (found["lo"][1:] == found["lo"][:-1] + found["n"][:-1])
    for name in ("doc", "text_hash"):
        follows &= found[name][1:] == found[name][:-1]
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    found = {name: values[first] for name, values in found.items()} | {"n": np.add.reduceat(found["n"], first)}
    sent = np.flatnonzero(found["state"] >= 0)
    columns = [found[c][sent] for c in ("anchor", "content", "doc", "text_hash", "lo")] + [found[c][sent].astype(np.int32) for c in ("n", "state")]
    for a in range(0, len(sent), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[a : a + 50_000]) for c in columns], ["anchor", "content", "doc", "text_hash", "lo", "n", "state"])


def _meet(segments: DataFrame, resolve: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring equal segments of all batches together and resolve them.

    Only segments of equal content have to be in memory together; ``mixed``
    marks those whose anchor has other content in the tables before or after.
    """

    def settled(table: pa.Table, beside: list[int]) -> Iterator[pa.RecordBatch]:
        found = {name: table.column(name).to_numpy() for name in table.column_names}
        found["mixed"] = np.isin(found["anchor"], np.array(beside, np.int64))
        repeats, wanted = resolve(found)
        take, state = np.concatenate([repeats, wanted]), np.concatenate([np.full(len(repeats), REPORT), np.minimum(found["state"][wanted], KNOWN)])
        out = table.select(["anchor", "doc", "text_hash", "lo", "n"]).take(pa.array(take)).append_column("state", pa.array(state.astype(np.int32)))
        yield from out.to_batches()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, []
        for table in whole_groups(batches, ["anchor", "content"]):
            if held is not None:
                yield from settled(held, [*before, table.column("anchor")[0].as_py()])
                before = [held.column("anchor")[-1].as_py()]
            held = table
        if held is not None:
            yield from settled(held, before)

    spread = F.when(F.col("state") == REPORT, F.xxhash64("doc", "lo")).otherwise(F.col("anchor"))
    dealt = segments.withColumn("anchor", spread).repartition("anchor").sortWithinPartitions("anchor", "content", "doc")
    return dealt.mapInArrow(meet, "anchor bigint, doc bigint, text_hash bigint, lo bigint, n int, state int")


def part_requests(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests among ``found`` whose anchor has up to ``CROWDED`` of them, and those of more crowded anchors."""
    requests = found.where(F.col("state") != REPORT)
    crowded = requests.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    return requests.join(crowded, "anchor", "left_anti"), requests.join(crowded, "anchor", "left_semi")


def _requested(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """``doc, text_hash, text, wanted``: the texts with requests, each with a list of them."""
    by_doc = requests.groupBy(F.col("doc").alias("of"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("anchor", "lo", "n", "state")).alias("wanted"))
    return docs.join(by_doc, (F.col("doc") == F.col("of")) & (F.col("text_hash") == F.col("hash"))).select("doc", "text_hash", "text", "wanted")


def settle_blocks(
    docs: DataFrame,
    requests: DataFrame,
    windows: Windows,
    span: int,
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[dict[str, np.ndarray]], np.ndarray],
    resolve: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Like ``settle_segments``, for the requested segments divided into blocks of up to ``span`` windows.

    The places of an anchor in a window are dealt into ranges of ``span``; a
    block has the windows of one range. What all possible windows of the range
    have in common takes the part of the anchor, so equal windows meet, and
    blocks of other texts hardly do. Blocks of one window are settled for good.
    """
    width, last = windows.width, windows.width - windows.gram

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, ends = symbols_of(batch.column(2))
            wanted = batch.column(3)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            lo, n = (wanted.flatten().field(c).to_numpy().astype(np.int64) for c in ("lo", "n"))
            sizes = n - 1 + width
            piece = np.cumsum(sizes) // PIECE
            for mine in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(piece)) + 1):
                if not len(mine):
                    continue
                begin = np.cumsum(sizes[mine]) - sizes[mine]
                text = symbols[np.repeat((ends[rows] + lo)[mine] - begin, sizes[mine]) + np.arange(sizes[mine].sum())]
                step = np.arange(n[mine].sum()) - np.repeat(np.cumsum(n[mine]) - n[mine], n[mine])
                start = np.repeat(begin, n[mine]) + step
                place = windows.anchors(text)[1][start]
                part = (place - start) // span
                new = np.flatnonzero(np.concatenate([[True], (step[1:] == 0) | (place[1:] != place[:-1]) | (part[1:] != part[:-1])]))
                count = np.diff(np.append(new, len(start)))
                start, place, part = start[new], place[new], part[new]
                common = Spans(text).hashes(place - part * span, place - np.minimum(part * span + span - 1, last) + width)
                content = Spans(scramble(text ^ _RATE)).hashes(start, start + count - 1 + width)
                shape = ((place - start) * 2**20 + count).astype(np.uint64)
                row = np.repeat(rows[mine], n[mine])[new]
                found = {"anchor": scramble(common ^ scramble(part.astype(np.uint64))).view(np.int64), "content": scramble(content ^ scramble(shape)).view(np.int64) & ~FOLDED, "lo": np.repeat(lo[mine], n[mine])[new] + step[new], "n": count}
                yield from _sent(found | {"doc": batch.column(0).to_numpy()[row], "text_hash": batch.column(1).to_numpy()[row]}, settle)

    return _meet(_requested(docs, requests).mapInArrow(cut, SEGMENT), resolve)


def settle_crowded(
    docs: DataFrame,
    found: DataFrame,
    windows: Windows,
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[dict[str, np.ndarray]], np.ndarray],
    resolve: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]],
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """From what ``settle_segments`` found: the requests to be indexed, and the windows that repeat (``doc, text_hash, lo, n``).

    Segments of crowded anchors are divided into blocks, and those blocks that
    are still crowded into windows. About as many blocks as windows in a block
    make the fewest rows. The tables between are written to ``folder``.
    """
    few, crowded = part_requests(found)
    blocks = write_table(settle_blocks(docs, crowded, windows, isqrt(windows.width - windows.gram + 1), symbols_of, settle, resolve), f"{folder}/blocks")
    more, crowded = part_requests(blocks)
    single = write_table(settle_blocks(docs, crowded, windows, 1, symbols_of, settle, resolve), f"{folder}/single")
    repeats = [t.where(F.col("state") == REPORT).select("doc", "text_hash", "lo", "n") for t in (found, blocks, single)]
    return few.union(more), repeats[0].union(repeats[1]).union(repeats[2])


def look_up(docs: DataFrame, requests: DataFrame, width: int, symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The requested segments with their symbols: ``anchor, doc, text_hash, lo, n, state, symbols`` (64-bit numbers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, ends = symbols_of(batch.column(2))
            wanted = batch.column(3)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            fields = wanted.flatten()
            lo, n = fields.field("lo").to_numpy(), fields.field("n").to_numpy()
            begin = ends[rows] + lo
            texts = [symbols[a:b].tobytes() for a, b in zip(begin, begin + n - 1 + width)]
            columns = [fields.field("anchor"), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), fields.field("lo"), fields.field("n"), fields.field("state"), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "text_hash", "lo", "n", "state", "symbols"])

    return _requested(docs, requests).mapInArrow(read, "anchor bigint, doc bigint, text_hash bigint, lo bigint, n int, state int, symbols binary")


def covered(ranges: list[tuple[int, int]], width: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window, from ranges (first window, number of windows)."""
    edges = np.zeros(size + 1, np.int64)
    if ranges:
        lo, n = np.array(ranges, np.int64).T
        np.add.at(edges, lo, 1)
        np.add.at(edges, lo + n - 1 + width, -1)
    return np.cumsum(edges[:-1]) > 0


def with_ranges(docs: DataFrame, marks: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with the column ``ranges``: the marked windows of each row."""
    by_doc = marks.groupBy(F.col("doc").alias("mark_doc"), F.col("text_hash").alias("mark_hash")).agg(F.collect_set(F.struct("lo", "n")).alias("ranges"))
    doc, text_hash, _ = identity(docs, key, text)
    return docs.join(by_doc, (doc == F.col("mark_doc")) & (text_hash == F.col("mark_hash")), "left").drop("mark_doc", "mark_hash")
