"""Words of whole texts as 64-bit numbers, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) of ``texts`` in order, and each text's end in them, after a leading 0.

    NULL has no words. The lowest six bits of a hash hold the word's length, up to 63.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = pieces.flatten().dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, distinct), np.uint64, len(distinct))
    hashes = pd.util.hash_array(distinct, categorize=False).astype(np.uint64) if len(distinct) else np.zeros(0, np.uint64)
    hashes = hashes & ~np.uint64(63) | np.minimum(lengths, np.uint64(63))
    filled = (lengths > 0)[codes]
    offsets = pieces.offsets.to_numpy()
    ends = np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]]
    return hashes[codes][filled], ends.astype(np.int64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every window of ``width`` numbers."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done = None, 0
    span, scale, size = words * _MIX, _MIX, 1  # windows of 1, 2, 4, ... numbers; those in the width's binary form are put together
    while True:
        if width & size:
            total = span[:n] if total is None else total * scale + span[done : done + n]
            done += size
        if done == width:
            return scramble(total)
        span = span[:-size] * scale + span[size:]
        scale, size = np.uint64(int(scale) ** 2 % 2**64), size * 2


def text_slices(batch: pa.RecordBatch, column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``size`` bytes of text each, so that a task's memory does not depend on the rows in a batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
