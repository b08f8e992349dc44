"""Exact tokenizer encoding that runs the tokenizer once per distinct word.

The supported tokenizers never form a token across the boundary between a
character that is not white space and a following space. A slice of texts is
therefore cut before such spaces, each distinct piece is encoded once, and the
ids are put together with array operations; the pieces stay in Arrow arrays
throughout. A worker remembers frequent pieces only. Texts in which white space
precedes a space are encoded whole, as that boundary could fall inside a token.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space before a space: such texts are not cut into words.
DOUBLE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
#: Words a worker remembers at most, and how often a slice must hold a word for that.
MEMORY_WORDS, FREQUENT = 50_000, 4
#: Texts are encoded in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 8 << 20
#: New words are encoded so many at a time.
JOINED_WORDS = 200
#: Symbols that can stand between words; the first one is taken that is a token of its own.
MARKS = (" §", " ©", " |", " #")
#: A piece that starts with a space and ends without white space.
INNER_WORD = r"(?s)^ .*[^\s\x0b\x1c-\x1f\x{85}\p{Z}]$"
LEADING_SPACE, NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())

_workers: dict[str, "WordEncoder"] = {}


def load_tokenizer(data: str) -> Tokenizer:
    """The tokenizer in the JSON text ``data``, without truncation or padding."""
    tokenizer = Tokenizer.from_str(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes whole texts; ``encode_long`` takes over for words longer than ``long_word`` characters."""

    def __init__(self, data: str, encode_long: Callable[[Tokenizer, str], list[int]] | None = None, long_word: int = 4096):
        self.tokenizer = load_tokenizer(data)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.separator_id, self.separator = special[0]
        marks = [(i.ids[0], m) for m in MARKS if len(i := self.tokenizer.encode(m, add_special_tokens=False)) == 1]
        self.mark_id, self.mark = marks[0] if marks else special[0]
        self.encode_long, self.long_word = encode_long, long_word
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _encode_whole(self, text: str) -> list[int]:
        if self.encode_long and len(text) > self.long_word:
            return self.encode_long(self.tokenizer, text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_joined(self, words: pa.Array, separator: str, separator_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, and how many each has, from texts in which ``separator`` follows every word."""
        offsets = np.append(np.arange(0, len(words), JOINED_WORDS), len(words)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words), pa.scalar(separator, words.type)).to_pylist()
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a, b, text in zip(offsets, offsets[1:], texts):
            # encode_batch_fast leaves out the tokens' places in the text
            found = np.array(self.tokenizer.encode_batch_fast([text + separator], add_special_tokens=False)[0].ids, np.int32)
            cuts = np.flatnonzero(found == separator_id)
            if len(cuts) == b - a:
                ids.append(found[found != separator_id])
                sizes.append(np.diff(cuts, prepend=-1) - 1)
            else:  # a word holds the separator's id itself
                each = [self._encode_whole(w) for w in words[a:b].to_pylist()]
                ids.append(np.array([i for part in each for i in part], np.int32))
                sizes.append(np.array([len(part) for part in each]))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct ``words``, how many each has, and the order in which they come.

        A symbol stands between words that start with a space and end without
        white space, as neighbours in a text do; the others are kept apart by a
        special token, which takes the tokenizer longer.
        """
        long = pc.greater(pc.binary_length(words), self.long_word).to_numpy(zero_copy_only=False)
        inner = pc.match_substring_regex(words, INNER_WORD).to_numpy(zero_copy_only=False)
        ids, sizes, order = [], [], []
        for chosen, separator, separator_id in ((inner & ~long, self.mark, self.mark_id), (~inner & ~long, self.separator, self.separator_id)):
            order.append(np.flatnonzero(chosen))
            found, counts = self._encode_joined(words.take(pa.array(order[-1])), separator, separator_id)
            ids.append(found)
            sizes.append(counts)
        order.append(np.flatnonzero(long))
        for word in words.take(pa.array(order[-1])).to_pylist():
            ids.append(np.array(self._encode_whole(word), np.int32))
            sizes.append(np.array([len(ids[-1])]))
        return np.concatenate(ids), np.concatenate(sizes), np.concatenate(order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and the end of each text in them (a leading 0 included). NULL is empty.

        Besides the texts and their ids, a worker holds one slice at a time.
        """
        slices = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        ids, ends = bytearray(), [np.zeros(1, np.int64)]
        for a, b in zip(cuts, cuts[1:]):
            found, until = self._encode_slice(pc.fill_null(texts.slice(a, b - a).cast(pa.large_string()), ""))
            ends.append(until[1:] + len(ids) // found.itemsize)
            ids += found.data
            del found
            pa.default_memory_pool().release_unused()
        return np.frombuffer(ids, np.int32), np.concatenate(ends)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.invert(pc.match_substring_regex(texts, DOUBLE_SPACE))
        pieces = pc.split_pattern(pc.if_else(cut, texts, ""), " ")
        bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        del pieces
        codes, distinct = np.array(coded.indices), coded.dictionary
        del coded
        # a text's first piece has no space before it, all others have
        starting, lead_codes = np.unique(codes[bounds[:-1]], return_inverse=True)
        codes[bounds[:-1]] = len(distinct) + lead_codes
        words = pa.concat_arrays([pc.binary_join_element_wise(LEADING_SPACE, distinct, NOTHING), distinct.take(pa.array(starting))])
        used = np.bincount(codes, minlength=len(words))

        numbers = np.array(pc.fill_null(pc.index_in(words, value_set=self.known), -1))
        new = np.flatnonzero((numbers < 0) & (used > 0))
        found, sizes, order = self._encode_words(words.take(pa.array(new)))
        new = new[order]
        numbers[new] = len(self.known) + np.arange(len(new))
        encoded = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(found))
        placed = pa.concat_arrays([self.ids, encoded]).take(pa.array(numbers[codes]))
        ids, text_ends = placed.values.to_numpy(), placed.offsets.to_numpy()[bounds].astype(np.int64)
        if len(self.known) < MEMORY_WORDS:
            kept = np.flatnonzero(used[new] >= FREQUENT)[: MEMORY_WORDS - len(self.known)]
            self.known = pa.concat_arrays([self.known, words.take(pa.array(new[kept]))])
            self.ids = pa.concat_arrays([self.ids, encoded.take(pa.array(kept))])
        whole = np.flatnonzero(~cut.to_numpy(zero_copy_only=False))
        if len(whole):
            ids, text_ends = self._insert_whole(ids, text_ends, texts, whole)
        return ids, text_ends

    def _insert_whole(self, ids: np.ndarray, ends: np.ndarray, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, sizes, at = [], np.diff(ends), 0
        for i in whole.tolist():
            found = np.array(self._encode_whole(texts[i].as_py()), np.int32)
            parts += [ids[ends[at] : ends[i]], found]
            sizes[i], at = len(found), i + 1
        return np.concatenate([*parts, ids[ends[at] :]]), np.concatenate([[0], np.cumsum(sizes)])


def worker_encoder(data: str, encode_long: Callable[[Tokenizer, str], list[int]] | None = None) -> WordEncoder:
    """This Python worker's encoder for the tokenizer ``data``; its memory of words outlives single batches and tasks."""
    name = f"{hash(data)}:{getattr(encode_long, '__name__', '')}"
    if name not in _workers:
        _workers[name] = WordEncoder(data, encode_long)
    return _workers[name]
