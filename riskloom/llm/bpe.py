"""Byte-pair encoding of whole texts and back, with tree concatenation for long unsplit text.

Words are encoded once each (see ``encoder``). A word too long for that, such
as a text without any spaces, is cut into halves, quarters and so on; the
pieces are encoded in parallel, and neighbours are joined up the tree. Around
each join a window of text is encoded again, and grows until it agrees with
the left piece on one side and with the right piece on the other: tokens equal
in id and position. A byte-pair encoding is fixed by its neighbouring token
pairs, so a splice between agreeing tokens equals the encoding of the whole.

Defined cases: NULL and empty texts have no ids and decode to an empty text;
special tokens written out in a text get their own ids, as the tokenizer does
by default. Repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.encoder import load_tokenizer, worker_encoder
from riskloom.sources.tables import read_table

LEAF_CHARS = 2048
FIRST_WINDOW = 64
#: So many tokens in a row must agree on either side of a join.
AGREEING = 4

Token = tuple[int, int, int]


def _tokens(encoding, offset: int) -> list[Token]:
    return [(i, a + offset, b + offset) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _agreement(left: list[Token], right: list[Token]) -> tuple[int, int] | None:
    """Where ``AGREEING`` tokens in a row are equal in both lists: their first positions."""
    places: dict[Token, int] = {}
    for i, token in enumerate(right):
        places.setdefault(token, i)
    for i in range(len(left) - AGREEING + 1):
        j = places.get(left[i])
        if j is not None and left[i : i + AGREEING] == right[j : j + AGREEING]:
            return i, j
    return None


def _from(tokens: list[Token], position: int) -> int:
    """Index of the first token that starts at or after ``position``."""
    low, high = 0, len(tokens)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if tokens[middle][1] < position else (low, middle)
    return low


def join_encodings(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
    """The tokens of ``text[start:end]`` from those of ``text[start:cut]`` and ``text[cut:end]``."""
    reach = FIRST_WINDOW
    while True:
        low, high = max(start, cut - reach), min(end, cut + reach)
        window = _tokens(tokenizer.encode(text[low:high], add_special_tokens=False), low)
        near, far = _from(left, low), _from(right, high)
        middle = _from(window, cut)
        head, tail = (left[:near], 0) if low == start else (None, 0)
        if head is None and (found := _agreement(left[near:], window[:middle])):
            head, tail = left[: near + found[0] + 1], found[1] + 1
        rest, until = (right[far:], len(window)) if high == end else (None, 0)
        if rest is None and (found := _agreement(window[middle:], right[:far])):
            rest, until = right[found[1] :], middle + found[0]
        if head is not None and rest is not None:
            return head + window[tail:until] + rest
        reach *= 2


def encode_tree(tokenizer: Tokenizer, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of a long text: leaves encoded in parallel, then joined pair by pair up the tree."""
    cuts = [*range(0, len(text), leaf), len(text)]
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    nodes = [(a, b, _tokens(e, a)) for a, b, e in zip(cuts, cuts[1:], leaves)]
    while len(nodes) > 1:
        pairs = zip(nodes[::2], nodes[1::2])
        joined = [(a, d, join_encodings(tokenizer, text, left, right, a, b, d)) for (a, b, left), (_, d, right) in pairs]
        nodes = joined + nodes[len(joined) * 2 :]
    return [i for i, _, _ in nodes[0][2]] if nodes else []


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` from ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_text(text: str | Column, tokenizer: str) -> Column:
    """Array column with the ids of a text column; ``tokenizer`` is the tokenizer's JSON."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = worker_encoder(tokenizer, encode_tree).encode(texts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    return encode(text)


@cache
def _decoding(tokenizer: str) -> tuple[Tokenizer, pa.Array]:
    """The tokenizer and the text of each of its ids, loaded once per worker."""
    coder = load_tokenizer(tokenizer)
    texts = {i: t for t, i in coder.get_vocab(with_added_tokens=True).items()}
    return coder, pa.array([texts.get(i) for i in range(max(texts) + 1)], pa.large_string())


def decode_ids(ids: str | Column, tokenizer: str) -> Column:
    """Text column from an array column of ids, special tokens included.

    A tokenizer without a decoder puts a space between tokens; that is done with array operations.
    """

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        coder, texts = _decoding(tokenizer)
        if coder.decoder is not None:
            return pa.array(coder.decode_batch([row or [] for row in arrays.to_pylist()], skip_special_tokens=False), pa.string())
        sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, texts.take(arrays.flatten())), pa.scalar(" ", pa.large_string())).cast(pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, replacing a column of that name."""
    return docs.withColumn("token_ids", encode_text(text, tokenizer))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = tokenizer_json("word_bpe_49k.json", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer).select("doc_id", "token_ids", decode_ids("token_ids", tokenizer).alias("decoded"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
