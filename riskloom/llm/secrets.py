"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags every token of a text as the beginning of a secret, its inside,
or outside, from its shape, the words and signs around it and the kind of file
(see :mod:`tag_field`). It is trained on a bounded sample of documents whose
tags come from the patterns. As patterns only know some forms of secrets, each
is shown in further ones: of letters only, of digits only, and in groups with
spaces between.

Defined cases: NULL and empty texts have no spans; repeated rows get the same
spans; positions count code points, ends are exclusive. Spans of the field
that lie within a pattern's span are left out. Whole texts are read.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tag_field import BEGIN, INSIDE, NOTHING, OUTSIDE, TagModel, Tokens, file_kind, tokenize, train
from riskloom.llm.words import text_slices
from riskloom.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")

#: Characters in a stretch of text for training.
STRETCH = 200
#: Of stretches without secrets, those with a word of at least 8 characters with digits are all trained on, of the others one in so many, counting as many.
PLAIN = 20
HARD = re.compile(r"(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{8,}")

#: Texts are tagged in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1 << 18

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start and then kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def value_spans(text: str) -> list[tuple[int, int]]:
    """The secrets themselves that the patterns find, without the names they are assigned to."""
    spans = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(a, b) for a, b, kind in pattern_spans(text) if kind != "assign"]
    return [s for i, s in enumerate(sorted(spans)) if not any(a <= s[0] < b for a, b in sorted(spans)[:i])]


def label(tokens: Tokens, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    """Tags of ``tokens`` from the secrets of each text: the first token of a secret begins it, further ones lie inside."""
    tags, first = np.full(len(tokens.text), OUTSIDE), np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for text, found in enumerate(spans):
        part = slice(first[text], first[text + 1])
        for start, end in found:
            inside = part.start + np.flatnonzero((tokens.start[part] < end) & (tokens.end[part] > start))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    return tags


def stretches(text: str, draw: random.Random) -> Iterator[tuple[str, list[tuple[int, int]], int]]:
    """Parts of a text to train on: the part, its secrets and its importance."""
    secrets, start = value_spans(text), 0
    while start < len(text):
        end = max([start + STRETCH, *(b + 20 for a, b in secrets if start <= a < start + STRETCH)])  # secrets are not cut
        part = text[start:end]
        found = [(a - start, b - start) for a, b in secrets if start <= a and b <= end]
        if len(part) > 10 * STRETCH:
            pass  # one secret of thousands of characters teaches nothing about others
        elif found or HARD.search(part):
            yield part, found, 1
        elif not draw.randrange(PLAIN):
            yield part, [], PLAIN
        start = end


def other_forms(text: str, span: tuple[int, int]) -> list[tuple[str, list[tuple[int, int]]]]:
    """The text with its secret in forms that the patterns do not describe."""
    start, end = span
    value = text[start:end]
    letters = "".join(chr(97 + ord(c) % 26) if c.isdigit() else c for c in value if c.isalnum())
    digits = "".join(str(ord(c) % 10) for c in value if c.isalnum())[:12]
    groups = " ".join(value[i : i + 5] for i in range(0, len(value), 5))
    return [(text[:start] + v + text[end:], [(start, start + len(v))]) for v in (letters, digits, groups)]


def fit_secret_model(docs: DataFrame, text: str = "text", sample_docs: int = 5000, sample_stretches: int = 1500) -> TagModel:
    """Train the field on about ``sample_docs`` documents of ``docs``, and on at most ``sample_stretches`` parts of them."""
    total = docs.count()
    if not total:
        return NOTHING

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = random.Random(1)
        for batch in batches:
            rows = [(part, [list(s) for s in found], weight, *file_kind(value)) for value in batch.column(0).to_pylist() if value for part, found, weight in stretches(value, draw)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PART.types)], schema=PART)

    sample = docs.select(text).sample(min(1.0, sample_docs / total), seed=1)
    rows = sample.mapInArrow(parts_of, "part string, secrets array<array<bigint>>, weight bigint, assignments bigint, code bigint")
    rows = rows.orderBy(F.size("secrets") == 0).limit(sample_stretches).collect()  # those with secrets first
    return train_on([(r.part, [tuple(s) for s in r.secrets], r.weight, (r.assignments, r.code)) for r in rows])


PART = pa.schema([("part", pa.string()), ("secrets", pa.list_(pa.list_(pa.int64()))), ("weight", pa.int64()), ("assignments", pa.int64()), ("code", pa.int64())])


def train_on(parts: list[tuple[str, list[tuple[int, int]], int, tuple[int, int]]]) -> TagModel:
    """Train on parts of texts (text, secrets, importance, kind of file), each secret also in its other forms."""
    parts = parts + [(text, spans, weight, kind) for part, found, weight, kind in parts if len(found) == 1 for text, spans in other_forms(part, found[0])]
    if not parts:
        return NOTHING
    tokens = tokenize([p[0] for p in parts], [p[3] for p in parts])
    return train(tokens, label(tokens, [p[1] for p in parts]), np.array([p[2] for p in parts], float))


def secret_spans(texts: list[str], model: TagModel) -> list[list[Span]]:
    """All spans of each text: those of the patterns, and the field's where no pattern matches."""
    found = [pattern_spans(text) for text in texts]
    patterns = [list(spans) for spans in found]
    tokens = tokenize(texts)
    tags = model.tag(tokens)
    begins = np.flatnonzero(tags == BEGIN)
    after = np.append(np.flatnonzero(tags != INSIDE), len(tags))
    ends = after[np.searchsorted(after, begins, "right")] - 1  # the last token before one that is not inside
    for i, start, end in zip(tokens.text[begins].tolist(), tokens.start[begins].tolist(), tokens.end[ends].tolist()):
        if not any(a <= start and end <= b for a, b, _ in patterns[i]):
            found[i].append((start, end, "model"))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def _in_slices(texts: pa.Array, model: TagModel) -> Iterator[tuple[list[str | None], list[list[Span]]]]:
    """The texts of one slice after the other, and their spans."""
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, SLICE_BYTES):
        values = part.column(0).to_pylist()
        yield values, secret_spans([v or "" for v in values], model)


def find_secrets(text: str | Column, model: TagModel) -> Column:
    """Array column of the spans in a text column: ``start``, ``end`` and ``kind``."""

    @F.arrow_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("start", "end", "kind"), s)) for s in spans] for _, found in _in_slices(texts, model) for spans in found]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return find(text)


def _mask(text: str | None, spans: list[Span], mark: str) -> str | None:
    parts, position = [], 0
    for start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], mark]
        position = max(position, end)
    return text if not parts else "".join(parts) + text[position:]


def redact(text: str | Column, model: TagModel, mark: str = "[secret]") -> Column:
    """The text column with every found span replaced by ``mark``; overlapping spans share one."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        # the slices' texts are kept in Arrow arrays, not as Python strings
        parts = [pa.array([_mask(v, spans, mark) for v, spans in zip(values, found)], pa.string()) for values, found in _in_slices(texts, model)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    return clean(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets found in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets("text", fit_secret_model(docs)).alias("found"))
    by_pattern = F.filter("found", lambda s: s.kind != "model")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
