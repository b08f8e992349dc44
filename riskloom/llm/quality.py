"""Quality rules as a short-circuit cascade: the rules that reject most per second run first.

Each rule looks at one document and says whether to reject it. On a sample,
every rule is timed and its rejections counted; the rules then run in order of
rejections per second, and a document leaves the cascade at its first
rejection. The order changes only the cost: a document is kept if no rule
rejects it, whatever the order.

Measures a rule needs (words, repeated windows, ...) are computed on first use
and shared by the rules that follow. Defined cases: NULL and empty texts have
no words and are rejected as too short; repeated rows get the same verdict; an
empty table gives an empty result. Whole texts are read, however long.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: A passage counts as repeated from this many words on.
REPEAT_WINDOW = 8


class TextFacts:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines with at least one word."""
        return [line for line in self.text.split("\n") if WORD.search(line)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of ``REPEAT_WINDOW`` words that occurs at least twice.

        Windows are numbered by doubling: equal pairs of equal halves get equal
        numbers, so the comparison is exact.
        """
        n = self.n_words - REPEAT_WINDOW + 1
        if n < 2:
            return 0
        number: dict[str, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, self.n_words)
        if len(number) == self.n_words:
            return 0
        width = 1
        while width < REPEAT_WINDOW:
            pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
            ids = np.unique(pairs, return_inverse=True)[1]
            width *= 2
        starts = np.bincount(ids)[ids] > 1
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[:n] += starts
        edges[REPEAT_WINDOW:] -= starts
        return int(np.count_nonzero(np.cumsum(edges)))

    @cached_property
    def n_alphabetic(self) -> int:
        """Words with a letter; for speed, words of letters only are told apart first."""
        return sum(1 for w in self.words if w.isalpha() or any(map(str.isalpha, w)))

    @cached_property
    def n_shouted(self) -> int:
        """Words of two or more letters written in capitals."""
        return sum(1 for w in self.words if w.isupper() and len(w) > 1)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


TOO_SHORT = Rule("too_short", lambda t: t.n_words < 20)
REPEATED_PASSAGES = Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words)

#: The production rules. Thresholds follow common published heuristics for web text.
RULES: tuple[Rule, ...] = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("few_alphabetic_words", lambda t: 10 * t.n_alphabetic < 8 * t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
    Rule("shouting", lambda t: 2 * t.n_shouted > t.n_words),
)

#: Measures a verdict can report, by output column.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_docs: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second, measured on about ``sample_docs`` documents."""
    total = docs.count()
    if not total:
        return list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for i, rule in enumerate(rules):
                    facts, began = TextFacts(value), time.perf_counter()
                    hits[i] += rule.rejects(facts)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "spent": spent, "hits": hits})

    sample = docs.select(text).sample(min(1.0, sample_docs / total), seed=1)
    costs = sample.mapInArrow(measure, "rule bigint, spent double, hits bigint").groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("hits").alias("hits"))
    gain = {r.rule: r.hits / max(r.spent, 1e-9) for r in costs.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


def verdict(rules: Sequence[Rule], text: str = "text", measures: Sequence[str] = ()) -> Column:
    """A struct column: the asked measures and ``kept``, false at the first rule that rejects the text."""
    rules, measures = tuple(rules), tuple(measures)
    fields = "".join(f"{m}:bigint," for m in measures)

    @F.arrow_udf(f"struct<{fields}kept:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in measures]
        kept = []
        for value in texts:
            facts = TextFacts(value.as_py())
            kept.append(not any(rule.rejects(facts) for rule in rules))
            for column, measure in zip(columns, measures):
                column.append(getattr(facts, measure))
        arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(kept, pa.bool_())]
        return pa.StructArray.from_arrays(arrays, [*measures, "kept"])

    return judge(F.col(text))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    return docs.where(verdict(cascade_order(docs, rules, text), text).getField("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality cascade for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = docs.select("doc_id", verdict(cascade_order(docs), measures=MEASURES).alias("v")).select("doc_id", "v.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))
