"""Mixing sources to target weights without sorting: nested hash-threshold histograms.

Every document has a fixed pseudo-random hash. A source whose target is ``q``
times its size plus a rest takes each document ``q`` times, and once more
where the hash lies below the source's threshold. The threshold is found from
histograms: words are summed by source and hash bucket, the bucket in which
the running sum crosses the rest is split into finer buckets, and so on until
it holds a single hash. Each step is one partially aggregated sum; no
document is ever sorted, and reruns take the same documents.

Defined cases: NULL or empty text has size 0; documents without a source form
a source of their own, weighted last; rows that repeat key and text share one
hash and are taken or left together; an empty table gives an empty mix.
Existing columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Each histogram splits the boundary bucket into this many bits' worth of finer buckets.
LEVEL_BITS = 12
HASH_BITS = 60
#: Up to this many sources, their thresholds are broadcast (under 10 MB); beyond it they are joined by source.
BROADCAST_SOURCES = 50_000


@dataclass(frozen=True)
class SourceTarget:
    source: str | None
    size: int
    target: float

    @property
    def full_copies(self) -> int:
        return int(self.target // self.size) if self.size else 0

    @property
    def rest(self) -> float:
        return self.target - self.full_copies * self.size


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def document_hash(key: str, text: str) -> Column:
    """A fixed pseudo-random number of ``HASH_BITS`` bits per document."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 64 - HASH_BITS)


def share_out(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float], share: float, max_repeats: float) -> list[SourceTarget]:
    """Targets by weight, none above ``max_repeats`` times its source; what is cut off is shared among the others by weight."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = [float(weights[i % len(weights)]) for i in range(len(ordered))]
    left = share * sum(n for _, n in ordered)
    target: dict[int, float] = {}
    free = set(range(len(ordered)))
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * unit > max_repeats * ordered[i][1]}
        if not full:
            target.update({i: weight[i] * unit for i in free})
            break
        for i in full:
            target[i] = float(max_repeats * ordered[i][1])
            left -= target[i]
        free -= full
    return [SourceTarget(name, int(n), target[i]) for i, (name, n) in enumerate(ordered)]


def _boundaries(sized: DataFrame, state: list[tuple], shift: int) -> list[tuple]:
    """One histogram level: for each source the bucket where the running sum crosses its rest.

    ``state`` rows are (source, prefix, before, rest): the bucket found so far
    and the words below it.
    """
    spark = sized.sparkSession
    open_ = spark.createDataFrame(state, "s string, prefix bigint, before bigint, rest double")
    open_ = F.broadcast(open_) if len(state) <= BROADCAST_SOURCES else open_
    bucket = F.shiftright("h", shift)
    found = sized.select(F.col("source"), F.col("size"), F.col("h"), bucket.alias("bucket")).join(
        open_, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("h", shift + LEVEL_BITS) == F.col("prefix"))
    )
    sums = found.groupBy("s", "bucket").agg(
        F.sum("size").alias("words"), F.min("h").alias("low"), F.max("h").alias("high"), F.first("before").alias("before"), F.first("rest").alias("rest")
    )
    by_source = Window.partitionBy("s").orderBy("bucket")
    running = sums.withColumn("upto", F.col("before") + F.sum("words").over(by_source))
    crossing = running.where(F.col("upto") >= F.col("rest")).groupBy("s").agg(F.min_by(F.struct("bucket", "words", "low", "high", "upto", "rest"), "bucket").alias("b"))
    return [(r.s, r.b.bucket, r.b.upto - r.b.words, r.b.rest, r.b.words, r.b.low, r.b.high) for r in crossing.collect()]


def hash_thresholds(sized: DataFrame, targets: list[SourceTarget]) -> dict[str | None, int]:
    """Per source, the hash below which documents are taken once more, so that their words come nearest to the rest.

    ``sized`` has the columns source, size and h. The driver sees one row per source and level.
    """
    thresholds = {t.source: 0 for t in targets}
    state = [(t.source, 0, 0, t.rest) for t in targets if t.rest > 0]
    shift = HASH_BITS - LEVEL_BITS
    while state:
        still_open = []
        for source, bucket, before, rest, words, low, high in _boundaries(sized, state, shift):
            if low == high:
                thresholds[source] = high + 1 if rest - before >= words / 2 else high
            else:
                still_open.append((source, bucket, before, rest))
        state, shift = still_open, shift - LEVEL_BITS
    return thresholds


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with how often the mix takes each row.

    Sources in code-point order weigh ``weights`` in turn and share ``share``
    of all words. Added columns: ``size`` (words), ``source_size``, ``target``
    (words wanted from the row's source), ``copies`` (0 to ``max_repeats``)
    and ``taken`` (words taken, repeats counted).
    """
    spark = docs.sparkSession
    sized = write_table(
        docs.select(F.col(source).cast("string").alias("source"), word_count(text).alias("size"), document_hash(key, text).alias("h")),
        f"{run_dir(spark, 'mixing')}/sizes",
    )
    sizes = [(r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    targets = share_out(sizes, weights, share, max_repeats)
    thresholds = hash_thresholds(sized, targets)
    plan = spark.createDataFrame(
        [(t.source, t.size, t.target, t.full_copies, thresholds[t.source]) for t in targets],
        "_mix_source string, _mix_size bigint, _mix_target double, _mix_full int, _mix_below bigint",
    )
    plan = F.broadcast(plan) if len(targets) <= BROADCAST_SOURCES else plan
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies", "taken") or c in (key, source, text)]
    copies = F.col("_mix_full") + F.when(document_hash(key, text) < F.col("_mix_below"), 1).otherwise(0)
    return docs.join(plan, F.col(source).cast("string").eqNullSafe(F.col("_mix_source"))).select(
        *[F.col(f"`{c}`") for c in kept],
        word_count(text).alias("size"),
        F.col("_mix_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        copies.alias("copies"),
        (word_count(text) * copies).alias("taken"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), **options)
    return mixed.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 5:2:1 mix of the documents' sources takes each document: one row per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
