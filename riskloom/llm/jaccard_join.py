"""Documents that share most of their word 5-grams: a MinHash LSH forest and exact verification.

Every distinct text gets a MinHash signature, cut into the paths of several
prefix tries (the forest). Each trie is sorted and cut into the subtrees below
the shortest prefix worth matching. In a subtree, texts are matched at full
depth first, then at prefixes one value shorter at a time. A text stops once it
has found a neighbour so similar that the forest retrieves such pairs with the
target recall at that depth; a text without one goes on to the shortest prefix,
where even a pair at the similarity threshold is found with that recall. Texts
that have stopped are still found by those that go on.

Retrieved texts whose signatures agree are tied together in clusters, and
within a cluster the exact Jaccard similarity of every pair is computed. Only
the texts of clusters are read again for that.

Equal texts are one class from the start and are never compared with each
other. Clusters of any size are compared in blocks; only a count and a tie per
text leave a task, never the pairs.

Defined cases: texts of one to four words have one shingle, the whole text;
NULL, empty and blank texts link with nothing; repeated rows belong to one
class; an empty table gives an empty result. Whole texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.groups import LINK_SCHEMA, connected_components, link_summary, map_units, pair_units
from riskloom.llm.membership import mark_possible
from riskloom.llm.words import scramble, text_slices, window_hashes, word_hashes
from riskloom.operators.lookup import is_frequent, lookup
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

SHINGLE_WORDS = 5
TREES, DEPTH = 16, 8
#: Recall wanted of the forest for pairs exactly at the threshold.
RECALL = 0.998
#: Signatures estimate similarity with a standard error of about 0.035; candidates may fall this far below the threshold.
SLACK = 0.16
BLOCK_ROWS = 512
#: Shingles held by at least two texts are compared this many at a time.
CHUNK = 4096

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64)


def expected_recall(similarity: float, depth: int) -> float:
    """Share of the pairs of this similarity that agree in a prefix of ``depth`` values in at least one trie."""
    return 1 - (1 - similarity**depth) ** TREES


def prefix_depth(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix with which pairs of this similarity are found with the target recall."""
    return next((depth for depth in range(DEPTH, 1, -1) if expected_recall(similarity, depth) >= recall), 1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's word hashes."""
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.zeros(0, np.uint64)


def signature(grams: np.ndarray) -> bytes:
    """The smallest value of each hash function over the shingles, 16 bits each."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        least = np.minimum(least, (grams[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return scramble(least).astype(np.uint16).tobytes()


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document ``doc, text_hash, words_hash, signature``; texts without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 2)):
            words, ends = word_hashes(batch.column(2))
            bounds = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            kept = batch.take(pa.array([i for i, _, _ in bounds], pa.int64()))
            whole = [int(window_hashes(words[a:b], 1).sum() ^ scramble((words[a:b] * np.arange(1, 2 * (b - a), 2, dtype=np.uint64)).sum(keepdims=True))[0]) for _, a, b in bounds]
            signs = [signature(shingles(words[a:b])) for _, a, b in bounds]
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array(signs, pa.binary())],
                ["doc", "text_hash", "words_hash", "signature"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc bigint, text_hash bigint, words_hash bigint, signature binary")


def match_subtree(paths: np.ndarray, signs: np.ndarray, shortest: int, least: float, recall: float = RECALL) -> np.ndarray:
    """For texts whose ``paths`` in one trie share the first ``shortest`` values: the smallest text each is tied to.

    ``signs`` are the whole signatures, of which at least ``least`` values must agree.
    """
    n, length = len(paths), signs.shape[1]
    order = np.lexsort(paths.T[::-1])
    paths, signs = paths[order], signs[order]
    unlike = paths[1:] != paths[:-1]
    shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), DEPTH)  # values that neighbours in the sorted trie have in common
    roots, searching = order.copy(), np.ones(n, bool)
    for depth in sorted({int(d) for d in shared if d >= shortest}, reverse=True):
        # the texts below one node, and below which of its children each lies: only children are new to each other
        node, child = (np.concatenate([[0], np.cumsum(shared < d)]) for d in (depth, depth + 1))
        if depth == DEPTH:
            child = np.arange(n)
        starts, ends = np.searchsorted(node, node), np.searchsorted(node, node, "right")
        for i in np.flatnonzero(searching & (ends - starts > 1)).tolist():
            others = slice(starts[i], ends[i])
            new = starts[i] + np.flatnonzero((child[others] != child[i]) & (roots[others] != roots[i]))
            agree = (signs[new] == signs[i]).sum(axis=1)
            alike, agree = new[agree >= least], agree[agree >= least]
            if len(alike):
                joined = np.isin(roots, np.append(roots[alike], roots[i]))
                roots[joined] = roots[joined].min()
                enough = np.array([expected_recall(a / length, depth) >= recall for a in agree])
                searching[alike[enough]] = False
                searching[i] = not enough.any()
    found = np.empty(n, np.int64)
    found[order] = roots
    return found


def clusters_of(classes: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Clusters ``cls, cluster`` of classes whose paths meet in the forest and whose signatures agree."""
    shortest = prefix_depth(similarity)
    step = DEPTH * 2
    subtree = lambda t: F.struct(F.xxhash64(t, F.substring("signature", t * step + 1, F.lit(shortest * 2))).alias("subtree"), t.alias("trie"))
    leaves = classes.select("cls", F.inline(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), subtree)))
    shared = write_table(leaves.groupBy("subtree").count().where("count > 1").select("subtree"), f"{folder}/subtrees")
    met = leaves.join(shared, "subtree", "left_semi").join(classes.select("cls", "signature"), "cls")
    met = write_table(met.select("subtree", "trie", "cls", "signature"), f"{folder}/met")
    least = (similarity - SLACK) * TREES * DEPTH

    def tie(unit: pa.Table, crossed: bool) -> pa.Table | None:
        unit = unit.sort_by("cls")
        ids, trie = unit.column("cls").to_numpy(), unit.column("trie")[0].as_py()
        signs = np.frombuffer(b"".join(unit.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
        roots = match_subtree(signs[:, trie * DEPTH : (trie + 1) * DEPTH], signs, shortest, least)
        tied = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[tied], "b": ids[roots[tied]]})

    edges = write_table(map_units(pair_units(met, "subtree", "cls", BLOCK_ROWS), tie, "a bigint, b bigint"), f"{folder}/ties")
    return connected_components(edges, f"{folder}/clusters").select(F.col("node").alias("cls"), F.col("component").alias("cluster"))


def _jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all pairs of shingle sets."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]
    rows, common = rows[common >= 0], common[common >= 0]
    order = np.argsort(common, kind="stable")
    rows, common = rows[order], common[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common[-1]) + 1 if len(common) else 0, CHUNK):
        a, b = np.searchsorted(common, [first, first + CHUNK])
        holds = np.zeros((len(sets), min(CHUNK, int(common[-1]) + 1 - first)), np.float32)
        holds[rows[a:b], common[a:b] - first] = 1
        both += holds @ holds.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def verified_links(members: DataFrame, listed: DataFrame, similarity: float) -> DataFrame:
    """Links within clusters by exact similarity; ``members`` has cluster, cls, copies and text, ``listed`` the same rows without text."""

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 3)):
            words, ends = word_hashes(batch.column(3))
            grams = [shingles(words[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(grams, pa.binary())], ["cluster", "cls", "copies", "shingles"])

    def verify(unit: pa.Table, crossed: bool) -> pa.Table | None:
        ids, first = np.unique(unit.column("cls").to_numpy(), return_index=True)
        unit = unit.take(pa.array(first))
        linked = _jaccard([np.frombuffer(s, np.uint64) for s in unit.column("shingles").to_pylist()]) >= similarity - 1e-6
        np.fill_diagonal(linked, False)
        if crossed:
            own = unit.column("unit_own").to_numpy()
            linked &= own[:, None] != own[None, :]
        return link_summary(ids, unit.column("copies").to_numpy(), linked)

    grams = members.select("cluster", "cls", "copies", "text").mapInArrow(with_shingles, "cluster bigint, cls bigint, copies bigint, shingles binary")
    return map_units(pair_units(grams, "cluster", "cls", BLOCK_ROWS, listed), verify, LINK_SCHEMA)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_links, class_id, kept``.

    ``n_links`` counts the other documents with at least this Jaccard
    similarity, copies included; ``class_id`` is the smallest key reachable
    over links; ``kept`` marks the document that stands for its class.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    sketches = write_table(sketch(docs, key, text), f"{folder}/sketches")
    first = F.min(F.struct(F.coalesce("doc", F.lit(2**63 - 1)).alias("order"), "doc", "text_hash", "signature"))
    classes = sketches.groupBy("words_hash").agg(first.alias("first"), F.count("*").alias("copies"))
    classes = write_table(classes.select(F.monotonically_increasing_id().alias("cls"), "words_hash", "copies", "first.*"), f"{folder}/classes")

    clusters = clusters_of(classes, similarity, folder)
    row = F.xxhash64("doc", "text_hash").alias("hash")
    clustered = write_table(clusters.join(classes, "cls").select("cluster", "cls", "copies", "doc", row), f"{folder}/clustered")
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).withColumn("row_hash", F.xxhash64("id", F.xxhash64("text")))
    texts = mark_possible(texts, "row_hash", clustered, "hash").where("possible")  # most texts are in no cluster and stay out of the join
    members = texts.join(clustered, F.col("id").eqNullSafe(F.col("doc")) & (F.col("row_hash") == F.col("hash")))
    links = write_table(verified_links(members, clustered, similarity), f"{folder}/links")

    components = connected_components(links.select(F.col("member").alias("a"), F.col("root").alias("b")), f"{folder}/components")
    named = write_table(components.join(classes.select("cls", "order"), F.col("node") == F.col("cls")).select("node", "component", "order"), f"{folder}/named")
    smallest = named.groupBy("component").agg(F.min("order").alias("smallest"))
    counted = links.groupBy("member").agg(F.sum("links").alias("links"))
    found = write_table(
        classes.select("cls", "words_hash", "copies", "order")
        .join(named.select("node", "component"), F.col("cls") == F.col("node"), "left")
        .join(smallest, "component", "left")
        .join(counted, F.col("cls") == F.col("member"), "left")
        .select("words_hash", is_frequent("copies", F.lit(sketches.count())).alias("frequent"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("smallest", "order").alias("smallest")),
        f"{folder}/found",
    )
    linked = lookup(sketches.select("doc", "text_hash", "words_hash"), found, ["words_hash"], "frequent").select("doc", "text_hash", "n_links", F.nullif("smallest", F.lit(2**63 - 1)).alias("class_id"))
    alone = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    rows = linked.unionByName(alone.select("doc", F.xxhash64("text").alias("text_hash"), F.lit(0).cast("bigint").alias("n_links"), F.col("doc").alias("class_id")))
    return rows.select(F.col("doc").alias("doc_id"), "text_hash", "n_links", "class_id", F.col("doc").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class; of repeated rows one stays.

    Only rows that go, or of which copies go, are looked up; the others are passed on as they are read.
    """
    spark = docs.sparkSession
    found = near_duplicates(docs, similarity).groupBy("doc_id", "text_hash").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    fates = found.where("not kept or n > 1").select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text_hash").alias("hash"), "kept")
    fates = write_table(fates, f"{run_dir(spark, 'kept_documents')}/fates")
    # the documents' own columns are kept in one, so that no name can clash
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("row_hash"))
    rows = mark_possible(rows, "row_hash", fates, "hash")
    looked_up = rows.where("possible").join(fates, F.col("row_hash").eqNullSafe(F.col("hash")) & rows["id"].eqNullSafe(fates["id"]), "left").select("row", "row_hash", "kept")
    once = looked_up.where("kept").groupBy("row_hash").agg(F.any_value("row").alias("row"))
    stay = rows.where("not possible").select("row").union(looked_up.where("kept is null").select("row")).union(once.select("row"))
    return stay.select("row.*")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document at a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")
