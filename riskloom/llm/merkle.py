"""A Merkle manifest of a table: one digest for all rows, and for every row a proof that it belongs to it.

Each row is a leaf. Within a group, leaves in order are hashed in pairs, level
by level, to the group's subroot; the subroots are hashed likewise to the root.

The tree is evaluated by time-forward processing. Nodes are labelled by level
and place, children before parents, and a digest is a message to the label of
the node that awaits it. The messages wait in an external priority queue: a
table that a shuffle deals and sorts by label. One sweep delivers them
``LEVELS`` levels up; inside a task, which then holds one block of the tree,
a heap does the same in memory. A second sweep runs in reverse, from the root
to the leaves, and delivers to every node the part of its proof that it shares
with its parent. Texts are hashed where they are read; only digests move.

Defined cases: NULL fields have a digest part of their own; rows with a NULL
group form a group, which comes first; rows with a NULL key come first in
their group, and equal keys are ordered by digest; repeated rows are leaves of
their own; a group of one row has the row's digest as its subroot; an empty
table has no leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

#: Levels of the tree that one sweep crosses; a block has at most 2 ** LEVELS leaves.
LEVELS = 10
STEP = "struct<sibling: string, first: boolean>"
_STEP = pa.list_(pa.struct([("sibling", pa.string()), ("first", pa.bool_())]))


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's fields: each as its number of UTF-8 bytes, a colon and its text; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["first"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def _combine(digests: list[str], levels: int) -> list[list[str]]:
    """All levels of a block from its leaves up; a heap delivers each digest to the label (level, place) that awaits it."""
    done: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    while queue:
        level, place, digest = heapq.heappop(queue)
        done[level].append(digest)
        if level < levels and (place % 2 or not queue or queue[0][0] != level):  # the last child of its parent
            children = "".join(done[level][place - place % 2 :])
            heapq.heappush(queue, (level + 1, place // 2, sha256(children.encode()).hexdigest()))
    return done


def _sweep_up(nodes: DataFrame, levels: int) -> DataFrame:
    """Digests of the nodes ``levels`` levels above ``nodes``, or of the subroots of groups that end below that."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = block.column("height")[0].as_py()
        top = _combine(block.column("digest").to_pylist(), min(levels, height))[-1]
        place = block.column("place")[0].as_py() >> levels
        return pa.table({"tree": block.column("tree")[:1], "place": [place], "height": [max(0, height - levels)], "digest": top})

    return nodes.select("tree", "place", "height", "digest", _block(levels)).groupBy("tree", "block").applyInArrow(run, "tree string, place bigint, height bigint, digest string")


def _sweep_down(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``subroot`` and ``proof`` that follow from those of the nodes ``levels`` levels above them."""

    def run(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        done = _combine(block.column("digest").to_pylist(), min(levels, block.column("height")[0].as_py()))
        proofs = [parent.column("proof")[0].as_py()]
        for siblings in reversed(done[:-1]):
            siblings = [*siblings, None]  # a last child without a sibling
            proofs = [[{"sibling": siblings[i ^ 1], "first": i % 2 == 1}, *proofs[i // 2]] for i in range(len(siblings) - 1)]
        block = block.drop_columns(["block"]).append_column("subroot", pa.array([parent.column("subroot")[0].as_py()] * len(proofs), pa.string()))
        return block.append_column("proof", pa.array(proofs, _STEP))

    schema = nodes.select("*", F.lit("").alias("subroot"), F.lit(None).cast(f"array<{STEP}>").alias("proof")).schema
    parents = above.select("tree", F.col("place").alias("block"), "subroot", "proof").groupBy("tree", "block")
    return nodes.select("*", _block(levels)).groupBy("tree", "block").cogroup(parents).applyInArrow(run, schema)


def _block(levels: int) -> Column:
    return F.shiftright("place", levels).alias("block")


def place_leaves(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (``tree, order, digest`` and others) with ``place``, their number in their tree from 0, and ``height``, the tree's levels above the leaves.

    Leaves are sorted over all tasks; each task numbers its own, and a table
    with one row per task and tree says how many come before them.
    """
    by = [F.col(c).asc_nulls_first() for c in ["tree", "order", "digest"]]
    rows = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("number", F.monotonically_increasing_id())
    rows = write_table(rows, f"{folder}/leaves").withColumn("task", F.shiftright("number", 33))
    parts = rows.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("of"), F.col("task").alias("part"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    # a tree of n leaves has as many levels above them as n - 1 has binary digits
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    placed = rows.join(parts, (F.col("tree") == F.col("of")) & (F.col("task") == F.col("part")))
    return placed.withColumns({"place": F.col("number") + F.col("shift"), "height": height.cast("bigint")}).drop("of", "part", "shift", "size", "number", "task")


def _all_up(placed: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """The nodes that each sweep ends at, from the leaves to the top of every tree."""
    sweeps = [placed]
    for turn in range(-(-(placed.agg(F.max("height")).first()[0] or 0) // levels)):
        sweeps.append(write_table(_sweep_up(sweeps[-1], levels), f"{folder}/up-{turn}"))
    return sweeps


def _all_down(sweeps: list[DataFrame], tops: DataFrame, folder: str, levels: int) -> DataFrame:
    """The leaves with their proofs, from the ``subroot`` and ``proof`` of every tree's top."""
    for turn in range(len(sweeps) - 2, 0, -1):
        tops = write_table(_sweep_down(sweeps[turn], tops, levels), f"{folder}/down-{turn}")
    return _sweep_down(sweeps[0], tops, levels)


def merkle_proofs(leaves: DataFrame, group: str, order: Sequence[str], folder: str, levels: int = LEVELS) -> DataFrame:
    """Every leaf with its proof, from ``leaves`` with the digests in ``digest``.

    Returns the columns of ``leaves`` and ``subroot``, ``root`` and ``proof``:
    the siblings met from the leaf up to the root, each with its digest, NULL
    where a node has none, and whether it comes ``first``. ``group`` is a string
    column, ordered by its bytes.
    """
    start = F.array().cast(f"array<{STEP}>").alias("proof")
    named = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # NULL comes first
    trees = leaves.select(tree.alias("tree"), F.struct(*order).alias("order"), "digest", F.struct(*named).alias("leaf"))
    sweeps = _all_up(write_table(place_leaves(trees, folder), f"{folder}/placed"), folder, levels)
    subroots = sweeps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest")
    top = _all_up(write_table(place_leaves(subroots, f"{folder}/top"), f"{folder}/top/placed"), f"{folder}/top", levels)
    root = next(iter(top[-1].select("digest").take(1)), [None])[0]
    proved = _all_down(top, top[-1].select("tree", "place", F.col("digest").alias("subroot"), start), f"{folder}/top", levels)
    tops = write_table(proved.select(F.col("order").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "proof"), f"{folder}/top/proved")
    found = _all_down(sweeps, tops, folder, levels)
    return found.select("leaf.*", "subroot", F.lit(root).cast("string").alias("root"), "proof")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, and a check that changed documents no longer fit their proofs.

    Of about one document in seven, chosen by its id, a copy with another
    ``n_chars`` is held against the document's proof; it must not be ``verified``.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        "doc_id",
        "lang",
        row_digest(["doc_id", "source", "lang", "n_chars", "text"]).alias("digest"),
        F.when(changed, row_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"])).alias("changed"),
    )
    proved = merkle_proofs(leaves, "lang", ["doc_id"], run_dir(spark, "manifest"))
    siblings = F.array_join(F.transform("proof", lambda step: step["sibling"]), "")
    checked = proved.withColumn("folded_root", fold(F.coalesce("changed", "digest"), "proof"))
    return checked.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
