"""All pairs within groups of any size, in bounded blocks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lookup import is_frequent, lookup
from riskloom.workspace import write_table

UNIT = ["unit_group", "unit_a", "unit_b"]


def pair_units(members: DataFrame, group: str, member: str, block_rows: int, listed: DataFrame | None = None) -> DataFrame:
    """Deal groups into units of at most about two blocks, so that any two members of a group meet in exactly one unit.

    Adds ``unit_group, unit_a, unit_b`` and the row's own block ``unit_own``.
    A group of up to ``block_rows`` is one unit; in larger groups, members of
    one block meet in unit (a, a) and members of blocks a and b in unit (a, b).
    Groups are counted in ``listed``, a cheaper table of the same members, if given.
    """
    large = (members if listed is None else listed).groupBy(F.col(group).alias("unit_group")).count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    placed = (
        members.join(large, F.col(group) == F.col("unit_group"), "left")
        .withColumn("unit_blocks", blocks)
        .withColumn("unit_own", F.pmod(F.xxhash64(member), F.col("unit_blocks")).cast("int"))
        .withColumn("unit_other", F.explode(F.sequence(F.lit(0), F.col("unit_blocks") - 1)))
    )
    return placed.select(
        *members.columns,
        F.col(group).alias("unit_group"),
        F.least("unit_own", "unit_other").alias("unit_a"),
        F.greatest("unit_own", "unit_other").alias("unit_b"),
        "unit_own",
    )


def map_units(rows: DataFrame, work: Callable[[pa.Table, bool], pa.Table | None], schema: str) -> DataFrame:
    """Run ``work(unit's rows, whether only rows of different blocks may pair)`` on every unit of at least two rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, UNIT):
            if table.num_rows > 1:
                crossed = table.column("unit_a")[0].as_py() != table.column("unit_b")[0].as_py()
                result = work(table, crossed)
                if result is not None and result.num_rows:
                    yield from result.to_batches()

    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInArrow(run, schema)


def _changes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Rows at which a new group starts, the first row left out."""
    columns = [table.column(k).to_numpy() for k in keys]
    return np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of many groups each, none of them cut, from batches sorted by the integer columns ``keys``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and all(held[-1].column(k)[-1] == table.column(k)[0] for k in keys):
            first = int(next(iter(_changes(table, keys)), table.num_rows))
            held.append(table.slice(0, first))
            table = table.slice(first)
            if not table.num_rows:
                continue
        if held:
            yield pa.concat_tables(held)
        last = int(next(iter(_changes(table, keys)[::-1]), 0))
        if last:
            yield table.slice(0, last)
        held = [table.slice(last)]
    if held:
        yield pa.concat_tables(held)


def complete_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each group as one table, from batches sorted by the integer columns ``keys``."""
    for table in whole_groups(batches, keys):
        cuts = [0, *_changes(table, keys).tolist(), table.num_rows]
        yield from (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest row reachable from each row."""
    roots = np.arange(len(linked))
    while True:
        nearest = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked)))
        nearest = nearest[nearest]
        if (nearest == roots).all():
            return roots
        roots = nearest


def link_summary(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.Table | None:
    """Rows (member, links, root) for the linked members of a unit: links counts copies, root is the smallest id reachable in the unit."""
    found = np.flatnonzero(linked.any(axis=1))
    if not len(found):
        return None
    order = found[np.argsort(ids[found], kind="stable")]
    part = linked[np.ix_(order, order)]
    return pa.table({"member": ids[order], "links": part @ copies[order], "root": ids[order][local_roots(part)]})


LINK_SCHEMA = "member bigint, links bigint, root bigint"


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for all nodes of the edges (a, b): component is the smallest node reachable.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is tied to the node's smallest neighbour, then every smaller one.
    Each round is written to ``folder``; nothing is collected. The edges of
    nodes with very many neighbours stay where they are.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def tie_to_least(pairs: DataFrame, least: DataFrame, edges: int) -> DataFrame:
        """Every ``b`` of ``pairs`` with the least neighbour ``m`` of its ``a``, and every ``a`` of ``least`` with its own."""
        met = lookup(pairs, least.withColumn("frequent", is_frequent("n", F.lit(edges))).drop("n"), ["a"], "frequent")
        return ordered(met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))))

    current, turn = write_table(ordered(edges), f"{folder}/0"), 0
    before = None
    while (now := mark(current)) != before:
        before, turn = now, turn + 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
        large = write_table(tie_to_least(both.where("b > a"), least, 2 * now[0]), f"{folder}/{turn}a")
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        current = write_table(tie_to_least(large, least, now[0]), f"{folder}/{turn}b")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select(F.col("b"), F.col("b")).distinct())
