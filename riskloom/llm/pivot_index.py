"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order.
Every pivot has an inverted list of the vectors that name it. Two vectors that
share enough pivots become candidates in the list of their first shared pivot,
and are linked if their cosine, in double precision, reaches the threshold.
Pivots are a bounded random sample of the vectors, thinned so that none lies
close to another: a large group of near copies then has one pivot of its own
and shares the others around it, however many of its members were sampled.
All vectors are indexed.
Equal vectors are indexed once and counted by their number; long lists are
compared in blocks, so none has to fit into one task.

Defined cases: vectors that are NULL, zero or hold NULL or non-finite
components link with nothing; vectors of different lengths are never linked;
repeated rows count as vectors of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.groups import LINK_SCHEMA, connected_components, link_summary, map_units, pair_units
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

#: Pivots per square root of the number of vectors, and their limit (2,048 vectors are broadcast at most).
PIVOT_RATE, MAX_PIVOTS = 2.0, 2048
#: Pivots that describe a vector, and how many of them two candidates must share.
NAMED, SHARED = 8, 2
BLOCK_ROWS = 1024
#: Pivots are at least this many times the link threshold's angle apart.
PIVOT_REACH = 1.5


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; divided by their largest component first, as squares could overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def spread_pivots(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Of unit vectors, those that are not close to one kept before them."""
    reach = np.cos(min(np.pi, PIVOT_REACH * np.arccos(np.clip(threshold, -1, 1))))
    near = pivots @ pivots.T > reach
    free, kept = np.ones(len(pivots), bool), []
    for i in range(len(pivots)):
        if free[i]:
            kept.append(i)
            free &= ~near[i]
    return pivots[kept]


def pivot_lists(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """One row per vector and named pivot: ``pivot, cls, copies, named, v``; a pivot's number holds the vectors' length too."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                if length not in pivots:
                    continue
                part = batch.filter(pa.array(lengths == length))
                near = _unit(_matrix(part.column("v"))) @ pivots[length].T
                named = np.argsort(-near, axis=1, kind="stable")[:, :NAMED].astype(np.int32)
                rows = np.repeat(np.arange(len(named)), named.shape[1])
                taken = part.take(pa.array(rows))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * named.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(length * MAX_PIVOTS * 2 + named.ravel().astype(np.int64)), taken.column("cls"), taken.column("copies"), pa.ListArray.from_arrays(offsets, pa.array(named[rows].ravel())), taken.column("v")],
                    ["pivot", "cls", "copies", "named", "v"],
                )

    return classes.select("cls", "copies", "v").mapInArrow(describe, "pivot bigint, cls bigint, copies bigint, named array<int>, v array<double>")


def link_classes(classes: DataFrame, pivots: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Links between distinct vectors, summed per inverted list: ``member, links, root``."""

    def compare(unit: pa.Table, crossed: bool) -> pa.Table | None:
        here = unit.column("pivot")[0].as_py() % (MAX_PIVOTS * 2)
        named, vectors = _matrix(unit.column("named")), _unit(_matrix(unit.column("v")))
        places, codes = np.unique(named, return_inverse=True)
        holds = np.zeros((len(named), len(places)), np.float32)
        holds[np.arange(len(named))[:, None], codes.reshape(named.shape)] = 1
        earlier = holds[:, places < here]
        candidates = (holds @ holds.T >= min(SHARED, named.shape[1])) & (earlier @ earlier.T == 0)
        np.fill_diagonal(candidates, False)
        if crossed:
            own = unit.column("unit_own").to_numpy()
            candidates &= own[:, None] != own[None, :]
        linked = candidates & (vectors @ vectors.T >= threshold)
        return link_summary(unit.column("cls").to_numpy(), unit.column("copies").to_numpy(), linked)

    return map_units(pair_units(pivot_lists(classes, pivots), "pivot", "cls", BLOCK_ROWS), compare, LINK_SCHEMA)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component_id`` is the smallest key reachable over links.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near_vectors")
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("v")).alias("v"))
    classes = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = write_table(classes.withColumn("cls", F.monotonically_increasing_id()), f"{folder}/classes")

    n = classes.count()
    wanted = int(min(MAX_PIVOTS, max(NAMED, PIVOT_RATE * n**0.5)))
    sample = classes.select("v").sample(min(1.0, 1.2 * wanted / max(n, 1)), seed=1).limit(MAX_PIVOTS).collect() or classes.select("v").limit(wanted).collect()
    by_length: dict[int, list] = {r.length: r.vs for r in classes.groupBy(F.size("v").alias("length")).agg(F.array(F.any_value("v")).alias("vs")).collect()}
    for r in sample:
        by_length[len(r.v)].append(r.v)
    pivots = {length: spread_pivots(_unit(np.array(vs[:MAX_PIVOTS])), threshold) for length, vs in by_length.items()}

    links = write_table(link_classes(classes, pivots, threshold), f"{folder}/links")
    first = classes.select("cls", "first_id", "copies")
    components = connected_components(links.select(F.col("member").alias("a"), F.col("root").alias("b")), f"{folder}/components")
    named = write_table(components.join(first, F.col("node") == F.col("cls")).select("node", "component", "first_id"), f"{folder}/named")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = links.groupBy("member").agg(F.sum("links").alias("links"))
    found = write_table(
        classes.join(named.select("node", "component"), F.col("cls") == F.col("node"), "left")
        .join(smallest, "component", "left")
        .join(counted, F.col("cls") == F.col("member"), "left")
        .select(F.col("v").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")),
        f"{folder}/found",
    )
    return rows.join(found, F.col("v") == F.col("same"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and survivors of all embeddings at a cosine of 0.95."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
