"""Whitening of embeddings on exact principal components.

Vectors become whole numbers, so their scatter matrix is summed over all rows
without rounding, whatever the order. Its characteristic polynomial is worked
out modulo many primes, shared out over the cluster, and gives the variances
along the components to any precision (see :mod:`exact_eigen`). The whitened
vectors have unit variance along each component and none of them correlate;
how far they are from that is measured on the result itself.

Only sums with one entry per pair of dimensions reach the driver.

Defined cases: vectors that are NULL, empty or hold NULL or non-finite
entries, or entries of 2 ** 30 and more, are left out, as are those whose
length is not the most frequent one; components without variance are left out,
so a table of equal vectors, or an empty one, gives no rows; repeated rows all
count and are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_eigen import PLACES, combine, eigenvectors, largest_roots, polynomial_modulo, primes_for
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table

#: Entries are counted in steps of 1 / SCALE.
SCALE = 1024
LARGEST_ENTRY = 2.0**30
COMPONENTS = 8
#: Rows summed at a time: products of two 20-bit halves then add up exactly in double precision.
SUMMED_ROWS = 8192
_HALF = 2.0**20


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``vec_id, v`` with ``v`` in double precision, of the vectors that can be whitened together."""
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_ENTRY)
    rows = rows.where((F.size("v") > 0) & F.forall("v", fit))
    common = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (common.length if common else 0))


def _steps(column: pa.Array) -> np.ndarray:
    """Vectors as whole numbers of steps, one per row."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * SCALE).reshape(len(column), -1)


def exact_products(numbers: np.ndarray) -> np.ndarray:
    """Sums over the rows of all products of two columns, as Python integers; entries are whole numbers below 2 ** 40."""
    total = np.zeros((numbers.shape[1],) * 2, object)
    for first in range(0, len(numbers), SUMMED_ROWS):
        part = numbers[first : first + SUMMED_ROWS]
        high = np.floor(part / _HALF)
        low = part - high * _HALF
        whole = lambda m: m.astype(np.int64).astype(object)
        total += whole(low.T @ low)
        if high.any():
            cross = whole(low.T @ high)
            total += (cross + cross.T) * 2**20 + whole(high.T @ high) * 2**40
    return total


def integer_scatter(rows: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``n``, the sums of their entries, and the scatter matrix: ``n`` squared times the covariance; in steps."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(0))
                total = total + exact_products(np.column_stack([np.ones(len(steps)), steps]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(x) for x in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "s"])

    sums = rows.select("v").mapInArrow(add, "i bigint, j bigint, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    entries = {(r.i, r.j): int(r.s) for r in sums}
    if not entries:
        return 0, [], []
    n, side = entries[0, 0], max(i for i, _ in entries)
    totals = [entries[0, i] for i in range(1, side + 1)]
    product = lambda i, j: entries[min(i, j), max(i, j)]
    return n, totals, [[n * product(i, j) - totals[i - 1] * totals[j - 1] for j in range(1, side + 1)] for i in range(1, side + 1)]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, constant first; every task works modulo some of the primes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "remainders": [polynomial_modulo(matrix, p)]})

    primes = primes_for(matrix)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    shared = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
    return combine({r.p: r.remainders for r in shared.mapInArrow(run, "p bigint, remainders array<bigint>").collect()})


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Whitened vectors ``vec_id, deviation, whitened``, and what they were made with.

    ``deviation`` is the squared distance from the mean in steps, times ``n``
    squared, exact (NULL beyond 38 digits); ``whitened`` has one entry per
    component. The second value holds ``n``, the ``explained`` share of the
    variance per component, the unit vectors in ``components`` and the largest
    ``identity_error`` of the whitened vectors' covariance.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, key, vector)
    n, totals, scatter = integer_scatter(rows)
    values = largest_roots(characteristic_polynomial(spark, scatter), components) if n else []
    axes = eigenvectors(scatter, values)
    variance = sum(scatter[i][i] for i in range(len(scatter)))
    explained = [float(Fraction(v, variance << PLACES)) for v in values]
    scale = np.array([float(Fraction(v, n * n << PLACES)) ** -0.5 for v in values])
    narrow = n < 2**20  # then n times an entry of up to 2 ** 40 fits into 64 bits

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _steps(batch.column("v"))
            shifts = steps.astype(np.int64) * n - np.array(totals) if narrow else steps.astype(np.int64).astype(object) * n - np.array(totals, object)
            small = float(np.abs(shifts).max()) ** 2 * shifts.shape[1] < 2.0**62
            exact = shifts.astype(np.int64) if small else shifts.astype(object)
            squares = [Decimal(int(x)) for x in (exact * exact).sum(axis=1)]
            projected = (shifts.astype(float) / n) @ axes.T * scale
            offsets = pa.array(np.arange(len(steps) + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([x if x < Decimal(10) ** 38 else None for x in squares], pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, pa.array(projected.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    if not values:
        rows = rows.where("false")
    kind = rows.schema["vec_id"].dataType.simpleString()
    white = write_table(rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"), f"{run_dir(spark, 'whitening')}/whitened")
    return white, {"n": n, "explained": explained, "components": axes, "identity_error": identity_error(white, len(values))}


def identity_error(white: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    entry = lambda i: F.col("whitened")[i]
    found = white.agg(*[F.abs(F.covar_pop(entry(i), entry(j)) - float(i == j)).alias(f"{i}-{j}") for i, j in pairs]).first()
    return max(found)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first principal components, one row per vector and component."""
    white, made = whiten(read_table(spark, data_dir, "embeddings"))
    shares = F.array(*[F.lit(share) for share in made["explained"]]).cast("array<double>")
    rows = white.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(made["n"]).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(made["identity_error"]).alias("identity_error"),
    )
