"""Reading tables and describing their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    null_value: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Comma-separated text with a header, bound by position to a declared schema.

    Without ``schema``, types are inferred only if ``infer_schema`` is set, and
    every column is a string otherwise. Malformed lines raise instead of being
    silently nulled, and a missing path raises at read time.
    """
    reader = spark.read.option("header", header).option("mode", "FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position, column_name, data_type, n_rows, n_columns``.

    Only a row count is computed (Parquet answers it from file footers); the
    layout comes from the schema.
    """
    fields = df.schema.fields
    layout = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(layout), "n_rows", F.lit(len(fields)).alias("n_columns")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: ``position, column_name, n_rows, n_null, n_nan``, from one aggregate over the table.

    NaN is not counted as NULL; ``n_nan`` is 0 for non-floating columns.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan{i}"))
    per_column = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"_null{i}").alias("n_null"),
                (F.col(f"_nan{i}") if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0).cast("bigint")).alias(
                    "n_nan"
                ),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.agg(*aggs)
        .select("n_rows", F.inline(per_column))
        .select("position", "column_name", "n_rows", "n_null", "n_nan")
    )
