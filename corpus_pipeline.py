"""From raw documents to training tokens: the corpus pipeline.

Each stage is a function of (spark, docs, data_dir) that returns a table; the
next stage reads what the one before it wrote. All stages but the last return
the columns of ``documents``. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, jaccard_join, mixing, quality, secrets
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir, write_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and ``n_chars`` brought up to date."""
    clean = docs.withColumn("text", secrets.redact("text", secrets.fit_secret_model(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The 5:2:1 mix of the sources; a document can be taken up to three times."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", one_per_group),
    ("secrets", redact_secrets),
    ("source mix", mix_by_weight),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the encoded corpus."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
