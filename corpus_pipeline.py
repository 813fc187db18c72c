"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.llm import decontaminate, packing, personal_data, quality, simhash
from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality, by a classifier that learns from the labels of ``docs``."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within two bits."""
    return simhash.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put labels in place of personal data and of words that give it away."""
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens."""
    return packing.pack_documents(docs, packing.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
