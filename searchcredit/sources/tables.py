"""Reading the hit table and the search dictionaries from a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.config import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared schema, which skips the job
    that would otherwise read file footers to infer it.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the session has cores.

    A large table arrives in thousands of splits and is left alone; a small
    or single-row-group file would otherwise parse every hit in one task.
    Only the columns a query reads cross the exchange.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df if splits >= cores else df.repartition(cores)


def read_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit table: ``hit_seq``, ``log_file`` and the twelve hit-log columns."""
    return spread(read_table(spark, tables_dir, "hits"))
