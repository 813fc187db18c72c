"""Where jobs keep checkpoints, state and intermediate tables.

Jobs use the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder,
which on a single machine is the shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="searchcredit-")
    spark.sparkContext.setCheckpointDir(local)
    return local


_created: list[str] = []


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``.

    The folder is remembered so that :func:`remove_job_dirs` can delete it
    once its results have been read.
    """
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _created.append(path)
    return path


def remove_job_dirs(spark: SparkSession) -> int:
    """Delete the folders :func:`new_job_dir` handed out in this process and
    return how many existed. DataFrames that read them become unusable, so
    call this only after their results are collected or written elsewhere.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _created:
        path = jvm.org.apache.hadoop.fs.Path(_created.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet to a fresh folder in the shared checkpoint
    folder and return the written table.

    Used where several branches of one job read the same costly rows: they
    then scan a narrow table instead of recomputing it, and the lineage is
    cut, so a lost executor does not redo the work before this point.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
