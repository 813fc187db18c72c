"""Streaming jobs: credited purchases, running totals and hourly windows.

Every job takes a checkpoint folder; restarting with the same folder
continues where the last run stopped, neither losing nor repeating output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from searchcredit.config import DEFAULT_CONFIG, MONEY, AttributionConfig
from searchcredit.operators.reports import money
from searchcredit.sources import files
from searchcredit.sources.dictionary import SearchDictionary
from searchcredit.streaming.attribution import CREDITED_SCHEMA, credit_stream


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def credited_purchases_to_table(
    hits_stream: DataFrame,
    dictionary: SearchDictionary,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    config: AttributionConfig = DEFAULT_CONFIG,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Append each batch's credited purchases to a parquet table, in a folder of its own.

    A folder appears whole and once, so neither a restart nor a reader that
    follows the table sees a purchase twice.
    """

    def append(credited: DataFrame, batch_id: int) -> None:
        spark, folder = credited.sparkSession, f"{table_dir}/batch={batch_id}"
        if not files.exists(spark, folder):
            staged = f"{table_dir}/_staged-{uuid.uuid4().hex}"
            credited.write.parquet(staged)
            files.rename(spark, staged, folder)

    files.make_dir(hits_stream.sparkSession, table_dir)
    writer = credit_stream(hits_stream, dictionary, _touches(checkpoint_dir), append, config, spread_to)
    return _run(writer.option("checkpointLocation", checkpoint_dir), available_now)


def _touches(checkpoint_dir: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}-touches"


# Running totals are kept as one small parquet version per batch; a replayed
# batch rewrites its own version from the one before, so it is idempotent.


def _versions(spark: SparkSession, totals_dir: str) -> list[int]:
    if not files.exists(spark, totals_dir):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(totals_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_totals(spark: SparkSession, totals_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest committed totals (exact), or None when there are none."""
    versions = [v for v in _versions(spark, totals_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{totals_dir}/version={versions[-1]}")


def published_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """``domain, keyword, revenue`` rounded half-up to 2 decimals."""
    totals = read_totals(spark, totals_dir)
    if totals is None:
        return spark.createDataFrame([], "domain string, keyword string, revenue decimal(38,2)")
    return totals.select("domain", "keyword", money(F.col("revenue")).alias("revenue"))


def keyword_revenue_stream(
    hits_stream: DataFrame,
    dictionary: SearchDictionary,
    totals_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    config: AttributionConfig = DEFAULT_CONFIG,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Keep exact revenue per (domain, keyword) up to date as hits arrive."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy("domain", "keyword").agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
        )
        previous = read_totals(spark, totals_dir, before=batch_id)
        merged = fresh if previous is None else previous.unionByName(fresh)
        merged = merged.groupBy("domain", "keyword").agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("purchases").alias("purchases"),
        )
        # Written by the merge's own partitions (coalesced by adaptive
        # execution when small), so large totals are not funnelled into one task.
        merged.write.mode("overwrite").parquet(f"{totals_dir}/version={batch_id}")

    writer = credit_stream(hits_stream, dictionary, _touches(checkpoint_dir), upsert, config, spread_to)
    return _run(writer.option("checkpointLocation", checkpoint_dir), available_now)


#: Hit times from 2100 on are milliseconds or other mistakes.
LATEST_HIT_TIME = 4_102_444_800

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("domain", StringType()),
        StructField("purchases", LongType()),
        StructField("revenue", DecimalType(38, 2)),
    ]
)


def hourly_engine_revenue_stream(
    hits_stream: DataFrame,
    dictionary: SearchDictionary,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    available_now: bool = True,
    config: AttributionConfig = DEFAULT_CONFIG,
    spread_to: int | None = None,
    odd_times_dir: str | None = None,
) -> StreamingQuery:
    """Credited revenue per engine in hourly event-time windows.

    A watermark of ``lateness`` behind the latest purchase time closes
    windows, which are then appended once; purchases older than the
    watermark are dropped. Purchases without a hit time, or with one from
    LATEST_HIT_TIME on, have no window and don't move the watermark; with
    ``odd_times_dir`` they are written to a table there.

    The credited purchases go to a table beside the checkpoint, which the
    windows and the odd times follow as streams with checkpoints of their own.
    """
    beside = checkpoint_dir.rstrip("/")
    credited_purchases_to_table(
        hits_stream, dictionary, f"{beside}-credited", f"{beside}-credit", available_now, config, spread_to
    )
    reader = hits_stream.sparkSession.readStream.schema(CREDITED_SCHEMA)
    credited = reader.parquet(f"{beside}-credited/batch=*")
    plausible = F.coalesce(F.col("hit_time") < LATEST_HIT_TIME, F.lit(False))
    if odd_times_dir:
        odd = (
            credited.where(~plausible)
            .writeStream.format("parquet")
            .option("path", odd_times_dir)
            .option("checkpointLocation", f"{beside}-odd-times")
            .outputMode("append")
        )
        _run(odd, available_now)
    timed = credited.where(plausible).withColumn(
        "event_time", F.timestamp_seconds(F.col("hit_time"))
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "domain")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "domain",
            "purchases",
            money(F.col("revenue")).alias("revenue"),
        )
    )
    writer = (
        hourly.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _run(writer, available_now)
