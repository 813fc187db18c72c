"""Streaming last-touch attribution.

Hits arrive in micro-batches. A purchase is credited, once, with the
visitor's touch current at its position in stream order (batch order, then
hit_seq within a batch). Output is append-only, so a late touch never revises
what was already emitted.

Each batch is credited like a table, in slices of the visitors' timelines, so
a very busy visitor spreads over many tasks. Only each visitor's latest touch
passes from batch to batch, in a small table that never expires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from searchcredit.config import DEFAULT_CONFIG, HIT_TABLE_SCHEMA, AttributionConfig
from searchcredit.functions import events, referrers
from searchcredit.operators import attribution
from searchcredit.operators.enrich import enrich_hits
from searchcredit.plans.pipeline import purchases_with_credit
from searchcredit.sources.dictionary import SearchDictionary

CREDITED_SCHEMA = StructType(
    [
        StructField("hit_seq", LongType()),
        StructField("domain", StringType()),
        StructField("keyword", StringType()),
        StructField("revenue", DecimalType(38, 6)),
        StructField("ip", StringType()),
        StructField("hit_time", LongType()),
    ]
)
#: Every so many batches all visitors' touches are written, else only those that changed.
FULL_EVERY = 20


def read_hits_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, glob: str | None = None
) -> DataFrame:
    """Hit-table parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(HIT_TABLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def touches_before(spark: SparkSession, touches_dir: str, batch_id: int) -> DataFrame | None:
    """Each visitor's latest touch from the batches before ``batch_id``, or None for the first."""
    if batch_id == 0:
        return None
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    paths = [f"{touches_dir}/version={v}" for v in range(full, batch_id)]
    found = spark.read.option("basePath", touches_dir).parquet(*paths)
    latest = F.max_by(F.struct(*attribution.TOUCH_FIELDS), "version").alias("t")
    return found.groupBy("ip").agg(latest).select("ip", "t.*")


def credit_stream(
    hits_stream: DataFrame,
    dictionary: SearchDictionary,
    touches_dir: str,
    write: Callable[[DataFrame, int], None],
    config: AttributionConfig = DEFAULT_CONFIG,
    spread_to: int | None = None,
) -> DataStreamWriter:
    """A stream that passes each batch's credited purchases to ``write``, with the batch's id.

    Their columns are those of CREDITED_SCHEMA. After a failure a batch may come
    again, with the same rows, so ``write`` must replace or keep what it wrote.
    ``touches_dir`` belongs to the stream's checkpoint.

    ``spread_to`` spreads each micro-batch over that many tasks before the
    keyword parsing, for sources whose batches arrive in few splits.
    """
    # Only engine referrers and purchases can matter. This test is cheap (a
    # host lookup and a code match), so it can run where the batch is read;
    # the keyword parsing happens on the survivors.
    host = referrers.url_host(referrers.url_text(F.col("referrer")))
    engine = dictionary.engine_expr(host)
    maybe_touch = (engine if engine is not None else host).isNotNull()
    maybe_sale = events.has_code(F.col("event_list"), config.purchase_code)
    candidates = hits_stream.where(maybe_touch | maybe_sale)
    if spread_to:
        needed = ("hit_seq", "ip", "hit_time_gmt", "referrer", "event_list", "product_list")
        candidates = candidates.select(*needed).repartition(spread_to)

    def credit(batch: DataFrame, batch_id: int) -> None:
        before = touches_before(batch.sparkSession, touches_dir, batch_id)
        enriched = enrich_hits(batch, dictionary, config).persist()
        try:
            credited = purchases_with_credit(enriched, attribution.ARRIVAL, config, before=before)
            write(credited.select(*CREDITED_SCHEMA.names), batch_id)
            touches = attribution.visitor_last_touch(enriched, attribution.ARRIVAL)
            if before is not None and batch_id % FULL_EVERY == 0:
                touches = attribution.later_touches(before, touches)
            touches.write.mode("overwrite").parquet(f"{touches_dir}/version={batch_id}")
        finally:
            enriched.unpersist()

    return candidates.writeStream.foreachBatch(credit)
