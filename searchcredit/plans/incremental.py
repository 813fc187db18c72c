"""Daily batch runs that carry visitor touches forward and upsert totals.

Each run is given a ``hit_seq`` high mark and processes the hits above the
previous run's mark, up to it, in arrival order. The visitors' latest
touches from earlier runs seed the attribution, so a touch in one run
credits purchases in later runs. State lives under ``state_dir``:

* ``touches/mark=<m>/`` - each visitor's latest touch after run ``m``;
* ``totals/mark=<m>/`` - exact revenue and purchases per (domain, keyword);
* ``marks/mark=<m>/`` - written last: run ``m`` is committed.

A run whose mark is not above the last committed mark changes nothing. A run
that stopped before committing is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, MONEY, AttributionConfig
from searchcredit.operators import attribution
from searchcredit.operators.attribution import ARRIVAL
from searchcredit.operators.enrich import enrich_hits
from searchcredit.operators.reports import money
from searchcredit.sources import files
from searchcredit.sources.dictionary import SearchDictionary
from searchcredit.sources.workspace import materialize


def last_mark(spark: SparkSession, state_dir: str) -> int | None:
    """The high mark of the last committed run, or None before the first."""
    path = f"{state_dir}/marks"
    if not files.exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("mark")).first()[0]


def run_once(
    hits: DataFrame,
    dictionary: SearchDictionary,
    state_dir: str,
    mark: int,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> bool:
    """Process the hits above the last committed mark up to ``mark``.

    Returns False (and does nothing) when ``mark`` is not above it.
    """
    spark = hits.sparkSession
    previous = last_mark(spark, state_dir)
    if previous is not None and mark <= previous:
        return False
    new = hits.where(F.col("hit_seq") <= mark)
    if previous is not None:
        new = new.where(F.col("hit_seq") > previous)
    # Read by the sliced window, the slice summary and the new visitor state:
    # written once.
    enriched = materialize(enrich_hits(new, dictionary, config), "incremental_enriched")
    touches = attribution.visitor_last_touch(enriched, ARRIVAL)
    before = None
    if previous is not None:
        before = spark.read.parquet(f"{state_dir}/touches/mark={previous}")
        touches = attribution.later_touches(before, touches)
    credited = attribution.credited_purchases(
        attribution.credit_last_touch(enriched, ARRIVAL, config, before)
    )
    fresh = credited.groupBy(
        F.col("credit.domain").alias("domain"), F.col("credit.keyword").alias("keyword")
    ).agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    if previous is not None:
        fresh = spark.read.parquet(f"{state_dir}/totals/mark={previous}").unionByName(fresh)
    totals = fresh.groupBy("domain", "keyword").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("purchases").alias("purchases")
    )
    totals.write.mode("overwrite").parquet(f"{state_dir}/totals/mark={mark}")
    touches.write.mode("overwrite").parquet(f"{state_dir}/touches/mark={mark}")
    spark.createDataFrame([(mark, previous)], "mark bigint, previous bigint").write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/marks/mark={mark}")
    return True


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """``domain, keyword, revenue`` after the last committed run, rounded."""
    mark = last_mark(spark, state_dir)
    if mark is None:
        return spark.createDataFrame([], "domain string, keyword string, revenue decimal(38,2)")
    totals = spark.read.parquet(f"{state_dir}/totals/mark={mark}")
    return totals.select("domain", "keyword", money(F.col("revenue")).alias("revenue"))
