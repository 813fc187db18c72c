"""Jobs that look into search keywords and the visitors that search engines bring.

Each function takes a ``SparkSession`` and a directory with the tables ``hits``,
``engine_hosts`` and ``keyword_params``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions.times import utc_day
from searchcredit.operators import keyword_values, searchers, spelling
from searchcredit.operators.attribution import TIME
from searchcredit.operators.reports import money
from searchcredit.plans import pipeline
from searchcredit.sources.workspace import materialize


def _touches_and_sales(spark: SparkSession, tables_dir: str, config: AttributionConfig) -> DataFrame:
    return pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, touches_and_sales_only=True)


def keyword_spelling_groups(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every keyword with the main spelling it stands for, and that group's searches and revenue."""
    hits = _touches_and_sales(spark, tables_dir, config)
    searches = hits.where("domain is not null").groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    revenue = pipeline.purchases_with_credit(hits, TIME, config).groupBy("keyword").agg(F.sum("revenue").alias("revenue"))
    groups = spelling.spelling_groups(materialize(searches.join(revenue, "keyword", "left"), "keyword_searches"))
    return groups.withColumn("group_revenue", money(F.col("group_revenue")))


def engine_reach(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many different visitors each engine brought over the past 7 and 28 days, for every day.

    The daily sketches are written first; all answers come from them alone.
    """
    hits = _touches_and_sales(spark, tables_dir, config)
    return searchers.engine_reach(materialize(searchers.daily_searchers(hits), "daily_searchers"))


def search_to_sale_curve(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """What share of the visitors each engine brought has bought by each hour after the first search."""
    # all hits, as the log ends with the last of any kind
    return searchers.search_to_sale(pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config))


def keyword_bid_values(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """What one search with each keyword earns, steadied by the engine's average where searches are few."""
    hits = _touches_and_sales(spark, tables_dir, config).dropDuplicates(["hit_seq"])
    hits = materialize(hits, "different_hits")
    sold = pipeline.purchases_with_credit(hits, TIME, config).groupBy(F.col("credit.hit_seq").alias("hit_seq")).agg(F.sum("revenue").alias("revenue"))
    touches = hits.where("domain is not null").select("hit_seq", "domain", "keyword").join(sold, "hit_seq", "left")
    return keyword_values.bid_values(materialize(touches.select("domain", "keyword", F.coalesce("revenue", F.lit(0)).alias("revenue")), "earned_by_touch"))


def odd_revenue_days(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which a keyword earned far more or less than its trend and weekday suggest."""
    sold = pipeline.purchases_with_credit(_touches_and_sales(spark, tables_dir, config), TIME, config)
    daily = sold.withColumn("day", utc_day(F.col("hit_time"))).where("day is not null").groupBy("domain", "keyword", "day").agg(F.sum("revenue").alias("revenue"))
    return keyword_values.odd_days(materialize(daily, "daily_keyword_revenue"))
