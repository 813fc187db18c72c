"""Jobs over visits and whole search journeys.

Each function takes a ``SparkSession`` and a directory with the tables ``hits``,
``engine_hosts`` and ``keyword_params``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions.times import utc_day
from searchcredit.operators import baskets, journeys, page_paths, reports, restatement, visits
from searchcredit.operators.attribution import TIME
from searchcredit.plans import pipeline
from searchcredit.sources.workspace import materialize


def build_visits(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per visit: entry page, first search touch, length and revenue.

    A visit ends when its visitor is silent for more than half an hour.
    """
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, keep=("page_url",))
    return visits.visits(visits.visit_parts(hits))


def shopping_funnel(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per engine, the visits that went on from product page to cart, checkout and purchase."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, keep=("page_url", "event_list"))
    return visits.shopping_funnel(hits, materialize(visits.visit_parts(hits), "visit_parts"))


def multi_touch_revenue(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue per engine and keyword when a purchase is shared equally among all touches so far."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, touches_and_sales_only=True)
    return journeys.shared_revenue(hits, config)


def engine_removal_effect(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many sales would be lost without each engine, and its share of the revenue by that measure."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, touches_and_sales_only=True)
    return journeys.engine_removal_effect(hits, config)


def keyword_product_affinity(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which products the searchers of each keyword buy, against what all search buyers buy."""
    bought = pipeline.attributed_purchases(*pipeline.load(spark, tables_dir, config), TIME, config, keep=("product_list",))
    return reports.keyword_product_affinity(materialize(bought.select("hit_seq", "keyword", "product_list"), "purchases"), config)


def daily_revenue_restatement(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keywords whose revenue of a day has changed since that day was first reported."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config)
    marks = materialize(restatement.report_marks(hits), "report_marks")
    useful = hits.where(F.col("domain").isNotNull() | (F.col("is_purchase") & (F.col("revenue") > 0)))
    final = pipeline.purchases_with_credit(useful, TIME, config).withColumn("day", utc_day(F.col("hit_time")))
    final = final.groupBy("day", "domain", "keyword").agg(reports.money(F.sum("revenue")).alias("revenue"))
    return restatement.restated(restatement.first_reported(useful, marks, config), final.join(marks.select("day"), "day"))


def frequent_page_paths(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG, share: float = 0.01) -> DataFrame:
    """Page sequences that at least a ``share`` of all visits follow, and how many of those visits buy."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, keep=("page_url", "pagename"))
    parts = materialize(visits.visit_parts(hits), "visit_parts")
    every = parts.groupBy("ip", "visit_no").agg(F.sum("purchases").alias("purchases"))
    return page_paths.frequent_paths(page_paths.visit_pages(hits, parts, config), every.where("purchases > 0").select("ip", "visit_no"), every.count() * share)


def peak_concurrent_visits(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, the most visits open at the same time, and when."""
    return visits.concurrent_visits(build_visits(spark, tables_dir, config))


def products_bought_together(spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which sets of products are bought in one purchase, and how much more often than by chance."""
    hits = pipeline.enriched_table(*pipeline.load(spark, tables_dir, config), config, keep=("product_list",), touches_and_sales_only=True)
    return baskets.bought_together(baskets.baskets(hits, config))
