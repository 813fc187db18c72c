"""Every report and check of the package as a job over a table directory.

Each function takes a ``SparkSession`` and a directory holding the
``hits``, ``engine_hosts`` and ``keyword_params`` parquet tables, and
returns a lazy DataFrame (jobs that must write, write first and return what
they wrote).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, MONEY_2DP, AttributionConfig
from searchcredit.functions import times
from searchcredit.functions.text import clean
from searchcredit.operators import attribution, enrich, quality, reports
from searchcredit.operators.attribution import ARRIVAL, TIME
from searchcredit.plans import pipeline
from searchcredit.sources.tables import read_hits
from searchcredit.sources.workspace import new_job_dir

Config = AttributionConfig


def _load(spark: SparkSession, tables_dir: str, config: Config):
    return pipeline.load(spark, tables_dir, config)


# ---------------------------------------------------------------- per hit


def clean_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four attribution fields, cleaned."""
    return enrich.clean_hits(read_hits(spark, tables_dir)).select(
        "hit_seq", "ip", "referrer", "event_list", "product_list"
    )


def cast_hit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hit_seq, hit_time`` in whole epoch seconds."""
    return enrich.cast_hit_time(read_hits(spark, tables_dir)).select("hit_seq", "hit_time")


def tag_search_engine(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, engine`` by exact host lookup."""
    hits, dictionary = _load(spark, tables_dir, config)
    return enrich.tag_search_engine(hits, dictionary).select("hit_seq", "engine")


def extract_search_keyword(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, keyword`` from the query string of every referrer."""
    hits, dictionary = _load(spark, tables_dir, config)
    return enrich.extract_search_keyword(hits, dictionary).select(
        "hit_seq", F.col("search_keyword").alias("keyword")
    )


def add_search_touch(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, domain, keyword``: the hit's own search touch."""
    hits, dictionary = _load(spark, tables_dir, config)
    return enrich.add_search_touch(hits, dictionary).select("hit_seq", "domain", "keyword")


def flag_purchases(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, is_purchase``."""
    return enrich.flag_purchases(read_hits(spark, tables_dir), config).select(
        "hit_seq", "is_purchase"
    )


def product_amounts(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, item_pos, amount`` for every usable item."""
    return enrich.product_amounts(read_hits(spark, tables_dir), config)


def add_hit_revenue(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, revenue``: item total of purchases, else 0."""
    return enrich.add_hit_revenue(read_hits(spark, tables_dir), config).select(
        "hit_seq", "revenue"
    )


def malformed_product_items(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, item_pos, item, reason`` for every skipped item."""
    return enrich.malformed_product_items(read_hits(spark, tables_dir), config)


def enrich_hits(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one enriched row per hit as a table partitioned by UTC day, and
    return the written table.

    Columns: ``hit_seq, ip, hit_time, day, domain, keyword, is_purchase,
    revenue``. ``out_dir`` defaults to a fresh folder in the shared
    checkpoint folder.
    """
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = enrich.enrich_hits(hits, dictionary, config).withColumn(
        "day", times.utc_day(F.col("hit_time"))
    )
    columns = ["hit_seq", "ip", "hit_time", "day", "domain", "keyword", "is_purchase", "revenue"]
    enriched = enriched.select(*columns)
    path = out_dir or new_job_dir(spark, "enriched_hits")
    enriched.write.partitionBy("day").parquet(path)
    return spark.read.schema(enriched.schema).parquet(path).select(*columns)


# ------------------------------------------------------------ attribution


def last_touch_by_time(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Every hit with the visitor's latest touch at or before it, by time."""
    return _last_touch(spark, tables_dir, TIME, config)


def last_touch_by_arrival(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Every hit with the visitor's latest touch at or before it, by arrival."""
    return _last_touch(spark, tables_dir, ARRIVAL, config)


def _last_touch(spark, tables_dir, order, config) -> DataFrame:
    hits, dictionary = _load(spark, tables_dir, config)
    credited = pipeline.credited_hits(hits, dictionary, order, config)
    return credited.select(
        "hit_seq",
        "ip",
        "hit_time",
        F.col("credit.domain").alias("domain"),
        F.col("credit.keyword").alias("keyword"),
    )


def attributed_purchases(
    spark: SparkSession, tables_dir: str, order: str = TIME, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``hit_seq, domain, keyword, revenue`` of every credited purchase."""
    hits, dictionary = _load(spark, tables_dir, config)
    return pipeline.attributed_purchases(hits, dictionary, order, config).select(
        "hit_seq", "domain", "keyword", "revenue"
    )


def purchase_attribution_audit(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Each credited purchase with the touch hit that earned it."""
    hits, dictionary = _load(spark, tables_dir, config)
    att = pipeline.attributed_purchases(hits, dictionary, TIME, config)
    return att.select(
        "hit_seq",
        "ip",
        "hit_time",
        "domain",
        "keyword",
        "revenue",
        F.col("credit.hit_seq").alias("touch_hit_seq"),
        F.col("credit.hit_time").alias("touch_time"),
    )


def visitor_last_touch(
    spark: SparkSession, tables_dir: str, order: str = TIME, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Each visitor's latest touch: ``ip, domain, keyword, hit_seq, hit_time``."""
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = enrich.enrich_hits(hits, dictionary, config)
    return attribution.visitor_last_touch(enriched, order)


def unattributed_purchases(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Paying purchases that no touch credits: ``hit_seq, ip, hit_time, revenue``."""
    hits, dictionary = _load(spark, tables_dir, config)
    credited = pipeline.credited_hits(hits, dictionary, TIME, config)
    return credited.where(
        F.col("is_purchase") & (F.col("revenue") > 0) & F.col("credit").isNull()
    ).select("hit_seq", "ip", "hit_time", "revenue")


def reattributed_purchases(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Paying purchases whose credit differs between time and arrival order.

    A hit's credit depends only on its hit_seq (copies are identical), so the
    arrival side is made distinct per hit_seq before the join and the time
    side keeps every repeated row.
    """
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = pipeline.enriched_table(hits, dictionary, config)
    paying = F.col("is_purchase") & (F.col("revenue") > 0)
    by_time = attribution.credit_last_touch(enriched, TIME, config).where(paying)
    by_arrival = (
        attribution.credit_last_touch(enriched, ARRIVAL, config)
        .where(paying)
        .select("hit_seq", F.col("credit").alias("arrival_credit"))
        .dropDuplicates(["hit_seq"])
    )
    same = F.col("credit.domain").eqNullSafe(F.col("arrival_credit.domain")) & F.col(
        "credit.keyword"
    ).eqNullSafe(F.col("arrival_credit.keyword"))
    joined = by_time.join(by_arrival, "hit_seq")
    return joined.where(~same).select(
        "hit_seq",
        F.col("credit.domain").alias("time_domain"),
        F.col("credit.keyword").alias("time_keyword"),
        F.col("arrival_credit.domain").alias("arrival_domain"),
        F.col("arrival_credit.keyword").alias("arrival_keyword"),
        "revenue",
    )


# ------------------------------------------------------------- reports


def _attributed(spark, tables_dir, order=TIME, config=DEFAULT_CONFIG, keep=()) -> DataFrame:
    hits, dictionary = _load(spark, tables_dir, config)
    return pipeline.attributed_purchases(hits, dictionary, order, config, keep)


def keyword_revenue(
    spark: SparkSession, tables_dir: str, order: str = TIME, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``domain, keyword, revenue`` per credited pair."""
    return reports.keyword_revenue(_attributed(spark, tables_dir, order, config))


def order_by_revenue(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """All pair totals ranked: ``position, domain, keyword, revenue``."""
    return reports.rank_by_revenue(keyword_revenue(spark, tables_dir, TIME, config))


def keyword_revenue_report(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The whole job in event-time order: raw hits to the ranked report."""
    return reports.rank_by_revenue(keyword_revenue(spark, tables_dir, TIME, config))


def keyword_revenue_report_arrival(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The whole job in arrival order, hit times unused."""
    return reports.rank_by_revenue(keyword_revenue(spark, tables_dir, ARRIVAL, config))


def keyword_revenue_report_dedup(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The event-time report with repeated deliveries counted once."""
    hits, dictionary = _load(spark, tables_dir, config)
    att = pipeline.attributed_purchases(
        quality.deduplicate_hits(hits), dictionary, TIME, config
    )
    return reports.rank_by_revenue(reports.keyword_revenue(att))


def engine_revenue(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``domain, purchases, revenue`` per engine."""
    return reports.engine_revenue(_attributed(spark, tables_dir, TIME, config))


def keyword_revenue_rollup(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Keyword, engine and total levels: ``level, domain, keyword, revenue``."""
    return reports.keyword_revenue_rollup(_attributed(spark, tables_dir, TIME, config))


def top_keywords_per_engine(
    spark: SparkSession, tables_dir: str, k: int = 10, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The ``k`` highest-revenue keywords of each engine."""
    return reports.top_keywords_per_engine(keyword_revenue(spark, tables_dir, TIME, config), k)


def first_touch_revenue(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Revenue per pair when purchases go to the visitor's earliest touch."""
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = pipeline.enriched_table(hits, dictionary, config)
    credited = attribution.credited_purchases(attribution.credit_first_touch(enriched, TIME))
    return reports.keyword_revenue(
        credited.select(
            F.col("credit.domain").alias("domain"),
            F.col("credit.keyword").alias("keyword"),
            "revenue",
        )
    )


def keyword_revenue_by_day(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``day, domain, keyword, revenue`` by UTC day of purchase."""
    att = _attributed(spark, tables_dir, TIME, config)
    return att.groupBy(times.utc_day(F.col("hit_time")).alias("day"), "domain", "keyword").agg(
        reports.money(F.sum("revenue")).alias("revenue")
    )


def keyword_revenue_for_day(
    spark: SparkSession,
    tables_dir: str,
    day: str | dt.date = "2026-10-15",
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """One UTC day's purchases, credited to touches from any earlier time.

    Attribution runs over the whole table; only the credited purchases are
    filtered to the day.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = (d - dt.date(1970, 1, 1)).days * 86400
    att = _attributed(spark, tables_dir, TIME, config)
    on_day = att.where(F.col("hit_time").between(start, start + 86399))
    return reports.keyword_revenue(on_day)


def keyword_revenue_by_country(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """``country, domain, keyword, revenue`` by purchase country."""
    att = _attributed(spark, tables_dir, TIME, config, keep=("geo_country",))
    return att.groupBy(F.col("geo_country").alias("country"), "domain", "keyword").agg(
        reports.money(F.sum("revenue")).alias("revenue")
    )


def touch_to_purchase_latency(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Seconds from crediting touch to purchase, per engine."""
    audit = purchase_attribution_audit(spark, tables_dir, config).where(
        F.col("hit_time").isNotNull() & F.col("touch_time").isNotNull()
    )
    lag = F.col("hit_time") - F.col("touch_time")
    return audit.groupBy("domain").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg(lag).cast("double").alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def attribution_order_diff(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Pairs whose rounded revenue differs between time and arrival order."""
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = pipeline.enriched_table(hits, dictionary, config, touches_and_sales_only=True)
    by_time, by_arrival = (
        reports.keyword_revenue(pipeline.purchases_with_credit(enriched, order, config))
        .withColumnRenamed("revenue", f"by_{order}")
        for order in (TIME, ARRIVAL)
    )
    zero = F.lit(0).cast(MONEY_2DP)
    both = by_time.join(by_arrival, ["domain", "keyword"], "full_outer").select(
        "domain",
        "keyword",
        F.coalesce("by_time", zero).alias("by_time"),
        F.coalesce("by_arrival", zero).alias("by_arrival"),
    )
    return both.where(F.col("by_time") != F.col("by_arrival")).withColumn(
        "difference", (F.col("by_time") - F.col("by_arrival")).cast(MONEY_2DP)
    )


def keyword_funnel(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Searches, searching visitors, credited purchases and revenue per pair,
    including pairs that never sold."""
    hits, dictionary = _load(spark, tables_dir, config)
    enriched = pipeline.enriched_table(hits, dictionary, config)
    searches = (
        enriched.where(F.col("domain").isNotNull())
        .groupBy("domain", "keyword")
        .agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("ip").alias("visitors"))
    )
    credited = attribution.credited_purchases(
        attribution.credit_last_touch(enriched, TIME, config)
    )
    sales = credited.groupBy(
        F.col("credit.domain").alias("domain"), F.col("credit.keyword").alias("keyword")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    return searches.join(sales, ["domain", "keyword"], "left").select(
        "domain",
        "keyword",
        "touches",
        "visitors",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        reports.money(F.col("revenue")).alias("revenue"),
    )


def revenue_reconciliation(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """One row reconciling all paying purchases with the credited part."""
    hits, dictionary = _load(spark, tables_dir, config)
    credited = pipeline.credited_hits(hits, dictionary, TIME, config)
    paying = F.col("is_purchase") & (F.col("revenue") > 0)
    credited_paying = paying & F.col("credit").isNotNull()
    row = credited.agg(
        F.count_if(F.col("is_purchase")).alias("purchase_hits"),
        F.count_if(paying).alias("paying_hits"),
        F.sum(F.when(paying, F.col("revenue"))).alias("total"),
        F.count_if(credited_paying).alias("attributed_hits"),
        F.sum(F.when(credited_paying, F.col("revenue"))).alias("credited"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    return row.select(
        "purchase_hits",
        "paying_hits",
        reports.money(F.col("total")).alias("total_revenue"),
        "attributed_hits",
        reports.money(F.col("credited")).alias("attributed_revenue"),
        reports.money(F.coalesce("total", zero) - F.coalesce("credited", zero)).alias(
            "unattributed_revenue"
        ),
    )


def run_stats(
    spark: SparkSession, tables_dir: str, order: str = TIME, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """One row: ``hits, attributed, pairs``."""
    hits, dictionary = _load(spark, tables_dir, config)
    return reports.run_stats(pipeline.credited_hits(hits, dictionary, order, config))


def visitor_purchase_summary(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per visitor: hits, touches, paying purchases, revenue, credited
    revenue and first and last hit time."""
    hits, dictionary = _load(spark, tables_dir, config)
    credited = pipeline.credited_hits(hits, dictionary, TIME, config)
    paying = F.col("is_purchase") & (F.col("revenue") > 0)
    return credited.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count("domain").alias("touches"),
        F.count_if(paying).alias("purchases"),
        reports.money(F.sum(F.when(paying, F.col("revenue")))).alias("revenue"),
        reports.money(
            F.sum(F.when(paying & F.col("credit").isNotNull(), F.col("revenue")))
        ).alias("attributed_revenue"),
        F.min("hit_time").alias("first_time"),
        F.max("hit_time").alias("last_time"),
    )


def keyword_param_usage(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Touches per engine and the parameter that supplied their keyword."""
    hits, dictionary = _load(spark, tables_dir, config)
    touched = enrich.add_search_touch(hits.select("referrer"), dictionary, with_param=True)
    # Counting non-null domains and dropping empty groups afterwards keeps
    # the keyword parsing out of the scan's filter.
    return (
        touched.groupBy("domain", "param")
        .agg(F.count("domain").alias("touches"))
        .where(F.col("touches") > 0)
    )


# --------------------------------------------------------- estimates


def approx_top_search_keywords(
    spark: SparkSession, tables_dir: str, k: int = 20, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The ``k`` most searched pairs by touch count.

    Counting is one aggregation with map-side combining; only the top ``k``
    leave each partition of the ranking step.
    """
    hits, dictionary = _load(spark, tables_dir, config)
    touched = enrich.add_search_touch(hits.select("referrer"), dictionary)
    counts = (
        touched.groupBy("domain", "keyword")
        .agg(F.count("domain").alias("touches"))
        .where(F.col("touches") > 0)
    )
    ordering = [F.col("touches").desc(), F.col("domain").asc(), F.col("keyword").asc()]
    top = counts.orderBy(*ordering).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "domain",
        "keyword",
        "touches",
    )


def approx_visitors_per_keyword(
    spark: SparkSession,
    tables_dir: str,
    log_size: int = 14,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimated distinct visitors per searched pair.

    A HyperLogLog sketch of ``2**log_size`` registers, which counts small sets
    almost exactly and is within about 1% for large ones.
    """
    hits, dictionary = _load(spark, tables_dir, config)
    touched = enrich.add_search_touch(hits.select("ip", "referrer"), dictionary)
    # sketches skip empty strings, and the pooled missing address is one
    visitor = F.concat(F.lit("="), clean(F.col("ip")))
    return (
        touched.groupBy("domain", "keyword")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(visitor, F.lit(log_size))).alias("visitors"),
            F.count("domain").alias("__touches"),
        )
        .where(F.col("__touches") > 0)
        .drop("__touches")
    )


def purchase_revenue_quantiles(
    spark: SparkSession,
    tables_dir: str,
    accuracy: int = 10_000,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of credited purchase
    revenue per engine; rank error at most ``1/accuracy`` of the count."""
    att = _attributed(spark, tables_dir, TIME, config)
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = att.groupBy("domain").agg(q.alias("q"))
    return per.select(
        "domain", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sampled_keyword_revenue(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.1,
    seed: int = 42,
    heavy_share: float = 0.001,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Revenue per pair estimated from a sample of visitors, scaled up.

    Visitors are kept whole, so each kept timeline is attributed exactly.
    Visitors holding at least ``heavy_share`` of all hits (proxies, the
    pooled blank address) are always kept with weight 1 - there are at most
    ``1 / heavy_share`` of them, so that list is broadcast. Other visitors
    are kept by a seeded hash of the address with probability ``fraction``
    and weighted ``1 / fraction``. ``sampled_purchases`` counts the credited
    purchases behind each estimate.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    hits, dictionary = _load(spark, tables_dir, config)
    visitor = clean(F.col("ip"))
    total = hits.select(F.count(F.lit(1))).scalar()
    heavy = (
        hits.groupBy(visitor.alias("__visitor"))
        .agg(F.count(F.lit(1)).alias("__hits"))
        .where(F.col("__hits") >= total * F.lit(heavy_share))
        .select("__visitor", F.lit(True).alias("__heavy"))
    )
    buckets = 1_000_000
    picked = F.pmod(F.xxhash64(visitor, F.lit(seed)), F.lit(buckets)) < int(fraction * buckets)
    tagged = hits.withColumn("__visitor", visitor).join(F.broadcast(heavy), "__visitor", "left")
    kept = tagged.where(F.col("__heavy").isNotNull() | picked).withColumn(
        "__heavy", F.col("__heavy").isNotNull()
    )
    att = pipeline.attributed_purchases(
        kept.drop("__visitor"), dictionary, TIME, config, keep=("__heavy",)
    )
    zero = F.lit(0).cast("decimal(38,6)")
    whole = F.coalesce(F.sum(F.when(F.col("__heavy"), F.col("revenue"))), zero)
    sampled = F.coalesce(F.sum(F.when(~F.col("__heavy"), F.col("revenue"))), zero)
    scale = F.lit(Decimal(str(fraction)))
    return att.groupBy("domain", "keyword").agg(
        F.round(whole + sampled / scale, 2).cast(MONEY_2DP).alias("revenue"),
        F.count(F.lit(1)).alias("sampled_purchases"),
    )


# ------------------------------------------------------------ quality


def duplicate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hit_seq, copies`` of hits delivered more than once."""
    return quality.duplicate_hits(read_hits(spark, tables_dir))


def deduplicate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit table with repeated deliveries removed."""
    return quality.deduplicate_hits(read_hits(spark, tables_dir))


def validate_hits(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the hit table into quarantined and accepted hits.

    One write, partitioned by ``status``: ``<out>/status=quarantined`` holds
    the hits with their ``reasons`` and ``<out>/status=accepted`` the rest.
    Returns ``hit_seq, reason`` read back from the quarantine.
    """
    path = out_dir or new_job_dir(spark, "validated_hits")
    checked = quality.hit_problems(read_hits(spark, tables_dir)).withColumn(
        "status", F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted")
    )
    # with a file open for each status, a task need not sort its hits by status first
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(writers)
    spark.conf.set(writers, max(2, int(usual)))
    try:
        checked.write.partitionBy("status").parquet(path)
    finally:
        spark.conf.set(writers, usual)
    # read with its schema, as a table without problems, or without rows, has no such folder
    written = spark.read.schema(checked.schema).parquet(path)
    return quality.validation_reasons(written.where(F.col("status") == "quarantined"))


def out_of_order_hits(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Hits that arrived after a later-timed hit of the same visitor."""
    return quality.out_of_order_hits(read_hits(spark, tables_dir), config)


def visitor_hit_counts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest visitor addresses and their share of all hits."""
    return quality.visitor_hit_counts(read_hits(spark, tables_dir), k)


def event_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per event code."""
    return quality.event_code_counts(read_hits(spark, tables_dir))


def unmatched_referrer_hosts(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Referrer hosts outside the dictionary, by traffic."""
    hits, dictionary = _load(spark, tables_dir, config)
    return quality.unmatched_referrer_hosts(hits, dictionary, config)


def engine_host_usage(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Traffic and touches per dictionary host."""
    hits, dictionary = _load(spark, tables_dir, config)
    return quality.engine_host_usage(hits, dictionary)


# ------------------------------------------------------------ report file


def format_report(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The event-time report under its three headers, revenue as text with
    two decimals, plus ``position`` so its order can be checked."""
    from searchcredit.plans.report_file import format_report as formatted

    ranked = keyword_revenue_report(spark, tables_dir, config)
    return formatted(ranked, config, with_position=True)


def write_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_time: dt.datetime | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the event-time report file and return its lines
    (``line_no, line``). ``out_dir`` defaults to a fresh folder in the
    shared checkpoint folder."""
    from searchcredit.plans.report_file import read_lines
    from searchcredit.plans.report_file import write_report as write_file

    ranked = keyword_revenue_report(spark, tables_dir, config)
    path = write_file(ranked, out_dir or new_job_dir(spark, "report"), run_time, config)
    return read_lines(spark, path)


# -------------------------------------------------------------- streaming


def incremental_keyword_revenue(
    spark: SparkSession,
    tables_dir: str,
    runs: int = 4,
    state_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Replay the hit table as ``runs`` daily runs at evenly spaced hit_seq
    marks (plus a repeated last run, which changes nothing) and return the
    running totals: ``domain, keyword, revenue``."""
    from searchcredit.plans import incremental

    hits, dictionary = _load(spark, tables_dir, config)
    fractions = [i / runs for i in range(1, runs)]
    marks = [int(m) for m in hits.approxQuantile("hit_seq", fractions, 0.001)] if fractions else []
    top = hits.agg(F.max("hit_seq")).first()[0]
    state = state_dir or new_job_dir(spark, "incremental_keyword_revenue")
    if top is not None:
        for mark in [*marks, int(top), int(top)]:
            incremental.run_once(hits, dictionary, state, mark, config)
    return incremental.current_totals(spark, state)


# ------------------------------------------------------ further reports


def daily_engine_summary(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per UTC day and engine: touches and searching visitors on that day,
    and purchases made that day credited to the engine (event-time order)
    with their revenue. Hits without a time fall on a null day."""
    hits, dictionary = _load(spark, tables_dir, config)
    credited = pipeline.credited_hits(hits, dictionary, TIME, config)
    day = times.utc_day(F.col("hit_time")).alias("day")
    searches = (
        credited.where(F.col("domain").isNotNull())
        .groupBy(day, "domain")
        .agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("ip").alias("visitors"))
        .select("day", "domain", "touches", "visitors",
                F.lit(0).cast("bigint").alias("purchases"),
                F.lit(None).cast("decimal(38,6)").alias("revenue"))
    )
    sales = (
        attribution.credited_purchases(credited)
        .groupBy(day, F.col("credit.domain").alias("domain"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
        .select("day", "domain",
                F.lit(0).cast("bigint").alias("touches"),
                F.lit(0).cast("bigint").alias("visitors"),
                "purchases", F.col("revenue").cast("decimal(38,6)").alias("revenue"))
    )
    return (
        searches.unionByName(sales)
        .groupBy("day", "domain")
        .agg(
            F.sum("touches").alias("touches"),
            F.sum("visitors").alias("visitors"),
            F.sum("purchases").alias("purchases"),
            reports.money(F.sum("revenue")).alias("revenue"),
        )
    )


def keyword_revenue_within_window(
    spark: SparkSession, tables_dir: str, days: int = 30, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Revenue per pair when a touch only counts for ``days`` days.

    Event-time last touch, kept only when the purchase is at most ``days``
    days after the crediting touch; an older latest touch means no earlier
    touch is recent enough either. Purchases or touches without a time are
    left out, since their age is unknown.
    """
    att = _attributed(spark, tables_dir, TIME, config)
    age = F.col("hit_time") - F.col("credit.hit_time")
    return reports.keyword_revenue(att.where(age.between(0, days * 86400)))
