"""Per-hit projections: cleaning, time, search touch, purchase and revenue.

All of these are narrow: no shuffle, one pass, native expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions import events, products, referrers, times
from searchcredit.functions.text import clean
from searchcredit.sources.dictionary import SearchDictionary

CLEANED = ("ip", "referrer", "event_list", "product_list")


def clean_hits(hits: DataFrame) -> DataFrame:
    """Null becomes '' and white space is stripped on the four attribution
    fields; every other column is unchanged."""
    return hits.withColumns({c: clean(F.col(c)) for c in CLEANED})


def cast_hit_time(hits: DataFrame) -> DataFrame:
    """Add ``hit_time``: ``hit_time_gmt`` as whole epoch seconds, or null."""
    return hits.withColumn("hit_time", times.epoch_seconds(F.col("hit_time_gmt")))


def _with_url(hits: DataFrame) -> DataFrame:
    return hits.withColumn("__url", referrers.url_text(F.col("referrer")))


def _with_host(hits: DataFrame) -> DataFrame:
    return _with_url(hits).withColumn("__host", referrers.url_host(F.col("__url")))


def referrer_host(hits: DataFrame) -> DataFrame:
    """Add ``host``: the lower-cased referrer host, or null."""
    return _with_host(hits).withColumnRenamed("__host", "host").drop("__url")


def tag_search_engine(hits: DataFrame, dictionary: SearchDictionary) -> DataFrame:
    """Add ``engine``: the dictionary engine of the referrer's host."""
    out = dictionary.tag_engine(_with_host(hits), "__host", "engine")
    return out.drop("__url", "__host")


def extract_search_keyword(hits: DataFrame, dictionary: SearchDictionary) -> DataFrame:
    """Add ``search_keyword``: the first usable keyword parameter, decoded,
    stripped and lower-cased; null when no parameter gives one."""
    pairs = referrers.query_pairs(F.col("__url"))
    out = _with_url(hits).withColumn(
        "search_keyword", referrers.keyword_from_pairs(pairs, dictionary.params)
    )
    return out.drop("__url")


def add_search_touch(
    hits: DataFrame, dictionary: SearchDictionary, with_param: bool = False
) -> DataFrame:
    """Add ``domain`` and ``keyword``: set together when the referrer is a
    known engine with a usable keyword, otherwise both null.

    The query string is only parsed for engine referrers. With
    ``with_param`` also add ``param``, the parameter that gave the keyword.
    """
    tagged = dictionary.tag_engine(_with_host(hits), "__host", "__engine")
    pairs = F.when(F.col("__engine").isNotNull(), referrers.query_pairs(F.col("__url")))
    tagged = tagged.withColumn("__pairs", pairs)
    keyword = referrers.keyword_from_pairs(F.col("__pairs"), dictionary.params)
    out = tagged.withColumn("keyword", keyword).withColumn(
        "domain", F.when(F.col("keyword").isNotNull(), F.col("__engine"))
    )
    if with_param:
        out = out.withColumn(
            "param", referrers.keyword_param_from_pairs(F.col("__pairs"), dictionary.params)
        )
    return out.drop("__url", "__host", "__engine", "__pairs")


def flag_purchases(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``is_purchase``: the event list holds the purchase code."""
    return hits.withColumn(
        "is_purchase", events.has_code(F.col("event_list"), config.purchase_code)
    )


def product_amounts(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per usable item: ``hit_seq, item_pos, amount``."""
    exploded = hits.select(
        "hit_seq", F.posexplode(products.items(F.col("product_list"))).alias("item_pos", "item")
    )
    amount = products.item_amount(F.col("item"), config.amount_field)
    return (
        exploded.select("hit_seq", F.col("item_pos").cast("int"), amount.alias("amount"))
        .where(F.col("amount").isNotNull())
    )


def malformed_product_items(
    hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per skipped item of a non-empty product list, with the reason."""
    exploded = hits.where(F.coalesce(F.col("product_list"), F.lit("")) != "").select(
        "hit_seq", F.posexplode(F.split(F.col("product_list"), ",")).alias("item_pos", "item")
    )
    reason = products.skip_reason(F.col("item"), config.amount_field)
    return exploded.select(
        "hit_seq", F.col("item_pos").cast("int"), "item", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def add_hit_revenue(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``revenue``: the exact item total of a purchase hit, else 0.

    Adds ``is_purchase`` too when it is missing.
    """
    if "is_purchase" not in hits.columns:
        hits = flag_purchases(hits, config)
    total = products.items_total(F.col("product_list"), config.amount_field)
    return hits.withColumn(
        "revenue", F.when(F.col("is_purchase"), total).otherwise(F.lit(0).cast("decimal(38,6)"))
    )


def enrich_hits(
    hits: DataFrame,
    dictionary: SearchDictionary,
    config: AttributionConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One enriched row per hit.

    Columns: ``hit_seq, ip, hit_time, domain, keyword, is_purchase, revenue``
    plus the raw columns named in ``keep``. ``ip`` is cleaned, so null and
    blank addresses pool into the visitor ''.
    """
    base = hits.select(
        "hit_seq",
        clean(F.col("ip")).alias("ip"),
        times.epoch_seconds(F.col("hit_time_gmt")).alias("hit_time"),
        F.col("referrer"),
        F.col("event_list"),
        F.col("product_list"),
        *keep,
    )
    out = add_hit_revenue(add_search_touch(base, dictionary), config)
    return out.select(
        "hit_seq", "ip", "hit_time", "domain", "keyword", "is_purchase", "revenue", *keep
    )
