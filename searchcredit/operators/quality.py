"""Data-quality views of a hit table: repeats, bad fields, late arrivals,
busy visitors, event codes and referrer hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions import events, referrers, times
from searchcredit.functions.text import clean, strip
from searchcredit.operators.attribution import ARRIVAL, slice_column
from searchcredit.operators.enrich import add_search_touch, referrer_host
from searchcredit.sources.dictionary import SearchDictionary


def duplicate_hits(hits: DataFrame) -> DataFrame:
    """``hit_seq, copies`` for every hit_seq delivered more than once."""
    return (
        hits.groupBy("hit_seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """One row per hit_seq; rows sharing a hit_seq are identical copies."""
    return hits.dropDuplicates(["hit_seq"])


def hit_problems(hits: DataFrame) -> DataFrame:
    """Add ``reasons``: why a hit cannot be placed in time or tied to a
    visitor (``missing_time``, ``bad_time``, ``missing_ip``, ``padded_ip``)."""
    raw_time = strip(F.coalesce(F.col("hit_time_gmt"), F.lit("")))
    cleaned_ip = clean(F.col("ip"))
    reasons = F.array(
        F.when(raw_time == "", F.lit("missing_time")),
        F.when(
            (raw_time != "") & times.epoch_seconds(F.col("hit_time_gmt")).isNull(),
            F.lit("bad_time"),
        ),
        F.when(cleaned_ip == "", F.lit("missing_ip")),
        F.when(F.col("ip").isNotNull() & (F.col("ip") != cleaned_ip), F.lit("padded_ip")),
    )
    return hits.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def validation_reasons(checked: DataFrame) -> DataFrame:
    """``hit_seq, reason``: one row per hit and reason that applies."""
    return checked.select("hit_seq", F.explode("reasons").alias("reason"))


def out_of_order_hits(
    hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Hits that arrived after a later-timed hit of the same visitor.

    ``lateness_seconds`` is the largest earlier-arrived hit time minus the
    hit's own. The running maximum uses the same visitor slicing as the
    attribution, so a busy visitor spreads over many tasks. Copies of a hit
    share its time and hit_seq, so they never make it late; the result is
    made distinct per hit_seq at the end.
    """
    timed = hits.select(
        "hit_seq",
        clean(F.col("ip")).alias("ip"),
        times.epoch_seconds(F.col("hit_time_gmt")).alias("hit_time"),
    ).where(F.col("hit_time").isNotNull())
    sliced = timed.withColumn("__bucket", slice_column(timed, ARRIVAL, config))
    before = (
        Window.partitionBy("ip", "__bucket")
        .orderBy("hit_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.withColumn("__local_max", F.max("hit_time").over(before))
    slice_max = local.groupBy("ip", "__bucket").agg(F.max("hit_time").alias("__slice_max"))
    earlier = (
        Window.partitionBy("ip").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = slice_max.select(
        "ip", "__bucket", F.max("__slice_max").over(earlier).alias("__carried_max")
    ).where(F.col("__carried_max").isNotNull())
    joined = local.join(carried, ["ip", "__bucket"], "left")
    latest = F.greatest(F.col("__local_max"), F.col("__carried_max"))
    return (
        joined.withColumn("lateness_seconds", latest - F.col("hit_time"))
        .where(F.col("lateness_seconds") > 0)
        .select("hit_seq", "ip", "hit_time", "lateness_seconds")
        .dropDuplicates(["hit_seq"])
    )


def visitor_hit_counts(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest cleaned addresses with their share of all hits."""
    per_visitor = hits.groupBy(clean(F.col("ip")).alias("ip")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    total = hits.select(F.count(F.lit(1))).scalar()
    top = per_visitor.orderBy(F.col("hits").desc(), F.col("ip").asc()).limit(k)
    w = Window.orderBy(F.col("hits").desc(), F.col("ip").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ip",
        "hits",
        (F.col("hits") / total).cast("double").alias("share"),
    )


def event_code_counts(hits: DataFrame) -> DataFrame:
    """``code, hits``: hits whose event list holds each stripped code."""
    codes = hits.select(
        F.explode(F.array_distinct(events.event_codes(F.col("event_list")))).alias("code")
    )
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("hits"))


def unmatched_referrer_hosts(
    hits: DataFrame,
    dictionary: SearchDictionary,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Referrer hosts outside the engine dictionary and the shop's own hosts,
    with their traffic and how much of it carries a keyword parameter."""
    hosted = referrer_host(hits.select("referrer"))
    tagged = dictionary.tag_engine(hosted, "host", "__engine")
    unmatched = tagged.where(
        F.col("host").isNotNull()
        & F.col("__engine").isNull()
        & ~F.col("host").isin(*config.own_hosts)
    )
    url = referrers.url_text(F.col("referrer"))
    keyword = referrers.keyword_from_pairs(referrers.query_pairs(url), dictionary.params)
    return unmatched.groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"), F.count(keyword).alias("with_keyword")
    )


def engine_host_usage(hits: DataFrame, dictionary: SearchDictionary) -> DataFrame:
    """``host, engine, hits, touches`` for every dictionary host, seen or not."""
    touched = add_search_touch(referrer_host(hits.select("referrer")), dictionary)
    tagged = dictionary.tag_engine(touched, "host", "__engine")
    usage = (
        tagged.where(F.col("__engine").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("hits"), F.count("domain").alias("touches"))
    )
    return (
        dictionary.hosts.join(usage, "host", "left")
        .select(
            "host",
            "engine",
            F.coalesce(F.col("hits"), F.lit(0)).alias("hits"),
            F.coalesce(F.col("touches"), F.lit(0)).alias("touches"),
        )
    )
