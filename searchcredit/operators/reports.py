"""Aggregations and rankings over credited purchases.

Inputs are "attributed" frames with ``domain, keyword, revenue`` (revenue
exact, ``decimal(38,6)``). Money is summed exactly and rounded half-up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, MONEY_2DP, AttributionConfig
from searchcredit.functions import products


def money(total: Column) -> Column:
    """Round an exact sum half-up to 2 decimals; an empty sum is 0.00."""
    return F.coalesce(F.round(total, 2), F.lit(0)).cast(MONEY_2DP)


def keyword_revenue(attributed: DataFrame) -> DataFrame:
    """``domain, keyword, revenue``: one row per credited pair."""
    return attributed.groupBy("domain", "keyword").agg(money(F.sum("revenue")).alias("revenue"))


def engine_revenue(attributed: DataFrame) -> DataFrame:
    """``domain, purchases, revenue`` per engine."""
    return attributed.groupBy("domain").agg(
        F.count(F.lit(1)).alias("purchases"), money(F.sum("revenue")).alias("revenue")
    )


def revenue_band(revenue: Column, per_octave: int = 64) -> Column:
    """A coarse band that never decreases as revenue grows: ``per_octave``
    bands per doubling (about 1% of value each), zero alone, negatives
    mirrored below it. Equal revenues always share a band. A decimal(38,2)
    spans fewer than 130 doublings, so there are at most a few tens of
    thousands of bands whatever the data."""
    r = revenue.cast("double")
    level = F.floor(F.log2(F.abs(r)) * F.lit(per_octave)) + F.lit(1 << 20)
    return (
        F.when(r > 0, level).when(r < 0, -level).otherwise(F.lit(0)).cast("bigint")
    )


def rank_by_revenue(totals: DataFrame) -> DataFrame:
    """Add ``position`` 1..n: revenue descending, then domain, then keyword.

    Exact and distributed: rows that agree in revenue, domain and the start of
    the keyword are ranked in a window of their own, so a common revenue is
    split too. Where such a group starts comes from running counts, first over
    the groups of a revenue band, then over one row per band (a table bounded
    by the number of possible bands, so it is broadcast). Equal revenues share
    a band, so the order across bands is the revenue order.
    """
    group = ["revenue", "domain", "__head"]
    headed = totals.withColumn("__head", F.left(F.col("keyword"), F.lit(3)))
    groups = headed.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    groups = groups.withColumn("__band", revenue_band(F.col("revenue")))
    bands = groups.groupBy("__band").agg(F.sum("__n").alias("__size"))
    bands = bands.select(
        "__band",
        (
            F.sum("__size").over(Window.orderBy(F.col("__band").desc())) - F.col("__size")
        ).alias("__above"),
    )
    in_band = Window.partitionBy("__band").orderBy(
        F.col("revenue").desc(), F.col("domain").asc(), F.col("__head").asc()
    )
    starts = groups.withColumn("__before", F.sum("__n").over(in_band) - F.col("__n")).join(
        F.broadcast(bands), "__band"
    )
    in_group = Window.partitionBy(*group).orderBy(F.col("keyword").asc())
    ranked = headed.withColumn("__pos", F.row_number().over(in_group)).join(starts, group)
    return ranked.select(
        (F.col("__above") + F.col("__before") + F.col("__pos")).cast("int").alias("position"),
        "domain",
        "keyword",
        "revenue",
    )


def keyword_revenue_rollup(attributed: DataFrame) -> DataFrame:
    """Keyword, engine and grand-total levels in one result.

    One rollup pass computes all three levels. A grouped aggregate yields no
    row on empty input, so a default grand-total row is merged in; the merge
    runs over the already aggregated result.
    """
    rolled = attributed.rollup("domain", "keyword").agg(
        F.round(F.sum("revenue"), 2).alias("revenue"), F.grouping_id().alias("gid")
    )
    levels = rolled.select(
        F.when(F.col("gid") == 0, "keyword").when(F.col("gid") == 1, "engine").otherwise("total")
        .alias("level"),
        "domain",
        "keyword",
        "revenue",
    )
    default_total = levels.sparkSession.range(1).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("string").alias("keyword"),
        F.lit(None).cast(levels.schema["revenue"].dataType).alias("revenue"),
    )
    return (
        levels.unionByName(default_total)
        .groupBy("level", "domain", "keyword")
        .agg(money(F.max("revenue")).alias("revenue"))
    )


def top_keywords_per_engine(totals: DataFrame, k: int = 10, salt: int = 64) -> DataFrame:
    """The ``k`` best keywords of each engine: ``domain, rank, keyword, revenue``.

    Two stages keep any engine's vocabulary out of a single task: the best
    ``k`` of each (engine, keyword-hash) group survive, then each engine
    ranks at most ``salt * k`` survivors. Every overall top-``k`` keyword is
    in the top ``k`` of its own group, so the result is exact.
    """
    order = [F.col("revenue").desc(), F.col("keyword").asc()]
    grouped = totals.withColumn("__salt", F.pmod(F.xxhash64("keyword"), F.lit(salt)))
    survivors = grouped.withColumn(
        "__r", F.row_number().over(Window.partitionBy("domain", "__salt").orderBy(*order))
    ).where(F.col("__r") <= k)
    w = Window.partitionBy("domain").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("domain", "rank", "keyword", "revenue")
    )


def run_stats(credited: DataFrame) -> DataFrame:
    """One row: hits read, purchases credited, distinct credited pairs.

    ``credited`` has one row per hit with ``is_purchase``, ``revenue`` and
    ``credit``.
    """
    ok = F.col("is_purchase") & F.col("credit").isNotNull() & (F.col("revenue") > 0)
    pair = F.when(ok, F.struct(F.col("credit.domain"), F.col("credit.keyword")))
    return credited.agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(ok).alias("attributed"),
        F.count_distinct(pair).alias("pairs"),
    )


def keyword_product_affinity(purchases: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``keyword, product, purchases, revenue, lift`` of every keyword and a product its searchers bought.

    ``purchases`` has ``hit_seq, keyword, product_list`` of credited purchases; rows that
    share a ``hit_seq`` are copies, and each counts. ``lift`` compares how often the
    keyword's purchases hold the product with how often all do.
    """
    copies = purchases.groupBy("hit_seq", "keyword", "product_list").agg(F.count(F.lit(1)).alias("n"))
    items = copies.select("hit_seq", "keyword", "n", F.explode(products.items(F.col("product_list"))).alias("item"))
    items = items.select(
        "hit_seq", "keyword", "n", products.item_name(F.col("item"), config.name_field).alias("product"),
        products.item_amount(F.col("item"), config.amount_field).alias("amount"),
    ).where("amount is not null and product <> ''")
    held = items.groupBy("hit_seq", "keyword", "product").agg(F.max("n").alias("n"), F.sum(F.col("amount") * F.col("n")).alias("revenue"))
    pairs = held.groupBy("keyword", "product").agg(F.sum("n").alias("purchases"), money(F.sum("revenue")).alias("revenue"))
    of_keyword = purchases.groupBy("keyword").agg(F.count(F.lit(1)).alias("of_keyword"))
    of_product = pairs.groupBy("product").agg(F.sum("purchases").alias("of_product"))
    total = purchases.select(F.count(F.lit(1))).scalar()
    expected = F.col("of_keyword").cast("double") * F.col("of_product")
    return pairs.join(of_keyword, "keyword").join(of_product, "product").select(
        "keyword", "product", "purchases", "revenue", (F.col("purchases").cast("double") * total / expected).alias("lift")
    )
