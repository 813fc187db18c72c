"""Products bought together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions import products
from searchcredit.sources.workspace import materialize


def baskets(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``products``: the different product names of each paying purchase that has any, in order.

    ``hits`` is enriched and has ``product_list``; rows that share a ``hit_seq`` are one purchase.
    """
    usable = F.filter(products.items(F.col("product_list")), lambda i: products.item_amount(i, config.amount_field).isNotNull())
    names = F.transform(usable, lambda i: products.item_name(i, config.name_field))
    held = F.array_sort(F.array_distinct(F.filter(names, lambda name: name.isNotNull() & (name != ""))))
    paid = hits.where(F.col("is_purchase") & (F.col("revenue") > 0)).dropDuplicates(["hit_seq"])
    return paid.select(held.alias("products")).where(F.size("products") > 0)


def bought_together(baskets: DataFrame, least: int = 2, share: float = 0.001) -> DataFrame:
    """``products, purchases, lift`` of each set of two products or more that enough baskets hold.

    Enough are ``least`` baskets and a ``share`` of all. A set is left out if a larger one
    comes in as many baskets. Frequent sets come from conditional prefix trees, which Spark
    builds for groups of products separately.
    """
    baskets = materialize(baskets, "baskets")
    total = baskets.count()
    if not total:
        return baskets.select("products", F.lit(0).cast("long").alias("purchases"), F.lit(0.0).alias("lift"))
    enough = max(least, math.ceil(round(total * share, 6)))
    # half a basket less, as the product of share and total may be rounded up
    growth = FPGrowth(itemsCol="products", minSupport=min(1.0, (enough - 0.5) / total))
    sets = growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("products"), F.col("freq").alias("purchases"))
    sets = materialize(sets, "product_sets")
    # a larger set with the same count has one with a single product more, too
    smaller = sets.where(F.size("products") > 2).select(F.explode(F.transform("products", lambda p: F.array_remove("products", p))).alias("products"), "purchases")
    closed = sets.where(F.size("products") > 1).join(smaller, ["products", "purchases"], "left_anti")
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("product"), (F.col("purchases") / total).alias("held"))
    chance = closed.select("products", "purchases", F.explode("products").alias("product")).join(single, "product")
    return chance.groupBy("products", "purchases").agg(F.product("held").alias("chance")).select("products", "purchases", (F.col("purchases") / total / F.col("chance")).alias("lift"))
