"""Attribution that looks at all search touches on the way to a purchase.

Inputs are enriched hits; only touches and paying purchases matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.operators.attribution import TIME, order_key, slice_column
from searchcredit.operators.timeline import running
from searchcredit.sources.workspace import materialize


def _placed(hits: DataFrame, config: AttributionConfig) -> DataFrame:
    return hits.withColumn("piece", slice_column(hits, TIME, config)).withColumn("at", order_key(TIME))


def shared_revenue(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``domain, keyword, revenue`` when every purchase is split equally among the
    visitor's touches up to it.

    A purchase is divided by the number of touches at or before it; a touch then earns
    the parts of all purchases at or after it.
    """
    touch = F.col("domain").isNotNull().cast("long")
    counted = running(_placed(hits, config), ["ip"], "piece", "at", touch, "sum", "touches")
    paid = F.when(F.col("is_purchase") & (F.col("revenue") > 0) & (F.col("touches") > 0), F.col("revenue").cast("double") / F.col("touches"))
    counted = materialize(counted.select("ip", "piece", "at", "domain", "keyword", F.coalesce(paid, F.lit(0.0)).alias("part")), "purchase_parts")
    earned = running(counted, ["ip"], "piece", "at", F.col("part"), "sum", "earned", backwards=True)
    pairs = earned.where(F.col("domain").isNotNull()).groupBy("domain", "keyword").agg(F.sum("earned").alias("revenue"))
    return pairs.where(F.col("revenue") > 0)


def journey_steps(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each touch or sale with its ``journey`` number and ``source``, the engine before it in that journey.

    A sale ends a journey, after any touch on the same hit. ``hits`` has each hit once.
    """
    sale = F.col("is_purchase") & (F.col("revenue") > 0)
    placed = _placed(hits.withColumn("sale", sale), config).select("ip", "piece", "at", "domain", "sale", "revenue")
    numbered = materialize(running(placed, ["ip"], "piece", "at", F.col("sale").cast("long"), "sum", "sales"), "numbered_journeys")
    step = F.struct("at", "sale", "domain")
    linked = running(numbered, ["ip"], "piece", "at", step, "max", "before", own=False)
    return linked.select(
        "ip", (F.col("sales") - F.col("sale").cast("long")).alias("journey"), "domain", "sale", "revenue",
        F.when(~F.col("before.sale"), F.col("before.domain")).alias("source"),
    )


def removal_effects(steps: dict[tuple[str | None, str | None], int]) -> dict[str, float]:
    """By how much the chance of a sale falls without each engine.

    ``steps`` counts the steps between engines; a source of None is the start and a
    target of None a sale. Steps into an engine that no step leaves ended without a
    sale. Empty where nothing was sold.
    """
    engines = sorted({target for _, target in steps if target is not None})
    entered = np.array([sum(n for (_, target), n in steps.items() if target == e) for e in engines], float)
    start = np.array([steps.get((None, e), 0) for e in engines], float)
    sold = np.array([steps.get((e, None), 0) for e in engines], float)
    if not sold.sum():
        return {}
    moves = np.array([[steps.get((a, b), 0) for b in engines] for a in engines], float) / entered[:, None]
    start, sold = start / start.sum(), sold / entered

    def chance(present: np.ndarray) -> float:
        return float((start * present) @ np.linalg.solve(np.eye(len(engines)) - moves * present, sold))

    every = chance(np.ones(len(engines)))
    return {e: 1 - chance(np.arange(len(engines)) != k) / every for k, e in enumerate(engines)}


def engine_removal_effect(hits: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``domain, journeys, removal_effect, revenue`` per engine on any journey.

    Only counts between engines reach the driver; the dictionary bounds their number.
    """
    steps = materialize(journey_steps(hits.dropDuplicates(["hit_seq"]), config), "journey_steps")
    last = F.coalesce("domain", "source")
    arrivals = steps.where("domain is not null").select("source", F.col("domain").alias("target"))
    sales = steps.where(F.col("sale") & last.isNotNull())
    counted = arrivals.union(sales.select(last, F.lit(None).cast("string"))).groupBy("source", "target").count().collect()
    effects = removal_effects({(r["source"], r["target"]): r["count"] for r in counted})
    total = float(sales.agg(F.sum("revenue")).first()[0] or 0)
    whole = sum(effects.values())
    rows = [(e, effect, total * effect / whole) for e, effect in effects.items()]
    found = steps.sparkSession.createDataFrame(rows, "domain string, removal_effect double, revenue double")
    journeys = steps.where("domain is not null").select("domain", "ip", "journey").distinct().groupBy("domain").agg(F.count(F.lit(1)).alias("journeys"))
    return journeys.join(found, "domain").select("domain", "journeys", "removal_effect", "revenue")
