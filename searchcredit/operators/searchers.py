"""How many visitors search engines bring, and when those buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.functions.times import FIRST_SECOND, LAST_SECOND, utc_day
from searchcredit.operators.attribution import TIME, order_key

#: A sketch keeps up to 2 ** SKETCH_BITS hashed visitors (8 bytes each) and is exact below that.
SKETCH_BITS = 14


def daily_searchers(hits: DataFrame) -> DataFrame:
    """``domain, day, visitors``: a sketch of the different visitors that each engine brought on each day.

    Sketches have a bounded size and can be joined or intersected later without the hits.
    """
    touches = hits.where("domain is not null").select("domain", utc_day(F.col("hit_time")).alias("day"), "ip").where("day is not null")
    # sketches pass over empty text, which stands for the visitors without an address
    visitor = F.concat(F.lit("="), F.col("ip"))
    return touches.groupBy("domain", "day").agg(F.theta_sketch_agg(visitor, SKETCH_BITS).alias("visitors"))


def _over_days(daily: DataFrame, first: int, last: int, name: str) -> DataFrame:
    """For each day of ``daily`` the joined sketch of the days from ``first`` to ``last`` days before it."""
    spread = daily.select("domain", F.explode(F.sequence(F.lit(last), F.lit(first))).alias("ago"), "day", "visitors")
    at = spread.select("domain", F.date_add("day", F.col("ago")).alias("day"), "visitors")
    return at.groupBy("domain", "day").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias(name))


def engine_reach(daily: DataFrame) -> DataFrame:
    """Different visitors over the last 7 and 28 days, and those of the last 7 who also came in the 7 days before.

    ``daily`` as from :func:`daily_searchers`; one row for each of its rows.
    """
    keys = ["domain", "day"]
    reach = daily.select(*keys).join(_over_days(daily, 6, 0, "week"), keys).join(_over_days(daily, 27, 0, "month"), keys)
    reach = reach.join(_over_days(daily, 13, 7, "before"), keys, "left")
    returning = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("week", "before")))
    return reach.select(
        *keys,
        F.theta_sketch_estimate("week").cast("long").alias("visitors_7d"),
        F.theta_sketch_estimate("month").cast("long").alias("visitors_28d"),
        F.coalesce(returning, F.lit(0)).cast("long").alias("returning_7d"),
    )


def search_to_sale(hits: DataFrame) -> DataFrame:
    """``domain, hours, at_risk, sales, bought_share``: the share of searchers who have bought by each hour.

    A visitor counts from the first search touch to the first sale at or after it, or, if there is
    none, to the end of the log as still undecided. At each hour the share of those
    still undecided who buy then reduces the share that has not bought.
    """
    timed = hits.where(F.col("hit_time").between(FIRST_SECOND, LAST_SECOND)).withColumn("at", order_key(TIME))
    firsts = timed.where("domain is not null").groupBy("ip").agg(F.min(F.struct("at", "domain", "hit_time")).alias("touch"))
    sales = timed.where(F.col("is_purchase") & (F.col("revenue") > 0)).select("ip", "at", F.col("hit_time").alias("sold"))
    sold = sales.join(firsts, "ip").where(F.col("at") >= F.col("touch.at")).groupBy("ip").agg(F.min("sold").alias("sold"))
    end = timed.agg(F.max("hit_time").alias("end"))
    visitors = firsts.join(sold, "ip", "left").join(F.broadcast(end))  # one row
    hours = F.expr("(coalesce(sold, end) - touch.hit_time) div 3600")
    counts = visitors.groupBy("touch.domain", hours.alias("hours")).agg(F.count(F.lit(1)).alias("visitors"), F.count("sold").alias("sales"))
    # one row per engine and hour from here on
    by_hour = Window.partitionBy("domain").orderBy("hours")
    undecided = F.sum("visitors").over(by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = counts.withColumn("at_risk", undecided)
    left = F.product(1 - F.col("sales") / F.col("at_risk")).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return curve.withColumn("bought_share", 1 - left).where("sales > 0").select("domain", "hours", "at_risk", "sales", "bought_share")
