"""What keywords earn: steadied values for bids, and days out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.reports import money
from searchcredit.sources.workspace import materialize

PAIR = ["domain", "keyword"]


def bid_values(earned: DataFrame) -> DataFrame:
    """``domain, keyword, touches, mean_revenue, weight, value``: what one search with each keyword earns.

    ``earned`` has ``domain, keyword, revenue`` of every search touch. A keyword's mean counts by
    how much keywords of the engine differ, against how much searches with one keyword do;
    the engine's mean makes up the rest. Only sums per keyword are compared.
    """
    x = F.col("revenue").cast("double")
    keywords = earned.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("touches"), F.avg(x).alias("mean_revenue"), (F.var_pop(x) * F.count(F.lit(1))).alias("within"))
    n = F.col("touches")
    engines = keywords.groupBy("domain").agg(
        F.count(F.lit(1)).alias("k"), F.sum(n).alias("all"), F.sum(n.cast("double") * n).alias("squares"),
        (F.sum(n * F.col("mean_revenue")) / F.sum(n)).alias("mean"), F.sum("within").alias("within_all"),
    )
    both = keywords.join(engines, "domain")
    between = both.groupBy("domain").agg(F.sum(n * F.pow(F.col("mean_revenue") - F.col("mean"), 2)).alias("between"))
    both = both.join(between, "domain")
    usable = (F.col("k") > 1) & (F.col("all") > F.col("k"))
    noise = F.when(usable, F.col("within_all") / F.nullif(F.col("all") - F.col("k"), F.lit(0)))
    both = both.withColumn("noise", noise)
    spread = F.when(usable, (F.col("between") - (F.col("k") - 1) * F.col("noise")) / F.nullif(F.col("all") - F.col("squares") / F.col("all"), F.lit(0.0)))
    both = both.withColumn("spread", spread)
    weight = F.when(F.col("spread") > 0, n * F.col("spread") / (n * F.col("spread") + F.col("noise"))).otherwise(F.lit(0.0))
    both = both.withColumn("weight", weight)
    value = F.col("weight") * F.col("mean_revenue") + (1 - F.col("weight")) * F.col("mean")
    return both.select(*PAIR, "touches", "mean_revenue", "weight", value.alias("value"))


#: Daily revenue with room for two halvings.
EXACT = "decimal(30,8)"


def _median(value: str) -> Column:
    """The exact median of a group's numbers, as an aggregate; of an even count the mean of the middle two."""
    ordered = F.array_sort(F.collect_list(value))
    middle = F.get(ordered, F.expr(f"cast((count({value}) - 1) div 2 as int)")) + F.get(ordered, F.expr(f"cast(count({value}) div 2 as int)"))
    return (middle * F.lit("0.5").cast("decimal(2,1)")).cast(EXACT)


def odd_days(daily: DataFrame, limit: float = 3.5, reach: int = 3) -> DataFrame:
    """``domain, keyword, day, revenue, expected, score`` of days far from a keyword's trend and weekday.

    ``daily`` has ``domain, keyword, day, revenue``, exact and without null days. The trend is the
    median over ``reach`` days to either side, and a weekday adds the median of what is left. The
    score is the distance from that, against the keyword's usual one. Days are those on
    which any keyword earned; a keyword that earned on less than half of them has a median
    of 0 and is left out before its days are laid out.
    """
    dates = daily.agg(F.array_sort(F.collect_set("day")).alias("days"))
    often = daily.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("earned")).join(F.broadcast(dates)).where("earned * 2 >= size(days)")  # one row of dates
    laid = often.select(*PAIR, F.explode("days").alias("day")).join(daily, [*PAIR, "day"], "left")
    laid = materialize(laid.select(*PAIR, "day", F.coalesce("revenue", F.lit(0)).cast(EXACT).alias("revenue")), "revenue_by_day")
    earning = laid.groupBy(*PAIR).agg(_median("revenue").alias("usual")).where("usual <> 0").select(*PAIR)
    near = F.array_sort(F.collect_list("revenue").over(Window.partitionBy(*PAIR).orderBy("day").rowsBetween(-reach, reach)))
    laid = laid.join(earning, PAIR).withColumn("near", near)
    middle = F.expr("get(near, cast((size(near) - 1) div 2 as int)) + get(near, cast(size(near) div 2 as int))")
    laid = laid.withColumn("trend", (middle * F.lit("0.5").cast("decimal(2,1)")).cast(EXACT)).withColumn("rest", (F.col("revenue") - F.col("trend")).cast(EXACT))
    laid = materialize(laid.select(*PAIR, "day", F.weekday("day").alias("weekday"), "revenue", "trend", "rest"), "revenue_trends")
    seasons = laid.groupBy(*PAIR, "weekday").agg(_median("rest").alias("season"))
    laid = laid.join(seasons, [*PAIR, "weekday"]).withColumn("expected", (F.col("trend") + F.col("season")).cast(EXACT))
    laid = materialize(laid.withColumn("off", F.abs(F.col("revenue") - F.col("expected")).cast(EXACT)), "expected_revenue")
    spreads = laid.groupBy(*PAIR).agg(_median("off").alias("spread")).where("spread <> 0")
    score = 0.6745 * (F.col("revenue") - F.col("expected")).cast("double") / F.col("spread").cast("double")
    odd = laid.join(spreads, PAIR).withColumn("score", score).where(F.abs("score") > limit)
    return odd.select(*PAIR, "day", money(F.col("revenue")).alias("revenue"), money(F.col("expected")).alias("expected"), "score")
