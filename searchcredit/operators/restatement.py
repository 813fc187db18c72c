"""How hits that arrive late change daily reports that are already out.

The report of a UTC day is made at ``REPORT_HOUR`` on the next day, from the hits that have
arrived by then. A touch that arrives later counts only in the reports of later days. It
is therefore put at the start of the first day whose report knows it, and one pass
over each visitor's timeline credits the purchases of all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, MONEY_2DP, AttributionConfig
from searchcredit.functions.times import utc_day
from searchcredit.operators.attribution import TIME, slice_column
from searchcredit.operators.reports import money
from searchcredit.operators.timeline import running
from searchcredit.sources.workspace import materialize

REPORT_HOUR = 6
DAY = 86_400


def report_marks(hits: DataFrame) -> DataFrame:
    """``day, mark`` of every day that has been reported: hits with a ``hit_seq`` below ``mark`` were known.

    The mark is the first arrival with a time at or past the report. Times beyond the
    year 9999 are errors and set none. There is a row per calendar day at most.
    """
    dated = hits.where(utc_day(F.col("hit_time")).isNotNull())
    passed = utc_day(F.col("hit_time") - (DAY + REPORT_HOUR * 3600))
    firsts = dated.groupBy(passed.alias("day")).agg(F.min("hit_seq").alias("first"))
    days = dated.select(utc_day(F.col("hit_time")).alias("day"), F.lit(None).cast("long").alias("first")).distinct()
    known = firsts.union(days).where(F.col("day").isNotNull()).groupBy("day").agg(F.min("first").alias("first"))
    marks = known.select("day", F.min("first").over(Window.orderBy(F.col("day").desc())).alias("mark"))
    return marks.where(F.col("mark").isNotNull())


def _touches_when_known(hits: DataFrame, marks: DataFrame, config: AttributionConfig) -> DataFrame:
    """``ip, hit_time, hit_seq, touch``: touches at the place from which reports count them."""
    touch = F.struct(F.col("hit_time").isNotNull().alias("timed"), "hit_time", "hit_seq", "domain", "keyword")
    # times past the calendar come after every purchase that is reported
    touches = hits.where(F.col("domain").isNotNull() & (utc_day(F.col("hit_time")).isNotNull() | (F.coalesce("hit_time", F.lit(0)) <= 0)))
    touches = touches.select("ip", touch.alias("touch"), F.struct("hit_seq", F.lit(1).alias("kind")).alias("at"), F.lit(None).cast("date").alias("day"))
    reports = marks.select(F.lit(None).cast("string"), F.lit(None).cast(touches.schema["touch"].dataType), F.struct("mark", F.lit(0)), "day")
    both = touches.union(reports).withColumn("piece", F.floor(F.col("at.hit_seq") / F.lit(config.rows_per_slice)))
    known = running(both, [], "piece", "at", F.col("day"), "min", "known", backwards=True)
    known = known.where("touch is not null and known is not null")
    late = F.coalesce(F.col("known") > utc_day(F.col("touch.hit_time")), F.lit(True))
    in_time = known.where(~late).select("ip", "touch.hit_time", "touch.hit_seq", "touch")
    held_back = known.where(late).groupBy("ip", "known").agg(F.max("touch").alias("touch"))
    start = F.unix_date("known").cast("long") * DAY
    return in_time.union(held_back.select("ip", start, F.lit(-(2**63)), "touch"))


def first_reported(hits: DataFrame, marks: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``day, domain, keyword, revenue`` as each day's report first gave it, from enriched ``hits``."""
    touches = _touches_when_known(hits, marks, config)
    sales = hits.where(F.col("is_purchase") & (F.col("revenue") > 0)).withColumn("day", utc_day(F.col("hit_time")))
    sales = sales.join(marks, "day").where(F.col("hit_seq") < F.col("mark"))
    events = touches.withColumns({"day": F.lit(None).cast("date"), "revenue": F.lit(None).cast("decimal(38,6)")}).unionByName(
        sales.select("ip", "hit_time", "hit_seq", "day", "revenue"), allowMissingColumns=True
    )
    events = materialize(events, "report_events")
    events = events.withColumn("piece", slice_column(events, TIME, config)).withColumn("at", F.struct("hit_time", "hit_seq"))
    credited = running(events, ["ip"], "piece", "at", F.col("touch"), "max", "credit").where("day is not null and credit is not null")
    return credited.groupBy("day", "credit.domain", "credit.keyword").agg(money(F.sum("revenue")).alias("revenue"))


def restated(first: DataFrame, final: DataFrame) -> DataFrame:
    """Rows of two daily reports that differ, a missing one counting as 0.00."""
    keys = ["day", "domain", "keyword"]
    both = first.withColumnRenamed("revenue", "first").join(final.withColumnRenamed("revenue", "final"), keys, "full")
    zero = F.lit(0).cast(MONEY_2DP)
    both = both.select(*keys, F.coalesce("first", zero).alias("first_revenue"), F.coalesce("final", zero).alias("final_revenue"))
    difference = (F.col("final_revenue") - F.col("first_revenue")).cast(MONEY_2DP)
    return both.where("first_revenue <> final_revenue").withColumn("difference", difference)
