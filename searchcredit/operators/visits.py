"""Visits: runs of a visitor's hits without a long pause.

Hits of one visitor within the same ``pause`` seconds of the clock always belong to one
visit. They are summed up first, so a busy visitor sends one row for each such part
of the log, and only those parts are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.functions.events import has_code
from searchcredit.functions.times import FIRST_SECOND, LAST_SECOND
from searchcredit.operators.reports import money
from searchcredit.operators.timeline import running
from searchcredit.sources.workspace import materialize

PAUSE = 1800
#: Steps towards a purchase and the event codes that mark them, in order.
STAGES = {"viewed": "2", "carted": "12", "checked_out": "11", "purchased": "1"}


def part_columns(pause: int = PAUSE) -> list[Column]:
    """Which part of the log a hit is in, as ``part`` and ``early``."""
    # division cuts towards zero, so times before 1970 are told apart
    return [F.expr(f"hit_time div {pause}").alias("part"), (F.col("hit_time") < 0).alias("early")]


def visit_parts(hits: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Parts of visits with their ``visit_no``; ``hits`` is enriched and has ``page_url``."""
    place = F.struct("hit_time", "hit_seq")
    sale = F.col("is_purchase") & (F.col("revenue") > 0)
    parts = (
        hits.where(F.col("hit_time").isNotNull())
        .groupBy("ip", *part_columns(pause))
        .agg(
            F.min("hit_time").alias("start_time"),
            F.max("hit_time").alias("end_time"),
            F.count(F.lit(1)).alias("hits"),
            F.min_by("page_url", place).alias("entry_url"),
            F.min(F.when(F.col("domain").isNotNull(), F.struct("hit_time", "hit_seq", "domain", "keyword"))).alias("touch"),
            F.count_if(sale).alias("purchases"),
            F.sum(F.when(sale, F.col("revenue"))).alias("revenue"),
        )
    )
    in_order = Window.partitionBy("ip").orderBy("start_time")
    silence = F.try_subtract("start_time", F.lag("end_time").over(in_order))
    fresh = parts.withColumn("fresh", F.coalesce(silence > pause, F.lit(True)).cast("long"))
    return fresh.withColumn("visit_no", F.sum("fresh").over(in_order)).drop("fresh")


def visits(parts: DataFrame) -> DataFrame:
    """One row per visit, from its parts: when, how long, where it began, its first touch and its sales."""
    whole = parts.groupBy("ip", "visit_no").agg(
        F.min("start_time").alias("first"),
        F.max("end_time").alias("last"),
        F.sum("hits").alias("hits"),
        F.min_by("entry_url", "start_time").alias("entry_url"),
        F.min("touch").alias("touch"),
        F.sum("purchases").alias("purchases"),
        money(F.sum("revenue")).alias("revenue"),
    )
    return whole.select(
        "ip", "visit_no", F.col("first").alias("start_time"), F.col("last").alias("end_time"), "hits",
        "entry_url", "touch.domain", "touch.keyword", "purchases", "revenue",
    )


def shopping_funnel(hits: DataFrame, parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Per engine, the visits and how many of them reached each of STAGES in turn.

    ``hits`` also has ``event_list``. A stage is reached at the first hit with its code at
    or after the hit that reached the stage before. Each stage is one aggregate, so
    a visit of any length is never ordered in one task.
    """
    marked = hits.where(F.col("hit_time").isNotNull()).select(
        "ip", *part_columns(pause), F.struct("hit_time", "hit_seq").alias("place"),
        *[has_code(F.col("event_list"), code).alias(stage) for stage, code in STAGES.items()],
    )
    marked = marked.where(" or ".join(STAGES)).join(parts.select("ip", "part", "early", "visit_no"), ["ip", "part", "early"])
    marked = materialize(marked.drop("part", "early"), "funnel_hits")
    reached, depths = None, None
    for depth, stage in enumerate(STAGES, 1):
        found = marked.where(stage)
        if reached is not None:
            found = found.join(reached, ["ip", "visit_no"]).where("place >= since")
        reached = materialize(found.groupBy("ip", "visit_no").agg(F.min("place").alias("since")), f"funnel_{stage}")
        level = reached.select("ip", "visit_no", F.lit(depth).alias("depth"))
        depths = level if depths is None else depths.union(level)
    deepest = depths.groupBy("ip", "visit_no").agg(F.max("depth").alias("depth"))
    counts = [F.count_if(F.col("depth") >= depth).alias(stage) for depth, stage in enumerate(STAGES, 1)]
    return visits(parts).join(deepest, ["ip", "visit_no"], "left").groupBy("domain").agg(F.count(F.lit(1)).alias("visits"), *counts)


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """``day, peak_visits, peak_time``: the most visits open in one second of each UTC day, and the first such second.

    ``visits`` has ``start_time`` and ``end_time``, both included. Visits are counted in and
    out at the seconds where they start and end; a running total over days, each ordered
    by itself, gives the open ones. Seconds outside the years 1 to 9999 are left out.
    """
    inside = visits.select(F.greatest("start_time", F.lit(FIRST_SECOND)).alias("start"), F.least("end_time", F.lit(LAST_SECOND)).alias("end")).where("start <= end")
    inside = materialize(inside.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n")), "open_visits")
    day = lambda second: F.floor(F.col(second) / 86400)
    # every day with an open visit has its first second looked at
    days = inside.select(day("start").alias("first"), day("end").alias("last")).distinct()
    days = days.select(F.explode(F.sequence("first", "last")).alias("day")).distinct()
    changes = inside.select(F.col("start").alias("second"), "n").union(inside.select(F.col("end") + 1, -F.col("n")))
    changes = changes.union(days.select(F.col("day") * 86400, F.lit(0).cast("long")))
    changes = changes.groupBy("second").agg(F.sum("n").alias("change")).withColumn("day", day("second"))
    opened = running(materialize(changes, "visit_changes"), [], "day", "second", F.col("change"), "sum", "open")
    peaks = opened.groupBy("day").agg(F.max(F.struct("open", (-F.col("second")).alias("before"))).alias("peak")).where("peak.open > 0")
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.open").alias("peak_visits"), (-F.col("peak.before")).alias("peak_time"))
