"""Crediting hits to the visitor's latest (or earliest) search touch.

Last-touch attribution is a running "last non-null value" over each
visitor's timeline. Partitioning the window by visitor alone would put a
proxy address, or the pooled blank address, into a single task, which no
amount of adaptive execution can split. The timeline is therefore cut into
ordered slices (``bucket``): spans of hit time for event-time order, equal
ranges of ``hit_seq`` for arrival order.

1. A window over ``(ip, bucket)`` gives each hit the latest touch inside its
   slice.
2. A one-row-per-slice table holds each slice's last touch; a window over it
   (partitioned by visitor, one row per slice, so small even for a hot
   visitor) gives the touch carried into each slice from earlier ones.
3. A join on ``(ip, bucket)`` attaches that carried touch; the hit's credit
   is the slice-local touch, else the carried one.

The big side is shuffled once, by ``(ip, bucket)``, and stays partitioned
that way through the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig

TIME = "time"
ARRIVAL = "arrival"
#: Slices of hits without a time lie far below those of any time.
_UNTIMED_BUCKETS = -(2**62)
#: The slice of touches from before the hits at hand.
_BEFORE_ALL = -(2**63)
TOUCH_FIELDS = ("domain", "keyword", "hit_seq", "hit_time")


def _check_order(order: str) -> None:
    if order not in (TIME, ARRIVAL):
        raise ValueError(f"order must be {TIME!r} or {ARRIVAL!r}, not {order!r}")


def order_columns(order: str) -> list[Column]:
    """Visitor timeline order: time (nulls first, then hit_seq) or hit_seq."""
    _check_order(order)
    if order == TIME:
        return [F.col("hit_time").asc_nulls_first(), F.col("hit_seq").asc()]
    return [F.col("hit_seq").asc()]


def order_key(order: str) -> Column:
    """A comparable, never-null key with the same order as ``order_columns``."""
    if order == TIME:
        return F.struct(
            F.col("hit_time").isNotNull().alias("has_time"),
            F.coalesce(F.col("hit_time"), F.lit(0)).alias("t"),
            F.col("hit_seq").alias("s"),
        )
    return F.col("hit_seq")


def slice_column(df: DataFrame, order: str, config: AttributionConfig) -> Column:
    """The ordered slice of each hit's visitor timeline.

    Arrival slices are ranges of ``rows_per_slice`` values of ``hit_seq``,
    which hold no more hits than that however sparse the values are.
    Event-time slices are spans of ``time_bucket_seconds``, or shorter ones
    where the busiest span of ``df`` holds more than ``rows_per_slice`` hits
    (counted with one small aggregate). Hits without a time come first, in
    slices by arrival. Where ``hit_seq`` is a struct, its last field orders hits
    within a part of a file, and each such part is a slice.
    """
    by_arrival = F.floor(F.col("hit_seq") / F.lit(config.rows_per_slice))
    if order == ARRIVAL:
        return by_arrival
    in_span = F.floor(F.col("hit_time") / F.lit(config.time_bucket_seconds)).alias("span")
    counts = df.where(F.col("hit_time").isNotNull()).groupBy(in_span).count()
    busiest = counts.agg(F.max("count")).first()[0] or 1
    span = max(1, config.time_bucket_seconds // -(-busiest // config.rows_per_slice))
    by_time = F.floor(F.col("hit_time") / F.lit(span))
    kind = df.schema["hit_seq"].dataType
    if isinstance(kind, IntegralType):
        return F.coalesce(by_time, F.lit(_UNTIMED_BUCKETS) + by_arrival)
    parts = [
        F.when(F.col("hit_time").isNull(), F.col("hit_seq")[f.name]).otherwise(F.lit(0).cast(f.dataType)).alias(f.name)
        for f in kind.fields[:-1]
    ]
    return F.struct(F.coalesce(by_time, F.lit(_UNTIMED_BUCKETS)).alias("span"), *parts)


def touch_struct() -> Column:
    """The hit's own touch with its position, or null when it has none."""
    return F.when(
        F.col("domain").isNotNull(),
        F.struct(
            F.col("domain").alias("domain"),
            F.col("keyword").alias("keyword"),
            F.col("hit_seq").alias("hit_seq"),
            F.col("hit_time").alias("hit_time"),
        ),
    )


def credit_last_touch(
    enriched: DataFrame,
    order: str = TIME,
    config: AttributionConfig = DEFAULT_CONFIG,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add ``credit``: the latest touch at or before each hit in the visitor's
    order, as ``struct(domain, keyword, hit_seq, hit_time)``, or null.

    ``enriched`` needs ``ip`` (cleaned), ``hit_seq``, ``hit_time``, ``domain``
    and ``keyword``. ``before`` may hold each visitor's latest touch from before
    all of these hits, with the columns of :func:`visitor_last_touch`.
    """
    _check_order(order)
    df = enriched.withColumn("__touch", touch_struct()).withColumn(
        "__bucket", slice_column(enriched, order, config)
    )
    in_slice = Window.partitionBy("ip", "__bucket").orderBy(*order_columns(order))
    df = df.withColumn(
        "__local",
        F.last("__touch", ignorenulls=True).over(
            in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    slices = df.groupBy("ip", "__bucket").agg(
        F.max_by("__touch", F.when(F.col("__touch").isNotNull(), order_key(order))).alias(
            "__slice_last"
        )
    )
    if before is not None:
        first = F.lit(_BEFORE_ALL).alias("__bucket")
        slices = slices.union(before.select("ip", first, F.struct(*TOUCH_FIELDS)))
    earlier = (
        Window.partitionBy("ip")
        .orderBy("__bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = slices.select(
        "ip",
        "__bucket",
        F.last("__slice_last", ignorenulls=True).over(earlier).alias("__carried"),
    ).where(F.col("__carried").isNotNull())
    out = df.join(carried, ["ip", "__bucket"], "left")
    return out.withColumn("credit", F.coalesce(F.col("__local"), F.col("__carried"))).drop(
        "__touch", "__bucket", "__local", "__carried"
    )


def credit_first_touch(enriched: DataFrame, order: str = TIME) -> DataFrame:
    """Add ``credit``: the visitor's earliest touch if it is at or before the
    hit, else null.

    The earliest touch at or before a hit is the visitor's first touch
    overall whenever that one is not later than the hit, so a per-visitor
    aggregate joined back on ``ip`` is enough; adaptive execution splits a
    skewed visitor on the join.
    """
    _check_order(order)
    firsts = (
        enriched.where(F.col("domain").isNotNull())
        .groupBy("ip")
        .agg(F.min_by(touch_struct(), order_key(order)).alias("__first"))
    )
    out = enriched.join(firsts, "ip", "left")
    first_key = (
        F.struct(
            F.col("__first.hit_time").isNotNull(),
            F.coalesce(F.col("__first.hit_time"), F.lit(0)),
            F.col("__first.hit_seq"),
        )
        if order == TIME
        else F.col("__first.hit_seq")
    )
    return out.withColumn(
        "credit", F.when(first_key <= order_key(order), F.col("__first"))
    ).drop("__first")


def credited_purchases(credited: DataFrame) -> DataFrame:
    """Purchases with a credit and revenue above zero."""
    return credited.where(
        F.col("is_purchase") & F.col("credit").isNotNull() & (F.col("revenue") > 0)
    )


def visitor_last_touch(enriched: DataFrame, order: str = TIME) -> DataFrame:
    """Each visitor's last touch hit: ``ip, domain, keyword, hit_seq, hit_time``.

    A plain aggregate: partial aggregation happens before the shuffle, so a
    busy visitor costs one row per map task.
    """
    _check_order(order)
    # Non-touch hits have no ordering value, so max_by skips them; visitors
    # without any touch are dropped after the aggregate.
    last = (
        enriched.groupBy("ip")
        .agg(
            F.max_by(touch_struct(), F.when(F.col("domain").isNotNull(), order_key(order))).alias("t"),
            F.count("domain").alias("__touches"),
        )
        .where(F.col("__touches") > 0)
    )
    return last.select("ip", *[F.col(f"t.{f}").alias(f) for f in TOUCH_FIELDS])


def later_touches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two tables of visitors' last touches as one; ``after`` wins where both know a visitor."""
    both = before.select("ip", F.struct(*TOUCH_FIELDS).alias("t"), F.lit(0).alias("age")).union(
        after.select("ip", F.struct(*TOUCH_FIELDS), F.lit(1))
    )
    return both.groupBy("ip").agg(F.max_by("t", "age").alias("t")).select("ip", "t.*")
