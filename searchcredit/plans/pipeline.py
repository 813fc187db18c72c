"""The attribution pipeline as composable steps over a hit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.operators import attribution
from searchcredit.operators.attribution import TIME
from searchcredit.operators.enrich import enrich_hits
from searchcredit.sources.dictionary import SearchDictionary
from searchcredit.sources.tables import read_hits
from searchcredit.sources.workspace import materialize


def load(
    spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, SearchDictionary]:
    """The hit table and the search dictionary of a table directory."""
    return read_hits(spark, tables_dir), SearchDictionary.from_dir(spark, tables_dir, config)


def enriched_table(
    hits: DataFrame,
    dictionary: SearchDictionary,
    config: AttributionConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
    touches_and_sales_only: bool = False,
) -> DataFrame:
    """The enriched hits, written once as a narrow table.

    Attribution reads the enriched rows in several branches (the sliced
    window, the per-slice summary, the join); reading a written table parses
    every URL once instead of once per branch. With
    ``touches_and_sales_only`` only touches and paying purchases are kept:
    other hits never change which touch a purchase is credited to.
    """
    written = materialize(enrich_hits(hits, dictionary, config, keep), "enriched")
    if not touches_and_sales_only:
        return written
    # Applied to the written table, where it is a plain column filter pushed
    # to the parquet scan; before the write it would be pushed into the
    # parsing and evaluate the keyword expression twice.
    return written.where(
        F.col("domain").isNotNull() | (F.col("is_purchase") & (F.col("revenue") > 0))
    )


def credited_hits(
    hits: DataFrame,
    dictionary: SearchDictionary,
    order: str = TIME,
    config: AttributionConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every hit enriched and given its last-touch ``credit``."""
    enriched = enriched_table(hits, dictionary, config, keep)
    return attribution.credit_last_touch(enriched, order, config)


def attributed_purchases(
    hits: DataFrame,
    dictionary: SearchDictionary,
    order: str = TIME,
    config: AttributionConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Credited purchases: ``hit_seq, domain, keyword, revenue`` plus ``ip``,
    ``hit_time``, the full ``credit`` and the ``keep`` columns."""
    enriched = enriched_table(hits, dictionary, config, keep, touches_and_sales_only=True)
    return purchases_with_credit(enriched, order, config, keep)


def purchases_with_credit(
    enriched: DataFrame,
    order: str = TIME,
    config: AttributionConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
    before: DataFrame | None = None,
) -> DataFrame:
    """:func:`attributed_purchases` of hits that are enriched already; ``before`` as in
    :func:`~searchcredit.operators.attribution.credit_last_touch`."""
    credited = attribution.credited_purchases(
        attribution.credit_last_touch(enriched, order, config, before)
    )
    return credited.select(
        "hit_seq",
        F.col("credit.domain").alias("domain"),
        F.col("credit.keyword").alias("keyword"),
        "revenue",
        "ip",
        "hit_time",
        "credit",
        *keep,
    )
