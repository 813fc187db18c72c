"""Page sequences that many visits follow, with or without other pages between.

Paths grow by one page at a time. A longer path is looked for only if both shorter ones in it,
without its first and without its last page, have visits enough. Visits with the same pages are
counted as one. Tasks hold some visits and some paths each, and follow a path in all of their
visits at once. A visit of very many pages is kept in blocks: each has its own
pages and, for all that come later, where each page comes first, so no task holds such a visit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.functions.text import clean
from searchcredit.operators.attribution import TIME, order_key, slice_column
from searchcredit.operators.timeline import running
from searchcredit.operators.visits import part_columns
from searchcredit.sources.workspace import materialize

VISIT = ["ip", "visit_no"]
#: Visits of more pages than this are kept in blocks.
WHOLE = 65_536
#: Pages in a block of a visit.
BLOCK = 256
#: Pages of visits, and paths, that a task holds at once, about.
PAGES, PATHS = 1_000_000, 100_000


def visit_pages(hits: DataFrame, parts: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``ip, visit_no, n, page``: the named pages of each visit, numbered from 1, direct repeats left out.

    ``hits`` is enriched and has ``pagename``; ``parts`` are its visit parts.
    """
    named = hits.withColumn("page", clean(F.col("pagename"))).where("page <> '' and hit_time is not null")
    placed = named.withColumn("piece", slice_column(named, TIME, config)).withColumn("at", order_key(TIME))
    placed = placed.select("ip", *part_columns(), "piece", "at", "page").distinct()
    placed = materialize(placed.join(parts.select("ip", "part", "early", "visit_no"), ["ip", "part", "early"]).drop("part", "early"), "placed_pages")
    linked = running(placed, VISIT, "piece", "at", F.struct("at", "page"), "max", "before", own=False)
    fresh = materialize(linked.where(~F.col("before.page").eqNullSafe(F.col("page"))).drop("before"), "fresh_pages")
    return running(fresh, VISIT, "piece", "at", F.lit(1), "sum", "n").select(*VISIT, "n", "page")


def _sequences(pages: DataFrame, buyers: DataFrame) -> DataFrame:
    """``pages, visits, buying``: each different list of pages, with the visits that have it."""
    whole = pages.groupBy(*VISIT).agg(F.sort_array(F.collect_list(F.struct("n", "page")))["page"].alias("pages")).join(buyers, VISIT, "left")
    return materialize(whole.groupBy("pages").agg(F.count(F.lit(1)).alias("visits"), F.count("buys").alias("buying")), "page_sequences")


def _blocks(pages: DataFrame, buyers: DataFrame) -> DataFrame:
    """``ip, visit_no, block, buying, pages``: the rest of each visit, as seen from each of its blocks."""
    pages = pages.withColumn("block", F.expr(f"(n - 1) div {BLOCK}"))
    firsts = pages.groupBy(*VISIT, "page", "block").agg(F.min("n").alias("n"))
    before = F.lag("block", 1, -1).over(Window.partitionBy(*VISIT, "page").orderBy("block"))
    # a page's first place in a block is its next one for all blocks since it last came
    later = firsts.withColumn("since", F.greatest(before, F.lit(0))).where("since < block")
    later = later.withColumn("block", F.explode(F.sequence("since", F.col("block") - 1))).drop("since")
    seen = pages.unionByName(later.select(*pages.columns)).groupBy(*VISIT, "block")
    rests = seen.agg(F.sort_array(F.collect_list(F.struct("n", "page"))).alias("pages")).join(buyers, VISIT, "left")
    return materialize(rests.select(*VISIT, "block", F.col("buys").isNotNull().cast("long").alias("buying"), "pages"), "visit_blocks")


def _followers(sequences: pa.Table, paths: pa.Table) -> pa.Table:
    """``path, visits, buying_visits`` of those ``paths`` that any of the ``sequences`` follows."""
    pages = sequences["pages"].combine_chunks()
    stop = np.cumsum(pc.list_value_length(pages).to_numpy(zero_copy_only=False), dtype=np.int64)
    names = pages.flatten().dictionary_encode()
    codes = names.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    cuts = np.cumsum(np.bincount(codes, minlength=len(names.dictionary)))[:-1]
    nowhere = np.array([len(codes)])
    places = {name: np.append(found, nowhere) for name, found in zip(names.dictionary.to_pylist(), np.split(order, cuts))}
    visits, buying = (sequences[c].to_numpy() for c in ("visits", "buying"))
    # for each page of the path at hand: the sequences that follow it so far, and where they go on
    steps = [(np.arange(len(stop)), np.append(0, stop)[:-1])]
    last, rows = [], []
    for path in sorted(paths["path"].to_pylist()):
        same = next((i for i, (a, b) in enumerate(zip(last, path)) if a != b), min(len(last), len(path)))
        del steps[same + 1 :]
        for page in path[same:]:
            who, start = steps[-1]
            place = places.get(page, nowhere)
            place = place[np.searchsorted(place, start)]
            inside = place < stop[who]
            steps.append((who[inside], place[inside] + 1))
        who, last = steps[-1][0], path
        if len(who):
            rows.append((path, int(visits[who].sum()), int(buying[who].sum())))
    columns = zip(*rows) if rows else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.list_(pa.string()), pa.int64(), pa.int64()))], ["path", "visits", "buying_visits"])


def _counted(sequences: DataFrame, total: int, paths: DataFrame) -> DataFrame:
    """:func:`_followers` of all ``sequences``, which have ``total`` pages, in parts still to be summed up."""
    deals = max(2 * sequences.sparkSession.sparkContext.defaultParallelism, -(-total // PAGES))
    shares = -(-paths.count() // PATHS) or 1
    deal, share = F.pmod(F.xxhash64("pages"), F.lit(deals)), F.pmod(F.xxhash64("path"), F.lit(shares))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = sequences.withColumn("deal", deal).withColumn("share", every(shares))
    right = paths.withColumn("share", share).withColumn("deal", every(deals))
    left, right = (side.repartition(deals * shares, "deal", "share").groupBy("deal", "share") for side in (left, right))
    return left.cogroup(right).applyInArrow(_followers, "path array<string>, visits long, buying_visits long")


def frequent_paths(pages: DataFrame, buyers: DataFrame, least: float) -> DataFrame:
    """``path, visits, buying_visits`` of all paths of two pages or more that at least ``least`` visits follow.

    ``pages`` as from :func:`visit_pages`; ``buyers`` has ``ip, visit_no`` of visits with a sale.
    """
    pages = materialize(pages, "visit_pages")
    common = pages.groupBy("page").agg(F.count_distinct(*VISIT).alias("visits")).where(F.col("visits") >= least)
    common = materialize(common.select("page"), "common_pages")
    pages, buyers = pages.join(common, "page", "left_semi"), buyers.withColumn("buys", F.lit(True))
    long = materialize(pages.groupBy(*VISIT).count().where(F.col("count") > WHOLE).select(*VISIT), "long_visits")
    sequences = _sequences(pages.join(long, VISIT, "left_anti"), buyers)
    total = sequences.agg(F.sum(F.size("pages"))).first()[0] or 0
    blocks = None
    if not long.isEmpty():
        blocks = _blocks(pages.join(long, VISIT, "left_semi"), buyers)
        ends = blocks.where("block = 0").select(*VISIT, "block", F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("path"))
    asked, found, size = common.select(F.array("page").alias("path")), None, 1
    while True:
        counts = _counted(sequences.where(F.size("pages") >= size), total, asked)
        if blocks is not None:
            rest = F.filter("pages", lambda p: p["n"] > F.col("end"))
            names = F.transform("rest", lambda p: p["page"])
            nexts = ends.join(blocks, [*VISIT, "block"]).withColumn("rest", rest).withColumn("names", names)
            first = F.transform(F.array_distinct("names"), lambda p: F.element_at("rest", F.array_position("names", p).cast("int")))
            grown = nexts.select(*VISIT, "buying", "path", F.explode(first).alias("next"))
            grown = materialize(grown.select(*VISIT, "buying", F.concat("path", F.array("next.page")).alias("path"), F.col("next.n").alias("end")), "grown_paths")
            counts = counts.union(grown.groupBy("path").agg(F.count(F.lit(1)), F.sum("buying")))
        paths = counts.groupBy("path").agg(F.sum("visits").alias("visits"), F.sum("buying_visits").alias("buying_visits"))
        paths = materialize(paths.where(F.col("visits") >= least), "frequent_paths")
        found = paths if found is None else found.union(paths)
        if paths.isEmpty():
            return found.where(F.size("path") > 1)
        if blocks is not None:
            kept = grown.join(paths.select("path"), "path", "left_semi")
            ends = kept.select(*VISIT, F.expr(f"(end - 1) div {BLOCK}").alias("block"), "end", "path")
        starts = paths.select("path", F.slice("path", 2, size).alias("shared"))
        nexts = paths.select(F.slice("path", 1, size - 1).alias("shared"), F.slice("path", size, 1).alias("next"))
        asked = materialize(starts.join(nexts, "shared").select(F.concat("path", "next").alias("path")), "longer_paths")
        size += 1
