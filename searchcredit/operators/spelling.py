"""Misspelt search keywords and the spellings they stand for.

Two short keywords within a few edits become equal when few characters are deleted from
each, so they are joined on what is left of them after deletions. A long keyword has too many
such rests; it is cut into pieces instead, of which one at least must stand unchanged, a
little moved, in any keyword as near. The edit distance then decides on each pair found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.sources.workspace import materialize

#: A spelling has at least so many times the searches of its misspelling.
TIMES = 10
#: Keywords of so many characters may differ by one edit, or by two.
ONE_EDIT, TWO_EDITS = 4, 8
#: Up to so many characters a keyword is looked up by deletions.
SHORT = 24
PIECES = 3


def _length() -> Column:
    return F.length("keyword")


def rests() -> Column:
    """Hashes of a keyword without up to one character, or two where it may differ by two edits."""
    whole = F.array(F.struct(F.col("keyword").alias("text"), F.lit(1).alias("next")))

    def shorter(rests: Column) -> Column:
        # deletions go from left to right, so no pair of places comes twice
        one = F.transform(rests, lambda r: F.transform(
            F.when(r["next"] <= F.length(r["text"]), F.sequence(r["next"], F.length(r["text"]))).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(F.concat(F.substring(r["text"], F.lit(1), i - 1), F.substring(r["text"], i + 1, F.length(r["text"]))).alias("text"), i.alias("next")),
        ))
        return F.flatten(one)

    once = shorter(whole)
    twice = F.when(_length() >= TWO_EDITS, shorter(once)).otherwise(F.array().cast("array<struct<text:string,next:int>>"))
    return F.array_distinct(F.transform(F.concat(whole, once, twice), lambda r: F.xxhash64(r["text"])))


def _cut(length: Column, piece: int) -> tuple[Column, Column]:
    """Where a piece of a keyword of some length starts, and how many characters it has."""
    start, end = (F.floor(length * k / PIECES).cast("int") for k in (piece, piece + 1))
    return start + 1, end - start


def pieces_of_spelling() -> Column:
    """Hashes of a long keyword's pieces, each with its number and the keyword's length."""
    cuts = [(k, *_cut(_length(), k)) for k in range(PIECES)]
    return F.array(*[F.xxhash64(F.lit(k), _length(), F.substring(F.col("keyword"), start, size)) for k, start, size in cuts])


def pieces_of_misspelling() -> Column:
    """Hashes of the parts of a long keyword that may be pieces of one within two edits."""
    found = []
    for more in range(-2, 3):
        length = _length() + more
        for k in range(PIECES):
            start, size = _cut(length, k)
            found += [F.when(start + moved >= 1, F.xxhash64(F.lit(k), length, F.substring(F.col("keyword"), start + moved, size))) for moved in range(-2, 3)]
    return F.array_distinct(F.array_compact(F.array(*found)))


def spellings(searches: DataFrame) -> DataFrame:
    """``keyword`` and ``parent``, the spelling that each misspelt keyword stands for.

    ``searches`` has one row per ``keyword`` with its ``searches``. The parent is the nearest
    keyword with TIMES as many searches or more, then the one with most, then the first by name.
    """
    long_enough = searches.where(_length() >= ONE_EDIT)
    common = long_enough.where(F.col("searches") >= TIMES)
    sides = []
    for lower, upper, of_common, of_rare in ((0, SHORT, rests(), rests()), (SHORT - 1, 1 << 30, pieces_of_spelling(), pieces_of_misspelling())):
        # lengths on both sides of the limit can be two edits apart
        main = common.where(_length().between(lower, upper)).select(F.explode(of_common).alias("key"), F.col("keyword").alias("parent"), F.col("searches").alias("more"))
        rare = long_enough.where(_length().between(lower, upper)).select(F.explode(of_rare).alias("key"), "keyword", "searches")
        sides.append(rare.join(main, "key").where(F.col("more") >= F.col("searches") * TIMES))
    near = sides[0].union(sides[1])
    edits = F.when((_length() >= TWO_EDITS) & (F.length("parent") >= TWO_EDITS), F.lit(2)).otherwise(F.lit(1))
    near = near.withColumn("distance", F.levenshtein("keyword", "parent", 2)).where(F.col("distance").between(1, edits))
    best = F.min(F.struct("distance", (-F.col("more")).alias("fewer"), "parent"))
    return near.groupBy("keyword").agg(best.alias("best")).select("keyword", "best.parent")


def main_spellings(searches: DataFrame) -> DataFrame:
    """``keyword`` and ``main_keyword`` of every misspelt keyword, by following parents to the end.

    Searches grow TIMES over with each parent, so chains are short. Each round doubles
    the steps taken.
    """
    found = materialize(spellings(searches).withColumnRenamed("parent", "main_keyword"), "spellings")
    while True:
        further = found.select(F.col("keyword").alias("main_keyword"), F.col("main_keyword").alias("further"))
        if found.join(further, "main_keyword", "left_semi").isEmpty():
            return found
        moved = found.join(further, "main_keyword", "left")
        found = materialize(moved.select("keyword", F.coalesce("further", "main_keyword").alias("main_keyword")), "spellings")


def spelling_groups(searches: DataFrame) -> DataFrame:
    """Every keyword with its ``main_keyword`` and the group's totals.

    ``searches`` has ``keyword, searches, revenue``, one row per keyword.
    """
    grouped = searches.join(main_spellings(searches), "keyword", "left").withColumn("main_keyword", F.coalesce("main_keyword", "keyword"))
    totals = grouped.groupBy("main_keyword").agg(F.sum("searches").alias("group_searches"), F.sum("revenue").alias("group_revenue"))
    return grouped.join(totals, "main_keyword").select("keyword", "main_keyword", "searches", "group_searches", "group_revenue")
