"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every shingle is hashed once. The top bits of the hash choose a bin and the smallest
hash of a bin is kept. An empty bin borrows from a full one that a fixed series of
probes finds, the same in every document (optimal densification). A fingerprint
stores the low bits of each bin; the share of equal bins, less what chance makes
equal, estimates how many shingles two texts have in common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize

SHINGLE = 5
#: 2 ** 7 bins; the low 8 bits of each are kept.
BIN_BITS, KEPT_BITS = 7, 8
BINS = 1 << BIN_BITS
#: Probes for a full bin before all full bins are compared.
PROBES = 8
#: Documents of as many consecutive ids, at most, are put in order by one window.
GROUP_BITS = 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """BINS small numbers for a text, as an array of tinyint.

    Words are runs of non-space characters. A text of fewer than SHINGLE words is one
    shingle; one without words has a fingerprint of zeros.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    shingles = _let(
        hashes,
        lambda h: F.when(
            F.size(h) > SHINGLE, F.slice(F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE)))), 1, F.size(h) - SHINGLE + 1)
        ).otherwise(F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))),
    )
    return _let(F.sort_array(shingles), lambda s: _let(F.filter(s, lambda x, i: (i == 0) | (_top(x) != _top(F.get(s, i - 1)))), _densify))


def _top(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS)


def _bin(x: Column) -> Column:
    return (_top(x) + BINS // 2).cast("int")


def _densify(minima: Column) -> Column:
    """From the smallest hashes of the full bins, in order of bins, to the low bits of all bins."""

    def gap(x: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(-1)).otherwise(_bin(F.get(minima, i - 1)))
        return F.concat(F.array_repeat(F.lit(None).cast("bigint"), _bin(x) - before - 1), F.array(x))

    def fill(bins: Column) -> Column:
        def value(b: Column) -> Column:
            probes = [F.get(bins, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
            nearest = F.array_min(F.transform(minima, lambda x: F.struct(F.xxhash64(b, _bin(x)), x.alias("x"))))["x"]
            return F.coalesce(F.get(bins, b), *probes, nearest, F.lit(0))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: (value(b).bitwiseAND((1 << KEPT_BITS) - 1) - (1 << KEPT_BITS - 1)).cast("tinyint"))

    return _let(F.flatten(F.transform(minima, gap)), fill)


def packed(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(print_, lambda v: F.lower(F.lpad(F.hex(v.cast("int") + (1 << KEPT_BITS - 1)), 2, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 2.0**-KEPT_BITS
    return F.greatest((equal - chance) / (1 - chance), F.lit(0.0))


def _following(groups: DataFrame) -> DataFrame:
    """``group`` and the ``following`` one in order; the first follows the last.

    Groups are ordered in groups of their own, level by level, so no window grows
    with the table.
    """
    nodes, found = groups.select(F.col("group").alias("at"), F.col("group").alias("first"), F.col("group").alias("last")), None
    while True:
        nodes = nodes.withColumn("at", F.shiftright("at", GROUP_BITS))
        order = Window.partitionBy("at").orderBy("first")
        pairs = nodes.select(F.col("last").alias("group"), F.lead("first").over(order).alias("following")).where("following is not null")
        found = pairs if found is None else found.union(pairs)
        nodes = materialize(nodes.groupBy("at").agg(F.min("first").alias("first"), F.max("last").alias("last")), "groups")
        # a negative id ends at -1 and any other at 0
        if nodes.where("at not in (0, -1)").isEmpty():
            break
    ends = nodes.orderBy("first").collect()
    links = [(a["last"], b["first"]) for a, b in zip(ends, ends[1:] + ends[:1], strict=True)]
    return found.union(groups.sparkSession.createDataFrame(links, "group long, following long"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``print`` of every document, with ``next_text`` and ``next_print`` of the one after it by doc_id.

    The first comes after the last. Null texts are empty. A null id comes first; rows with
    the same id follow each other by text.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), place.alias("place"), F.shiftright(place, GROUP_BITS).alias("group"))
    firsts = materialize(rows.groupBy("group").agg(F.min("place").alias("place")), "first_ids")
    heads = rows.join(firsts.select("place"), "place").groupBy("group").agg(F.min("text").alias("text"))
    heads = heads.select(F.col("group").alias("following"), F.col("text").alias("head_text"), fingerprint(F.col("text")).alias("head_print"))
    heads = _following(firsts).join(heads, "following").drop("following") if not firsts.isEmpty() else heads.withColumnRenamed("following", "group")
    heads = materialize(heads, "first_texts")
    order = Window.partitionBy("group").orderBy("place", "text")
    rows = rows.withColumn("print", fingerprint(F.col("text")))
    rows = rows.withColumns({"next_text": F.lead("text").over(order), "next_print": F.lead("print").over(order)}).join(heads, "group", "left")
    return rows.select("doc_id", "text", "print", F.coalesce("next_text", "head_text").alias("next_text"), F.coalesce("next_print", "head_print").alias("next_print"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit replaces the second half of the text by the start of the next document,
    which shows how the estimate falls between a copy and an unrelated text.
    """
    docs = with_next(read_table(spark, tables_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumn("edited_print", fingerprint(F.col("edited")))
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("print")).alias("fingerprint"),
        packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
