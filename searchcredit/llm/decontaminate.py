"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window into
shingles. An occurrence has all of a window's shingles, so any one of them is a
sufficient prefix: the rarest in the corpus is joined, which keeps candidates few.
Each candidate carries the words around it. Position and length rule out those where
the window would not fit, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.arrays import LOWER, WORD_BYTES, Rolling, slices, utf8, word_hashes, words
from searchcredit.llm.rows import drop, row_key
from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize

WINDOW = 13
SHINGLE = 5
#: Bits of the filter that drops most document shingles before the join. Its size is
#: fixed; with very many benchmark items it only lets more candidates through.
FILTER_BITS = 1 << 22


def _lists(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A list column of ``values[starts[i]:ends[i]]``."""
    sizes = ends - starts
    at = np.concatenate([[0], np.cumsum(sizes)])
    taken = values[np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)]
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(taken.view(np.int64)))


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes, A-Z lower-cased, and where each row starts."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, WORD_BYTES)
    return word_hashes(data, starts, ends), first


def _ranges(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of all runs of ``size`` words that stay within one row."""
    row_end = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(row_end)) + size <= row_end)


def item_windows(benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``item_id``, ``words`` (hashes) and ``shingles`` of every window; shorter items are one window, without words none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _hashed(batch["text"])
            rolling = Rolling(hashes)
            n = np.diff(first)
            short = np.flatnonzero((n > 0) & (n < window))
            full = _ranges(first, window)
            starts = np.concatenate([full, first[short]])
            sizes = np.concatenate([np.full(len(full), window), n[short]])
            rows = np.searchsorted(first, starts, side="right") - 1
            inner = np.minimum(sizes, shingle)
            count = sizes - inner + 1
            at = np.concatenate([[0], np.cumsum(count)])
            begin = np.arange(at[-1]) + np.repeat(starts - at[:-1], count)
            shingles = rolling.runs(begin, begin + np.repeat(inner, count))
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(rows)), _lists(hashes, starts, starts + sizes), _lists(shingles, at[:-1], at[1:])], ["item_id", "words", "shingles"]
            )

    plain = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, f"item_id {plain.schema['item_id'].dataType.simpleString()}, words array<long>, shingles array<long>")


def different_windows(windows: DataFrame) -> DataFrame:
    """``words``, ``shingles``, ``items`` and ``shared_by`` of each different window.

    ``items`` are the ids, as strings, of all items with that window, and ``shared_by`` is equal
    where they are. However many items share an instruction, it is looked for once.
    """
    items = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = windows.groupBy("words").agg(F.first("shingles").alias("shingles"), items.alias("items"))
    return found.withColumn("shared_by", F.xxhash64("items"))


def _filter(shingles: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS flags that is true for every value of the column ``shingle``."""
    flags = np.zeros(FILTER_BITS, bool)
    flags[shingles.select(F.pmod("shingle", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    return np.packbits(flags)


def _passing(packed: np.ndarray, first: np.ndarray, rolling: Rolling, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the shingles of ``size`` words that the filter lets through."""
    hashes = rolling.every(size)
    bits = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    found = np.flatnonzero(packed[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1)
    ends = first[np.searchsorted(first, found, side="right")]
    found = found[found + size <= ends]
    return found, hashes[found]


def occurrences(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every row of ``docs``.

    ``n_hit`` counts words inside any occurrence of a window of the benchmark, and
    ``items`` is the sorted list of the ids, as strings, of the items they belong to. Null
    texts have no words. An item without an id hits words but isn't listed. Repeated
    rows count alike; empty tables give no rows or no hits.
    """
    windows = materialize(different_windows(item_windows(benchmark, window, shingle)), "benchmark_windows")
    shingles = windows.select("words", F.explode("shingles").alias("shingle"))
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect())
    every = _filter(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _hashed(batch["text"])
            rolling = Rolling(hashes)
            for size in sizes:
                found, n = np.unique(_passing(every, first, rolling, size)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    placed = windows.select("shared_by", "words", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    # a window with a shingle that no document has can't occur
    rarest = placed.groupBy("shared_by", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
    prefixes = materialize(rarest.where("rarest.n > 0").select("shared_by", "words", "rarest.shingle", "rarest.offset"), "benchmark_prefixes")
    rare = _filter(prefixes)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _hashed(batch["text"])
            rolling = Rolling(hashes)
            n = np.diff(first)
            none = np.zeros(len(n), np.int64)
            parts = [(np.arange(len(n)), none, none, none, none, none.astype(np.uint64))]
            for size in sizes:
                at, values = _passing(rare, first, rolling, size)
                row = np.searchsorted(first, at, side="right") - 1
                begin = np.maximum(first[row], at - window + size)
                parts.append((row, at - first[row], at - begin, begin, np.minimum(first[row + 1], at + window), values))
            row, at, before, begin, end, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            own = np.arange(len(row)) < len(n)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("row_key", "doc_id")), pa.array(np.where(own, n[row], 0)), pa.array(values.view(np.int64), mask=own), pa.array(at), pa.array(before), _lists(hashes, begin, end)],
                ["row_key", "doc_id", "n_words", "shingle", "at", "before", "around"],
            )

    plain = docs.select(row_key(docs).alias("row_key"), docs["doc_id"], docs["text"].cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in plain.schema}
    schema = f"row_key {kinds['row_key']}, doc_id {kinds['doc_id']}, n_words long, shingle long, at long, before long, around array<long>"
    rows = materialize(plain.mapInArrow(candidates, schema), "benchmark_candidates")
    fits = F.expr("before >= offset and before - offset + size(words) <= size(around)")
    same = F.expr("slice(around, cast(before - offset + 1 as int), size(words)) = words")
    start = F.col("at") - F.col("offset")
    hits = rows.where("shingle is not null").join(prefixes, "shingle").where(fits).where(same)
    hits = hits.select("row_key", "shared_by", start.alias("start"), (start + F.size("words")).alias("end"))
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    hits = materialize(hits, "benchmark_hits")
    found = hits.groupBy("row_key").agg(spans.alias("spans"))
    items = hits.select("row_key", "shared_by").distinct().join(windows.select("shared_by", "items").dropDuplicates(["shared_by"]), "shared_by")
    items = items.groupBy("row_key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0L as upto), (a, s) -> struct("
        "a.n + greatest(0L, s.end - greatest(s.start, a.upto)) as n, greatest(a.upto, s.end) as upto), a -> a.n)"
    )
    found = found.select("row_key", covered.alias("n_hit")).join(items, "row_key")
    own = rows.where("shingle is null").select("row_key", "doc_id", "n_words")
    return own.join(found, "row_key", "left").select(
        "row_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


#: A document is contaminated if one word in twenty, or more, belongs to benchmark passages.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: 13-word windows, with a digest of the items found."""
    found = occurrences(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, columns unchanged."""
    return drop(docs, occurrences(docs, benchmark).where(CONTAMINATED).select("row_key"))
