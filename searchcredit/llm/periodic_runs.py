"""Stretches of words that repeat with a fixed period, and texts without the repeats.

The suffixes of a text, in order, form a tree: its nodes are the intervals of suffixes that
share a beginning, met bottom-up from the longest. Every node keeps its suffixes in lists by
the word to their left. Two suffixes from different children and different lists are a
maximal pair: their common part can grow on neither side. Where it is long for the distance
between the two, the pair spans exactly a periodic run, so no run has to be extended.

A text takes part only if some words in a row come again close enough for a run, which few do.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.arrays import Rolling, mix, slices
from searchcredit.llm.passages import as_words

#: A run has at least so many words, and at least so many times its period.
LEAST, TIMES = 24, 3
#: The words that both suffixes of a run's pair share, at least.
SHARED = LEAST - LEAST // TIMES

RUN = "struct<start:long,length:long,period:long>"


def may_repeat(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which texts hold SHARED words in a row that come again where a run could still end inside the text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = Rolling(values).every(SHARED)
    at = np.flatnonzero(np.arange(len(hashes)) + SHARED <= first[row[: len(hashes)] + 1])
    key = hashes[at] ^ mix(row[at].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    key, at = key[order], at[order]
    room = first[row[at[1:]] + 1] - at[1:]
    found = (key[1:] == key[:-1]) & ((at[1:] - at[:-1]) * (TIMES - 1) <= room)
    return np.unique(row[at[1:][found]])


def suffix_order(values: np.ndarray) -> np.ndarray:
    """The starts of all suffixes, in order, by doubling the length that is compared."""
    rank, step, n = np.unique(values, return_inverse=True)[1].astype(np.int64), 1, len(values)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranks = np.r_[0, np.cumsum(key[order[1:]] != key[order[:-1]])]
        if ranks[-1] == n - 1:
            return order
        rank[order] = ranks
        step *= 2


def common_parts(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``; 0 for the first, and 0 at the end."""
    rolling, a, b = Rolling(values), order[:-1], order[1:]
    shared, room = np.zeros(len(a), np.int64), len(values) - np.maximum(a, b)
    step = 1 << len(values).bit_length()
    while step := step >> 1:
        able = np.flatnonzero(shared + step <= room)
        x, y = a[able] + shared[able], b[able] + shared[able]
        shared[able[rolling.runs(x, x + step) == rolling.runs(y, y + step)]] += step
    return np.r_[0, shared, 0]


class Interval:
    """Suffixes with a common beginning, in order of place: all of them, and those of each left word."""

    def __init__(self, place: int, left: int):
        self.places, self.lists = [place], {left: [place]}

    def add(self, place: int, left: int) -> None:
        insort(self.places, place)
        insort(self.lists.setdefault(left, []), place)


def runs(values: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of one text, by start and period."""
    if len(values) < LEAST:
        return []
    order = suffix_order(values)
    shared = common_parts(values, order)
    # suffixes that share too little with both neighbours belong to no interval that matters
    near = np.flatnonzero(np.maximum(shared[:-1], shared[1:]) >= SHARED)
    # a text's first word has nothing to its left, which equals no word
    left = np.r_[-1, np.unique(values, return_inverse=True)[1][:-1]].tolist()
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, depth: int) -> None:
        length = depth + b - a
        if length >= LEAST:
            found[a, length] = min(b - a, found.get((a, length), length))

    def join(a: Interval, b: Interval, depth: int) -> Interval:
        """One interval of both; reports their maximal pairs that are no further apart than a run allows."""
        if len(a.places) < len(b.places):
            a, b = b, a
        places, reach = a.places, depth // (TIMES - 1)
        for place in b.places:
            # A beginning that comes again so soon is periodic. So all partners to the right have the
            # same left word, and to the left only the furthest can differ from this one.
            at = bisect_left(places, place)
            if at < len(places) and places[at] - place <= reach and left[places[at]] != left[place]:
                partners = a.lists[left[places[at]]]
                for k in range(bisect_left(partners, place), bisect_right(partners, place + reach)):
                    pair(place, partners[k], depth)
            furthest = bisect_left(places, place - reach)
            if furthest < at and left[places[furthest]] != left[place]:
                pair(places[furthest], place, depth)
        for place in b.places:
            a.add(place, left[place])
        return a

    open_: list[tuple[int, Interval]] = []
    for place, depth in zip(order[near].tolist(), shared[near + 1].tolist(), strict=True):
        node = Interval(place, left[place])
        while open_ and open_[-1][0] >= depth:
            inner, before = open_.pop()
            node = join(before, node, inner)
        if depth >= SHARED:
            open_.append((depth, node))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (an array of RUN, by start and period) and ``collapsed`` for every document.

    Words are runs of anything but ASCII white space, numbered from 0. A run is a stretch of
    LEAST words or more, at least TIMES its smallest period, that no neighbouring word extends.
    ``collapsed`` has the words that no run repeats, joined by one space: of a run, the
    first period stays. Null and empty texts have no runs and collapse to an empty text.
    Repeated rows each get their own result; an empty table gives no rows. Further columns
    are ignored. A task holds the words of a few megabytes of text, or of one longer document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = as_words(batch["text"])
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            gone = np.zeros(len(texts.values) + 1, np.int64)
            for row in may_repeat(texts.values, texts.first).tolist():
                first = texts.first[row]
                for start, length, period in runs(texts.values[first : texts.first[row + 1]]):
                    found[row].append({"start": start, "length": length, "period": period})
                    gone[first + start + period] += 1
                    gone[first + start + length] -= 1
            left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            edges = np.searchsorted(left, texts.first)
            data, starts, ends = texts.data.tobytes(), texts.starts[left].tolist(), texts.ends[left].tolist()
            kept = [b" ".join([data[starts[k] : ends[k]] for k in range(a, b)]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one that repeats most, and digests of all runs and of the collapsed text.

    The run that repeats most has the greatest length for its period; ties go to the smaller
    start, then period. Without a run its columns are null. Other cases as in :func:`collapse_runs`.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapse_runs(docs).withColumn("most", most)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
