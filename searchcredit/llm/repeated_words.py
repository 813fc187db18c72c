"""Removing repeated passages, found by relative Lempel-Ziv parsing.

A reference block holds all pieces of text around some anchors, with an index of its
suffixes. Documents are factored greedily against each block that could hold a copy: a
factor is the longest run of words that the block has at another place. Long factors are
repeated passages. A repeated window may also lie across the end of a factor, so the
next factor is tried from the first window that reaches beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.passages import Passages, as_words, without_repeats
from searchcredit.sources.tables import read_table

PASSAGES = Passages(as_words, window=35, anchor=10)
#: Pieces from which a block is closed, once it has all with the last anchor.
BLOCK = 20_000


class ReferenceBlock:
    """Pieces of words, one after the other, and an index of their suffixes."""

    def __init__(self, values: np.ndarray, first: np.ndarray):
        """``values`` are the words of all pieces; piece i starts at ``first[i]``."""
        n = len(first) - 1
        piece = np.repeat(np.arange(n), np.diff(first))
        # after each piece comes a symbol that no other has, so no match goes beyond it
        self.first = first[:-1] + np.arange(n)
        ids = np.zeros(len(values) + n, np.int64)
        _, words = np.unique(values, return_inverse=True)
        ids[np.arange(len(values)) + piece] = words
        ids[first[1:] + np.arange(n)] = len(values) + np.arange(n)
        # ranks of runs of 1, 2, 4, ... words, until all suffixes differ
        self.ranks = [ids]
        while True:
            rank, size = self.ranks[-1], 1 << len(self.ranks) - 1
            after = np.zeros(len(rank), np.int64)
            after[:-size] = rank[size:] + 1
            different, new = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)
            if len(different) == len(rank) or size > len(rank):
                self.order = np.argsort(new, kind="stable")
                break
            self.ranks.append(new)

    def longest(self) -> np.ndarray:
        """For each place, the length of the longest run from there that also starts elsewhere in the block."""
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < len(self.order)
            same = np.zeros(len(a), bool)
            same[inside] = self.ranks[k][a[inside]] == self.ranks[k][b[inside]]
            for x in (a, b, common):
                x[same] += 1 << k
        out = np.zeros(len(self.order), np.int64)
        np.maximum.at(out, self.order[:-1], common)
        np.maximum.at(out, self.order[1:], common)
        return out


def parse(block: ReferenceBlock, sizes: np.ndarray, copied: np.ndarray, kind: Passages) -> np.ndarray:
    """Flags of each piece's windows that lie in a factor; pieces with copies have one factor, the whole piece."""
    longest = block.longest()
    flags = np.zeros((len(sizes), kind.most), bool)
    windows = sizes - kind.window + 1
    at = np.zeros(len(sizes), np.int64)
    left = np.arange(len(sizes))
    while len(left):
        factor = np.where(copied[left], sizes[left] - at[left], longest[block.first[left] + at[left]])
        repeated = np.maximum(factor - kind.window + 1, 0)
        for k in range(int(repeated.max())):
            some = left[repeated > k]
            flags[some, at[some] + k] = True
        at[left] += np.maximum(repeated, 1)
        left = left[at[left] < windows[left]]
    return flags


def compare(batches: Iterator[pa.RecordBatch], kind: Passages = PASSAGES) -> Iterator[pa.RecordBatch]:
    """Index the pieces block by block, and factor those of each block against it."""

    def parsed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        texts = kind.symbols(table["text"].chunk(0))
        flags = parse(ReferenceBlock(texts.values, texts.first), np.diff(texts.first), table["copies"].to_numpy() > 1, kind)
        some = np.flatnonzero(flags.any(axis=1))
        packed = pa.array([x.tobytes() for x in np.packbits(flags[some], axis=1)], pa.binary())
        return pa.RecordBatch.from_arrays([*(pa.array(table[c].to_numpy()[some]) for c in ("anchor", "content")), packed], ["anchor", "content", "flags"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, held)) >= BLOCK and len(batch):
            last = held[-1]["anchor"][-1].as_py()
            same = int(np.searchsorted(batch["anchor"].to_numpy(), last, side="right"))
            held.append(batch.slice(0, same))
            if same == len(batch):
                continue
            yield parsed(pa.Table.from_batches(held))
            held, batch = [], batch.slice(same)
        if len(batch):
            held.append(batch)
    if held:
        yield parsed(pa.Table.from_batches(held))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages of 35 words that start at more than one place; see :func:`without_repeats`."""
    return without_repeats(docs, PASSAGES, compare)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document, with a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
