"""Removing long repeated strings, found by a Burrows-Wheeler transform built column by column.

The transform covers a whole collection of pieces. Each round puts one more symbol in front
of every piece: a stable sort by the symbols that precede the suffixes gives the order of
the suffixes that are longer by one, and the common prefixes of neighbours follow from
the ones before. As pieces are aligned at their anchors, suffixes of other columns can't be
equal over a whole window, so each round adds a part of its own to the transform and
needs only the part before it. Symbols are read from, and results go to, files that are
gone through column by column; in memory is a little for each piece, whatever its length.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.passages import Passages, as_bytes, without_repeats
from searchcredit.sources.tables import read_table

STRINGS = Passages(as_bytes, window=200, anchor=32)


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first[i]]`` to ``values[last[i]]``, both included."""
    out = np.empty(len(first), values.dtype)
    level = np.frexp(last - first + 1)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


class Columns:
    """Pieces written to files by column, aligned at their anchors."""

    def __init__(self, folder: str, before: int, width: int):
        self.folder, self.before, self.width = folder, before, width
        self.parts: list[np.memmap] = []

    def add(self, texts: pa.Array, lead: np.ndarray) -> None:
        """Symbol 0 is outside the text; byte b is symbol b + 1."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        part = np.memmap(os.path.join(self.folder, f"symbols{len(self.parts)}"), np.uint16, "w+", shape=(self.width, len(texts)))
        sizes = np.diff(offsets)
        place = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1] + lead - self.before, sizes)
        block = np.zeros(part.shape, np.uint16)
        block[place, np.repeat(np.arange(len(texts)), sizes)] = data[offsets[0] : offsets[-1]].astype(np.uint16) + 1
        part[:] = block
        self.parts.append(part)

    def __getitem__(self, column: int) -> np.ndarray:
        return np.concatenate([part[column] for part in self.parts])


def suffix_columns(columns: Columns) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """From the last column to the first: the column, its suffixes in order, and each one's common prefix with the one before."""
    n = sum(part.shape[1] for part in columns.parts)
    order, common = np.arange(n), np.zeros(n, np.int16)
    for column in range(columns.width - 1, -1, -1):
        preceding = columns[column][order]
        step = np.argsort(preceding, kind="stable")
        order, symbols = order[step], preceding[step]
        longer = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)) + 1
        new = np.zeros(n, np.int16)
        new[longer] = range_minima(common, step[longer - 1] + 1, step[longer]) + 1
        common = new
        yield column, order, common


def compare(batches: Iterator[pa.RecordBatch], kind: Passages = STRINGS) -> Iterator[pa.RecordBatch]:
    """Flags of the windows of each piece that occur in another piece or in a copy."""
    before = kind.most - 1
    with tempfile.TemporaryDirectory() as folder:
        columns, about = Columns(folder, before, before + kind.window), []
        for batch in batches:
            if len(batch):
                lead = batch["lead"].to_numpy().astype(np.int64)
                columns.add(batch["text"], lead)
                sizes = np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset : batch["text"].offset + len(batch) + 1])
                about.append((batch["anchor"].to_numpy(), batch["content"].to_numpy(), batch["copies"].to_numpy() > 1, before - lead, sizes - kind.window + 1))
        if not about:
            return
        anchor, content, copied, first, windows = (np.concatenate(x) for x in zip(*about, strict=True))
        flags = np.memmap(os.path.join(folder, "flags"), bool, "w+", shape=(kind.most, len(anchor)))
        for column, order, common in suffix_columns(columns):
            if column < kind.most:
                long = common >= kind.window
                long[:-1] |= long[1:]
                again = copied.copy()
                again[order[long]] = True
                flags[column] = again & (column >= first) & (column < first + windows)
        for start in range(0, len(anchor), 1 << 14):
            end = min(start + (1 << 14), len(anchor))
            part = np.ascontiguousarray(flags[:, start:end].T)
            some = np.flatnonzero(part.any(axis=1))
            # from the first window of the piece on
            shifted = np.take_along_axis(np.pad(part[some], ((0, 0), (0, kind.most))), first[start + some, None] + np.arange(kind.most), axis=1)
            packed = [x.tobytes() for x in np.packbits(shifted, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[start + some]), pa.array(content[start + some]), pa.array(packed, pa.binary())], ["anchor", "content", "flags"])
        del flags, columns


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the strings of 200 bytes that start at more than one place; see :func:`without_repeats`."""
    return without_repeats(docs, STRINGS, compare)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings takes from every document, with a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
