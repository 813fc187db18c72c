"""Packing tokenised documents into training sequences of equal cost.

A document costs a sequence its tokens plus, for attention, a share of their square.
Within a block of documents, the longest go first, each into the cheapest sequence
that still has room. What fits nowhere whole is cut to fill the gaps, so sequences
are full and none holds only long documents. Nothing is shuffled: each task packs the
documents it reads, a few megabytes at a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.arrays import slices
from searchcredit.sources.tables import read_table

SEQUENCE = 1024
#: Id after each document.
END = 0
#: Cost of a token, and of a pair of tokens that attend to each other.
LINEAR, QUADRATIC = 1.0, 1.0 / 512

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: A name that is one token, whose id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
#: What ``\s`` stands for there, and from how many in a row the pattern is not left to split them: it fails at a million.
WHITE, LONG = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", 100_000
LONG_WHITE = re.compile(f"(?<![{WHITE}])[{WHITE}]{{{LONG},}}")


@cache
def tokenizer(ranks: str) -> Callable[[str], list[int]]:
    """Encodes texts by the byte-pair vocabulary of a ``.tiktoken`` rank file. END_OF_TEXT is one token wherever it stands."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split, whole = (tiktoken.Encoding(os.path.basename(ranks), pat_str=p, mergeable_ranks=merges, special_tokens={}).encode_ordinary for p in (PATTERN, r"(?s).+"))

    def plain(text: str) -> list[int]:
        if len(text) < LONG:
            return split(text)
        ids, at = [], 0
        for run in LONG_WHITE.finditer(text):
            # the last white space before a word is split off, as it may belong to the word
            end = run.end() - (run.end() < len(text))
            ids += split(text[at : run.start()]) + whole(text[run.start() : end])
            at = end
        return ids + split(text[at:])

    def encode(text: str) -> list[int]:
        first, *others = text.split(END_OF_TEXT)
        ids = plain(first)
        for part in others:
            ids += [len(merges), *plain(part)]
        return ids

    return encode


class Piece(NamedTuple):
    """Tokens ``start`` up to ``start + len(ids)`` of a document of ``total`` tokens."""

    doc: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def cost(tokens: int) -> float:
    return LINEAR * tokens + QUADRATIC * tokens * tokens


def pack(pieces: list[Piece], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """As many full sequences of ``size`` tokens as the pieces fill, and the pieces left over."""
    whole = [p for p in pieces if len(p.ids) < size]
    sequences = []
    for piece in pieces:
        while len(piece.ids) >= size:
            full, piece = piece.cut(size)
            sequences.append([full])
            if 0 < len(piece.ids) < size:
                whole.append(piece)
    whole.sort(key=lambda p: -len(p.ids))
    n = sum(len(p.ids) for p in whole) // size
    open_, room, costs, rest = [[] for _ in range(n)], np.full(n, size), np.zeros(n), []
    for piece in whole:
        length = len(piece.ids)
        fits = np.where(room >= length, costs, np.inf)
        at = int(fits.argmin()) if n else 0
        if n and room[at] >= length:
            open_[at].append(piece)
            room[at] -= length
            costs[at] += cost(length)
        else:
            rest.append(piece)
    for at in np.argsort(costs, kind="stable"):
        while room[at]:
            piece = rest.pop()
            part, left = piece.cut(int(room[at]))
            open_[at].append(part)
            room[at] -= len(part.ids)
            if len(left.ids):
                rest.append(left)
    return sequences + open_, rest


def last_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences whose lengths are powers of two, which need no padding either."""
    sequences, left = [], sum(len(p.ids) for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequences.append([])
        while room:
            part, after = pieces.pop().cut(room)
            room -= len(part.ids)
            sequences[-1].append(part)
            if len(after.ids):
                pieces.append(after)
    return sequences


def pack_documents(docs: DataFrame, ranks: str, size: int = SEQUENCE) -> DataFrame:
    """The pieces of every document with their place in a sequence of ``size`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. A document is its text's
    tokens and END; a null text is empty, so END is all it has. ``size`` must be a power
    of two. All sequences are full, but for up to log2(size) in each task whose
    lengths are smaller powers of two. Repeated rows are packed each for itself; an empty
    table gives no rows. ``ranks`` is the path of the vocabulary on every machine.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks)
        next_id = TaskContext.get().partitionId() << 32
        left: list[Piece] = []
        for batch in slices(batches):
            for doc, text in zip(batch["doc_id"], batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), END], np.uint32)
                left.append(Piece(doc, 0, ids, len(ids)))
            sequences, left = pack(left, size)
            if sequences:
                yield table(sequences, next_id)
                next_id += len(sequences)
        if left:
            yield table(last_sequences(left), next_id)

    def table(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
        pieces = [p for s in sequences for p in s]
        lengths = np.array([len(p.ids) for p in pieces])
        in_each = [len(s) for s in sequences]
        before = np.cumsum(lengths) - lengths
        first = np.cumsum(in_each) - in_each
        ids = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(np.concatenate([p.ids for p in pieces]).astype(np.int32))
        )
        columns = {
            "doc_id": pa.array([p.doc.as_py() for p in pieces], pieces[0].doc.type),
            "start": pa.array([p.start for p in pieces], pa.int64()),
            "ids": ids,
            "doc_tokens": pa.array([p.total for p in pieces], pa.int64()),
            "sequence_id": pa.array(first_id + np.repeat(np.arange(len(sequences)), in_each)),
            "offset": pa.array(before - np.repeat(before[first], in_each)),
        }
        return pa.RecordBatch.from_pydict(columns)

    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(run, f"doc_id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with ``length`` and ``ids_crc32`` (of little-endian 32-bit ids) in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, at = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            crc = pa.array([crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.int64())
            columns = {"length": pa.array(np.diff(at).astype(np.int64)), "ids_crc32": crc}
            yield pa.RecordBatch.from_pydict({c: columns.get(c, batch[c] if c in batch.schema.names else None) for c in names})

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:]))


def vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    return digest(pack_documents(read_table(spark, tables_dir, "documents"), vocabulary()))
