"""Bringing together the places of a corpus that may hold the same passage.

Texts are runs of symbols (bytes or words) and a window is any ``window`` of them in a row.
Each window is represented by its anchor, the short run inside it with the smallest hash.
Equal windows have equal anchors, so only texts around the same anchor need to be
compared, and neighbouring windows mostly share theirs. A piece is the text of all
windows with one anchor. Anchors that occur once are dropped early, equal pieces are
compared as one, and each task sees whole groups of pieces with the same anchor.

A common sentence in ever different surroundings gives more pieces than one task should
compare. Such groups are cut up by where windows start: all windows that start at nearly
the same distance from the anchor hold the same longer core, whose hash takes the anchor's
part. Narrower ranges have longer cores and, in the end, the core is the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.arrays import SPACES, Rolling, slices, utf8, word_hashes, words
from searchcredit.llm.rows import row_key
from searchcredit.sources.workspace import materialize

#: More different pieces than this with one anchor are cut up, into ranges of starts that are NARROWER times shorter.
BUSY, NARROWER = 500, 4


@dataclass
class Symbols:
    """All symbols of a slice of texts: their values, each text's first (with the count last), and their bytes."""

    values: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def cut(self, start: int, size: int) -> bytes:
        """``size`` symbols from ``start``; words are joined by spaces."""
        if self.starts is None:
            return self.data[start : start + size].tobytes()
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start : start + size], self.ends[start : start + size], strict=True))


def as_bytes(texts: pa.Array) -> Symbols:
    data, offsets = utf8(texts)
    return Symbols(data, offsets, data)


def as_words(texts: pa.Array) -> Symbols:
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets, ~SPACES)
    return Symbols(word_hashes(data, starts, ends), first, data, starts, ends)


@dataclass(frozen=True)
class Passages:
    """What counts as a passage: windows of ``window`` symbols, anchored by runs of ``anchor``."""

    symbols: Callable[[pa.Array], Symbols]
    window: int
    anchor: int

    @property
    def most(self) -> int:
        """Windows that can share one anchor."""
        return self.window - self.anchor + 1


def pieces(texts: Symbols, kind: Passages) -> tuple[np.ndarray, ...]:
    """Start, number of windows, place of the anchor, anchor hash and hash of the whole, for each piece."""
    row_end = np.repeat(texts.first[1:], np.diff(texts.first))
    valid = np.flatnonzero(np.arange(len(row_end)) + kind.window <= row_end)
    if not len(valid):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    rolling = Rolling(texts.values)
    hashes = rolling.every(kind.anchor)
    # the smallest hash, and the first place where it is, over every run of `most` anchors
    least, reach = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= kind.most:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = kind.most - reach
    at = (np.minimum(least[valid], least[valid + rest]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (valid[1:] != valid[:-1] + 1)])
    start, count, at = valid[new], np.diff(np.r_[new, len(valid)]), at[new]
    return start, count, at - start, hashes[at], rolling.runs(start, start + count + kind.window - 1)


PIECE = "start int, windows smallint, lead smallint, anchor bigint, content bigint"
CUT = "anchor long, content long, copies long, lead smallint, text binary"


def shared_pieces(docs: DataFrame, kind: Passages) -> DataFrame:
    """``row_key`` and the columns of PIECE, for each piece whose anchor occurs more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = kind.symbols(batch["text"])
            start, count, lead, anchor, content = pieces(texts, kind)
            row = np.searchsorted(texts.first, start, side="right") - 1
            columns = [pa.array((start - texts.first[row]).astype(np.int32)), pa.array(count.astype(np.int16)), pa.array(lead.astype(np.int16)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
            at = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            found = pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(columns, ["start", "windows", "lead", "anchor", "content"]))
            yield pa.RecordBatch.from_arrays([batch["row_key"], found], ["row_key", "pieces"])

    plain = docs.select(row_key(docs).alias("row_key"), docs["text"].cast("string").alias("text"))
    schema = f"row_key {plain.schema['row_key'].dataType.simpleString()}, pieces array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>"
    # worked out twice, which costs less than keeping a row for every piece in between
    every = plain.mapInArrow(run, schema).select("row_key", F.explode("pieces").alias("piece")).select("row_key", "piece.*")
    repeated = materialize(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated_anchors")
    return materialize(every.join(repeated, "anchor", "left_semi"), "shared_pieces")


def narrower_pieces(cuts: DataFrame, kind: Passages, reach: int) -> DataFrame:
    """Pieces cut up into ranges of ``reach`` starts, with what all windows of a range hold as new anchor.

    ``whole`` has the ``anchor`` and ``content`` of the piece that was cut up, and the window in it with which the part
    starts. ``lead`` still tells where the first anchor is, by which parts with the same core are aligned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = kind.symbols(batch["text"])
            rolling, lead = Rolling(texts.values), batch["lead"].to_numpy().astype(np.int64)
            # windows start `nearest` to `lead` symbols before the anchor
            nearest = lead - (np.diff(texts.first) - kind.window)
            spans = lead // reach - nearest // reach + 1
            row = np.repeat(np.arange(len(batch)), spans)
            span = (nearest // reach)[row] + np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
            far, near = np.minimum(lead[row], span * reach + reach - 1), np.maximum(nearest[row], span * reach)
            at = texts.first[row] + lead[row]
            start, size = at - far, far - near + kind.window
            core = at - span * reach
            whole = pa.StructArray.from_arrays([batch["anchor"].take(pa.array(row)), batch["content"].take(pa.array(row)), pa.array((lead[row] - far).astype(np.int16))], ["anchor", "content", "start"])
            hashes = (rolling.runs(core, core - reach + 1 + kind.window), rolling.runs(start, start + size))
            text = pa.array([texts.cut(a, n) for a, n in zip(start.tolist(), size.tolist(), strict=True)], pa.binary())
            columns = [whole, *(pa.array(x.view(np.int64)) for x in hashes), batch["copies"].take(pa.array(row)), pa.array(far.astype(np.int16)), text]
            yield pa.RecordBatch.from_arrays(columns, ["whole", "anchor", "content", "copies", "lead", "text"])

    return cuts.mapInArrow(run, f"whole struct<anchor:long,content:long,start:smallint>, {CUT}")


def compared(cuts: DataFrame, compare: Callable) -> DataFrame:
    """``anchor``, ``content`` and ``flags`` of pieces with repeated windows, each anchor's pieces in one task."""
    grouped = cuts.repartition("anchor").sortWithinPartitions("anchor", "content")
    return grouped.mapInArrow(compare, "anchor long, content long, flags binary").dropDuplicates(["anchor", "content"])


def compared_in_parts(cuts: DataFrame, kind: Passages, compare: Callable, reach: int) -> DataFrame:
    """The same as :func:`compared`, for anchors with too many pieces for one task; ``reach`` starts can share an anchor so far."""
    reach = -(-reach // NARROWER)
    parts = materialize(narrower_pieces(cuts, kind, reach), "narrower_pieces")
    # equal parts of different pieces are one part with more copies; one that is alone with its core has no repeated window
    different = parts.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"))
    cores = different.groupBy("anchor").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")).where("copies > 1")
    cores = materialize(cores.select("anchor", (F.col("n") > BUSY).alias("busy")), "repeated_cores")
    # joined last, as rows dealt by a common core alone would meet in one task
    shared = parts.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.first("lead").alias("lead"), F.first("text").alias("text"))
    shared = materialize(shared.join(cores, "anchor").select("anchor", "content", "copies", "lead", "text", "busy"), "shared_parts")
    found = compared(shared.where("not busy").drop("busy"), compare)
    # a core as long as the window has one piece only
    if reach > 1 and not cores.where("busy").isEmpty():
        found = found.union(compared_in_parts(shared.where("busy").drop("busy"), kind, compare, reach))
    found = materialize(found, "repeated_parts")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.zeros((len(batch), kind.most), bool)
            for i, parts in enumerate(batch["found"]):
                flags[i, window_starts(parts.values)] = True
            packed = pa.array([x.tobytes() for x in np.packbits(flags, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["anchor"], batch["content"], packed], ["anchor", "content", "flags"])

    links = parts.select("whole", "anchor", "content").join(found, ["anchor", "content"])
    pieces = links.groupBy("whole.anchor", "whole.content").agg(F.collect_list(F.struct("whole.start", "flags")).alias("found"))
    return pieces.mapInArrow(joined, "anchor long, content long, flags binary")


def repeated_windows(docs: DataFrame, kind: Passages, compare: Callable) -> DataFrame:
    """``row_key`` and ``found`` (``start`` of a piece, ``flags`` of its repeated windows) of texts that share windows.

    ``compare`` turns an iterator of Arrow batches with ``anchor``, ``content``, ``copies``, ``lead`` and ``text``,
    in which pieces with the same anchor follow each other, into batches of ``anchor``, ``content`` and ``flags``, one
    bit for each window.
    """
    shared = shared_pieces(docs, kind)
    place = F.struct("row_key", "start", "windows", "lead")
    different = materialize(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "different_pieces")
    busy = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BUSY)
    busy = materialize(busy.select("anchor"), "busy_anchors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = kind.symbols(batch["text"])
            asked = batch["wanted"].flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(batch["wanted"].offsets.to_numpy()))
            column = {name: asked.field(i) for i, name in enumerate(f.name for f in asked.type)}
            start = column["start"].to_numpy() + texts.first[row]
            size = column["windows"].to_numpy().astype(np.int64) + kind.window - 1
            text = [texts.cut(a, n) for a, n in zip(start.tolist(), size.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(column[c] for c in ("anchor", "content", "copies", "lead")), pa.array(text, pa.binary())], ["anchor", "content", "copies", "lead", "text"])

    def cuts(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("place.row_key").agg(F.collect_list(F.struct("anchor", "content", "copies", "place.start", "place.windows", "place.lead")).alias("wanted"))
        # one row of each text is enough, as repeated rows have the same key
        texts = docs.select(row_key(docs).alias("row_key"), docs["text"].cast("string").alias("text")).join(wanted, "row_key").select("text", "wanted")
        return texts.mapInArrow(cut, CUT)

    if busy.isEmpty():
        found = compared(cuts(different), compare)
    else:
        few, many = (different.join(busy, "anchor", how) for how in ("left_anti", "left_semi"))
        found = compared(cuts(few), compare).union(compared_in_parts(cuts(many), kind, compare, kind.most))
    # written first, so that the join is free to split a passage which very many texts share
    found = materialize(found, "repeated_windows")
    return shared.join(found, ["anchor", "content"]).groupBy("row_key").agg(F.collect_list(F.struct("start", "flags")).alias("found"))


def window_starts(found: pa.StructArray) -> np.ndarray:
    """Where repeated windows start, from the ``start`` and ``flags`` of pieces."""
    flags = np.frombuffer(b"".join(found.field("flags").to_pylist()), np.uint8).reshape(len(found), -1)
    row, at = np.nonzero(np.unpackbits(flags, axis=1))
    return np.unique(found.field("start").to_numpy()[row] + at)


def covered(found: pa.StructArray | None, size: int, window: int) -> np.ndarray:
    """Which of a text's ``size`` symbols lie in a repeated window."""
    edges = np.zeros(size + 1, np.int64)
    if found is not None and len(found):
        starts = window_starts(found)
        edges[starts] += 1
        np.subtract.at(edges, starts + window, 1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, kind: Passages, compare: Callable) -> DataFrame:
    """``doc_id``, ``size`` (in symbols), ``removed``, ``spans`` (runs removed) and ``kept`` (the rest, as bytes) of every document.

    A symbol goes if it lies in a window that also starts anywhere else, in the same
    document or another, in the input as it is. Null texts are empty. Repeated rows
    count as different places. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = kind.symbols(batch["text"])
            columns: dict[str, list] = {"size": [], "removed": [], "spans": [], "kept": []}
            for a, b, found in zip(texts.first[:-1].tolist(), texts.first[1:].tolist(), batch["found"], strict=True):
                gone = covered(found.values, b - a, kind.window)
                columns["size"].append(b - a)
                columns["removed"].append(int(gone.sum()))
                columns["spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                if texts.starts is None:
                    columns["kept"].append(texts.data[a:b][~gone].tobytes())
                else:
                    left = a + np.flatnonzero(~gone)
                    text = texts.data[texts.starts[a] : texts.ends[b - 1]].tobytes() if b > a else b""
                    base = texts.starts[a] if b > a else 0
                    columns["kept"].append(b" ".join([text[x:y] for x, y in zip((texts.starts[left] - base).tolist(), (texts.ends[left] - base).tolist(), strict=True)]))
            kinds = {"kept": pa.binary()}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items())], ["doc_id", *columns])

    found = repeated_windows(docs, kind, compare)
    rows = docs.select(row_key(docs).alias("row_key"), docs["doc_id"], docs["text"].cast("string").alias("text")).join(found, "row_key", "left").drop("row_key")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, size long, removed long, spans long, kept binary")
