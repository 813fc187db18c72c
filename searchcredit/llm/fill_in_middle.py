"""Documents rearranged so that a model learns to fill in a missing middle part.

A text is cut at two places, counted in characters, and its parts are put in another order
with marks between them. To find a place, texts are divided into chunks where a rolling
hash of their bytes says so, so passages that texts share fall into the same chunks. How many
characters a chunk begins, and how many bytes at its start still belong to the character
before, is worked out once for each content and looked up after that. Adding up the counts
leads to the chunk that holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from searchcredit.llm.arrays import Rolling, slices, utf8
from searchcredit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, so many stay as they are, and so many of the others put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

#: A chunk may end where the hash of the last WINDOW bytes ends in MEAN_BITS zeros, and ends after LONGEST bytes at the latest.
WINDOW, MEAN_BITS, LONGEST = 32, 10, 1 << 14
#: Contents remembered by a task; the oldest go first.
REMEMBERED = 1 << 13


class Summary(NamedTuple):
    """What a chunk adds to a text: characters that begin in it, and bytes before the first of them."""

    begun: int
    carried: int


def begins(data: np.ndarray) -> np.ndarray:
    """Where the bytes of UTF-8 text begin a character."""
    return np.flatnonzero((data & 0xC0) != 0x80)


class Chunks:
    """Summaries of chunks by their content."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}

    def summary(self, chunk: bytes) -> Summary:
        # the dictionary compares whole contents, so chunks with equal hashes are told apart
        found = self.known.pop(chunk, None)
        if found is None:
            starts = begins(np.frombuffer(chunk, np.uint8))
            found = Summary(len(starts), int(starts[0]) if len(starts) else len(chunk))
            if len(self.known) >= REMEMBERED:
                del self.known[next(iter(self.known))]
        self.known[chunk] = found
        return found


def edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end, in the bytes of several texts; every text ends one."""
    hashes = Rolling(data).every(WINDOW)
    ends = np.union1d(np.flatnonzero((hashes & np.uint64((1 << MEAN_BITS) - 1)) == 0) + WINDOW, offsets)
    long = np.flatnonzero(np.diff(ends) > LONGEST)
    return np.union1d(ends, np.concatenate([np.arange(ends[i], ends[i + 1], LONGEST) for i in long])) if len(long) else ends


class Text:
    """A text as bytes, in which the place of any character can be found."""

    def __init__(self, data: bytes, ends: list[int], chunks: Chunks):
        self.data, self.starts = data, [0, *ends][:-1]
        self.summaries = [chunks.summary(data[a:b]) for a, b in zip(self.starts, ends, strict=True)]
        self.before = np.cumsum([0, *(s.begun for s in self.summaries)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def place(self, n: int) -> int:
        """The byte at which the first ``n`` characters end."""
        if n >= len(self):
            return len(self.data)
        at = int(np.searchsorted(self.before, n, side="right")) - 1
        start, skip = self.starts[at], n - int(self.before[at])
        if not skip:
            return start + self.summaries[at].carried
        end = self.starts[at + 1] if at + 1 < len(self.starts) else len(self.data)
        return start + int(begins(np.frombuffer(self.data[start:end], np.uint8))[skip])


def draws(doc_id: object) -> list[int]:
    """Four numbers that depend on nothing but the id, so a document is always cut the same way."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: Text, doc_id: object) -> tuple[str, int | None, int | None, bytes]:
    """The form of a document's output, the characters of its prefix and middle, and the output."""
    first, second, kept, order = draws(doc_id)
    data, n = text.data, len(text)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not n or any(m in data for m in marks) or kept % 100 >= 100 - PLAIN:
        return "plain", None, None, data
    a, b = sorted((first % (n + 1), second % (n + 1)))
    x, y = text.place(a), text.place(b)
    parts = [marks[0] + data[:x], marks[1] + data[y:]]
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    return form, a, b - a, b"".join((*(parts[::-1] if form == "spm" else parts), marks[2], data[x:y]))


def restore(output: str, form: str) -> str:
    """The text from which :func:`rearrange` made ``output``."""
    if form == "plain":
        return output
    front, middle = output.split(MIDDLE)
    if form == "spm":
        suffix, prefix = front.removeprefix(SUFFIX).split(PREFIX)
    else:
        prefix, suffix = front.removeprefix(PREFIX).split(SUFFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    The form is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain". Null and empty
    texts are plain and empty; texts that hold one of the marks are plain, as are PLAIN in
    a hundred others. The id alone decides on cuts and form, so repeated rows give repeated
    results; a null id counts as an empty one. An empty table gives no rows. Further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks()
        for batch in slices(batches):
            data, offsets = utf8(batch["text"])
            ends, whole = edges(data, offsets), data.tobytes()
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                inside = ends[np.searchsorted(ends, a, side="right") : np.searchsorted(ends, b, side="right")] - a
                text = Text(whole[a:b], inside.tolist(), chunks)
                rows.append((len(text), *rearrange(text, doc_id)))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def digest(transformed: DataFrame) -> DataFrame:
    """The columns of :func:`fill_in_middle` with digests of the output, and of the text restored from it, in its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            outputs, forms = batch["output"].to_pylist(), batch["form"].to_pylist()
            digests = [pa.array(map(sha, outputs), pa.string()), pa.array(map(sha, map(restore, outputs, forms)), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *digests], [*kept, "output_sha256", "restored_sha256"])

    kept = transformed.columns[:-1]
    kind = transformed.schema["doc_id"].dataType.simpleString()
    return transformed.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def documents_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, and restored."""
    return digest(fill_in_middle(read_table(spark, tables_dir, "documents")))
