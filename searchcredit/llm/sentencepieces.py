"""Encoding text with a SentencePiece byte-pair model without merging it pair by pair.

A text's encoding is the one sequence of pieces in which every two neighbours, written
together and merged anew, come out as the same two pieces. So the encoder walks through the
text with the longest piece at each place (found for all places at once by an Aho-Corasick
automaton), takes a shorter one where the neighbours don't fit, and steps back where none
does. Places from which no encoding went on are marked and never tried again.

Pieces with equal scores (runs of spaces) merge by place, which the rule above does
not cover. They come after all others, so they are merged last, among what is left.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from searchcredit.llm.arrays import slices
from searchcredit.sources.tables import read_table

#: How the models write a space.
SPACE = "▁"
#: Longer words are encoded each time they are met.
KEPT = 40


def words(pieces: Iterable[str]) -> re.Pattern:
    """Matches spaces with the characters after them, as far as ``pieces`` may join them.

    Characters that no piece joins, directly or through others, never merge. So each match
    can be encoded by itself, and short ones come again and again.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        joined = set().union(*(group.get(c, {c}) for c in piece.lstrip(SPACE)))
        group.update(dict.fromkeys(joined, joined))
    groups = sorted({id(g): g for g in group.values() if len(g) > 1}.values(), key=len, reverse=True)
    runs = "|".join(f"[{''.join(map(re.escape, sorted(g)))}]+" for g in groups)
    return re.compile(f"{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+", re.DOTALL)


class Encoder:
    """Encodes as the model in the file ``model`` does, which must be a byte-pair model with byte fallback."""

    def __init__(self, model: str):
        self.library = sp = library(model)
        every = range(sp.get_piece_size())
        self.ids = {sp.id_to_piece(i): i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        self.bytes = [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        times = Counter(self.scores.values())
        tied = {piece for piece in self.ids if times[self.scores[piece]] > 1}
        ranked = self.ids.keys() - tied
        if any(p.strip(SPACE) for p in tied) or any(SPACE in p[1:] for p in ranked) or tied and max(map(self.scores.get, tied)) > min(map(self.scores.get, ranked)):
            raise ValueError(f"pieces of {model} span several words, or tie with others")
        self.pieces = ahocorasick.Automaton()
        for piece in ranked | {SPACE}:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.words = words(ranked)
        # the longest piece that each piece goes beyond
        starts = ((piece, (piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.pieces)) for piece in self.pieces)
        self.shorter = {piece: next(start, "") for piece, start in starts}
        self.follow = lru_cache(1 << 18)(self._follow)
        self.word = lru_cache(1 << 18)(self._word)

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging the best pair again and again, the first of equals."""
        parts, n = list(text), len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        scores = self.scores
        pairs = [(-scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in scores]
        heapify(pairs)
        while pairs:
            _, i, whole = heappop(pairs)
            j = after[i]
            # a pair of which a part has been merged since is out of date
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != len(whole):
                continue
            parts[i], parts[j], after[i] = whole, "", after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (whole := parts[a] + parts[b]) in scores:
                    heappush(pairs, (-scores[whole], a, whole))
        return [part for part in parts if part]

    def _fit(self, a: str, b: str) -> bool:
        """Whether the pieces ``a`` and ``b`` stay as they are when their text is merged anew."""
        parts, score, worst = list(a + b), self.scores.get, -float("inf")
        # as merge does, but quicker for the few characters of two pieces
        while len(parts) > 1:
            scores = [score(x + y, worst) for x, y in zip(parts, parts[1:])]
            best = max(scores)
            if best == worst:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([a, b] if a else [b])

    def longest(self, text: str, at: int) -> str:
        """The longest piece at a place. A character that is no piece stands for itself."""
        for end, piece in self.pieces.iter_long(text, at):
            return piece if end - at + 1 == len(piece) else text[at]
        return text[at]

    def _follow(self, last: str, piece: str) -> str:
        """The longest piece that ``piece`` begins with, or is, and that fits after ``last``; "" if there is none."""
        while piece and not self._fit(last, piece):
            piece = self.shorter.get(piece, "")
        return piece

    def split(self, text: str) -> list[str]:
        """The pieces of a text that has at most one space, at its start."""
        found, last, at, piece, end = [], "", 0, "", len(text)
        failed = bytearray(end + 1)
        while at < end:
            piece = self.follow(last, piece or self.longest(text, at))
            while piece and failed[at + len(piece)]:
                piece = self.follow(last, self.shorter.get(piece, ""))
            if piece:
                found.append(piece)
                at, last, piece = at + len(piece), piece, ""
            else:
                failed[at] = 1
                piece = found.pop()
                at, last = at - len(piece), found[-1] if found else ""
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        """The ids of a match of ``words``."""
        spaces = len(word) - len(word.lstrip(SPACE))
        if spaces < 2:
            found = self.split(word)
        elif spaces == len(word):
            found = self.merge(word)
        else:
            found = self.split(word[spaces - 1 :])
            # unless the last space belongs to the word, it merges with the others
            alone = found[0] == SPACE
            found = self.merge(word[: spaces - (not alone)]) + found[alone:]
        try:
            return tuple([self.ids[piece] for piece in found])
        except KeyError:
            return tuple(i for piece in found for i in ([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in self.words.findall(self.library.normalize(text)):
            ids += self.word(word) if len(word) <= KEPT else self._word(word)
        return ids


@cache
def library(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@cache
def encoder(model: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(model)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, without ids for its beginning and end.

    ``model`` is the path of the model on every machine. Null and empty texts have no ids.
    Repeated rows each get theirs, and an empty table gives no rows. Further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(model).encode
        for batch in slices(batches):
            found = [np.array(to_ids(text or ""), np.int32) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["doc_id", "ids"])

    rows = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def texts(column: pa.Array, model: str) -> Iterator[tuple[list[int], str]]:
    """The ids of each row and the text that they stand for. One row at a time, as lists of ids are large."""
    to_text = library(model).decode
    for ids in column:
        ids = ids.values.to_numpy().tolist() if ids.is_valid else []
        yield ids, to_text(ids) if ids else ""


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for; null ids are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((text for _, text in texts(batch["ids"], model)), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "text"])

    rows = encoded.select(encoded["doc_id"], encoded["ids"])
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def digest(encoded: DataFrame, model: str) -> DataFrame:
    """How many ids each document has, and digests of its ids and of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            found = [(len(ids), sha(",".join(map(str, ids))), sha(text)) for ids, text in texts(batch["ids"], model)]
            columns = [pa.array(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded, and decoded again."""
    model = vocabulary()
    return digest(encode(read_table(spark, tables_dir, "documents"), model), model)
