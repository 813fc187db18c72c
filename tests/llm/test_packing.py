import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from searchcredit.llm import packing

# Texts made up for the test: long runs, odd white space, several scripts.
ODD = ["", None, "a" * 30_000, " " * 30_000, "\n\n \t\x0b\x1c\x85 　 x", "it's we'LL I'd", "日本語 ١٢٣ ½ é \U0001f600‍", "\x00\x01", "a b   c"]
LONG = ["x" + " " * 1_100_000 + "x", "\n" * 1_100_000, "x\x1c" + "\u3000 " * 600_000 + "\n!" + " " * 100_000 + "\n7"]
NAMED = ["end of page <|endoftext|> next page", "<|endoftext|><|endoftext|>\n", "a  <|endoftext|>  b <|endoftext|", " " * 1_100_000 + "<|endoftext|>x"]


def texts():
    rng = random.Random(3)
    alphabet = ["word", " ", "  ", "\n", "É", "é", "7", "!", "'s", " ", " ", "中", "Ж", "_", "﻿", "ͅ", "\U0001f3fd"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 3000))) for _ in range(120)]
    return ODD + made + made[:2]


def test_tokens_are_those_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.tokenizer(packing.vocabulary())
    for text in texts() + LONG + NAMED:
        assert encode(text or "") == plain.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]


def test_every_token_is_packed_once(documents):
    docs = documents(texts())
    rows = packing.pack_documents(docs, packing.vocabulary()).collect()
    encode = packing.tokenizer(packing.vocabulary())
    parts, sequences = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids)))
    for i, text in enumerate(texts()):
        ids = []
        for r in sorted(parts[i], key=lambda r: r.start):
            assert r.start == len(ids)
            ids += r.ids
        assert ids == [*encode(text or ""), packing.END] and {r.doc_tokens for r in parts[i]} == {len(ids)}
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length
            end += length
        lengths.append(end)
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths)
    assert packing.pack_documents(docs.limit(0), packing.vocabulary()).count() == 0


def test_costs_are_balanced():
    rng = np.random.default_rng(0)
    pieces = [packing.Piece(i, 0, np.zeros(n, np.uint32), n) for i, n in enumerate(rng.integers(1, 700, 400))]
    sequences, rest = packing.pack(pieces, 1024)
    costs = np.array([sum(packing.cost(len(p.ids)) for p in s) for s in sequences])
    in_turn = [packing.cost(1024)] * len(sequences)
    assert sum(len(p.ids) for p in rest) < 1024
    assert costs.max() < max(in_turn) and costs.std() < 0.12 * costs.mean()


def test_packed_documents(spark, documents, tables):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*plain.encode(text or "", add_special_tokens=False).ids, 0] for text in texts()]
    packed = {}
    for r in packing.packed_documents(spark, tables(documents=documents(texts()))).collect():
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
        packed[r.doc_id] = packed.get(r.doc_id, 0) + r.length
    assert packed == {i: len(own) for i, own in enumerate(ids)}
