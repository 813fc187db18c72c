import hashlib
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from searchcredit.llm import sentencepieces

# Texts made up for the test: long runs, odd white space, several scripts, names of control pieces.
ODD = [None, "", " ", "a", "  two  spaces ", "a" * 30_000, " " * 40_000 + "x", "中" * 20_000, "<s> </s> <unk> <0x41>", "▁▁a▁", "\x00\x01﻿", "\U0001f3fd é ½ ١٢٣"]


def texts():
    rng = random.Random(4)
    parts = ["word", " ", "  ", "\n", "É", "7", "!", "'s", "▁", "中", "日本", "Ж", "　", "\U0001f3fd", "the", " " * 20]
    letters = "etaoinshr" * 3 + "bcdfgjklmpquvwxyz  "
    return (
        ODD
        + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(600)]
        + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 90))) for _ in range(600)]
    )


def test_ids_are_those_of_the_library(documents):
    library = SentencePieceProcessor(model_file=sentencepieces.vocabulary())
    made = texts()
    docs = documents(made).withColumns({"ids": F.lit("x"), "meta.key": F.lit(1)})
    encoded = sentencepieces.encode(docs, sentencepieces.vocabulary())
    rows = encoded.collect()
    decoded = {r.doc_id: r.text for r in sentencepieces.decode(encoded, sentencepieces.vocabulary()).collect()}
    digests = {r.doc_id: r for r in sentencepieces.digest(encoded, sentencepieces.vocabulary()).collect()}
    assert len(rows) == len(made)
    for row in rows:
        text = made[row.doc_id] or ""
        ids = library.encode(text)
        assert row.ids == ids, repr(text)[:80]
        assert decoded[row.doc_id] == library.decode(ids)
        assert digests[row.doc_id].n_tokens == len(ids)
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[row.doc_id].decoded_sha256 == hashlib.sha256(decoded[row.doc_id].encode()).hexdigest()


def test_failed_places_are_left_for_good(monkeypatch):
    encoder = sentencepieces.Encoder(sentencepieces.vocabulary())
    tried = []
    monkeypatch.setattr(encoder, "follow", lambda a, b: tried.append((a, b)) or encoder._follow(a, b))
    text = "etaoinshr" * 200
    assert encoder.split(text) == encoder.merge(text)
    assert len(tried) < 10 * len(text)


def test_empty_table_and_null_ids(documents):
    docs = documents(["a b", "a b"], [None, None])
    assert [r.ids for r in sentencepieces.encode(docs, sentencepieces.vocabulary()).collect()] == [[264, 287]] * 2
    assert sentencepieces.encode(docs.limit(0), sentencepieces.vocabulary()).count() == 0
