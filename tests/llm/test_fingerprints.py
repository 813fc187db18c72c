import hashlib
import random

import pytest
from pyspark.sql import functions as F

from searchcredit.llm import fingerprints
from searchcredit.llm.fingerprints import fingerprint, likeness, packed


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


# Texts made up for the test: numbered words, of which a part is replaced.
def test_likeness_is_near_the_true_similarity(spark):
    rng, rows = random.Random(2), []
    for n in (8, 60, 300, 3000):
        for share in (0, 0.1, 0.5, 1):
            for _ in range(12):
                a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
                b = a[: n - int(n * share)] + [f"v{rng.randrange(10**6)}" for _ in range(int(n * share))]
                x, y = shingles(" ".join(a)), shingles(" ".join(b))
                rows.append((" ".join(a), " \n".join(b), len(x & y) / len(x | y)))
    found = spark.createDataFrame(rows, "a string, b string, truth double").select("truth", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("likeness"))
    errors = [r.likeness - r.truth for r in found.collect()]
    assert max(map(abs, errors)) < 0.22 and abs(sum(errors) / len(errors)) < 0.015


def test_equal_texts_have_equal_fingerprints(spark):
    texts = [None, "", "  ", "one", "one", "one two", "x " * 50_000, "x " * 60_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select(packed(fingerprint(F.col("text"))).alias("p"))
    prints = [r.p for r in table.collect()]
    assert {len(p) for p in prints} == {256}
    assert prints[0] == prints[1] == prints[2] == "00" * 128 or len(set(prints[:3])) == 1
    assert prints[3] == prints[4] != prints[5] and prints[6] == prints[7]


@pytest.mark.parametrize("ids", [[5], [0, 1023, 1024, 5000, 5001, 10**13, -7, -(10**10)]])
def test_next_document_by_id(documents, ids):
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(documents([f"t{i}" for i in ids], ids)).collect()}
    order = sorted(ids)
    assert found == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1], strict=True)}


def test_nulls_repeated_rows_and_empty_tables(documents):
    docs = documents(["b", None, "a", "a", "c"], [1, 1, None, 2, 2])
    found = sorted((r.doc_id or 0, r.text, r.next_text) for r in fingerprints.with_next(docs).collect())
    assert found == [(0, "a", ""), (1, "", "b"), (1, "b", "a"), (2, "a", "c"), (2, "c", "a")]
    assert fingerprints.with_next(docs.limit(0)).count() == 0


def test_document_fingerprints(spark, documents, tables):
    texts = ["a b c d e f g h", "\U0001f600é" * 5, None, "short", "x y " * 9000, "x y " * 9000, "odd"]
    ids = [3, 7, 20, 21, 1024, 1025, 9000]
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, tables(documents=documents(texts, ids))).collect()}
    edited = []
    for text, after in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text or "") // 2
        edited.append((text or "")[: len(text or "") - half] + (after or "")[:half])
    prints = spark.createDataFrame(list(zip(ids, edited, strict=True)), "doc_id long, text string").select("doc_id", packed(fingerprint(F.col("text"))).alias("p"))
    prints = {r.doc_id: r.p for r in prints.collect()}
    for doc_id, text, own in zip(ids, texts, edited, strict=True):
        r = rows[doc_id]
        assert (r.n_chars, r.edited_sha256, r.edited_fingerprint) == (len(text or ""), hashlib.sha256(own.encode()).hexdigest(), prints[doc_id])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert rows[1024].fingerprint == rows[1025].fingerprint and rows[1024].near_next == rows[1024].near_edited == 1
