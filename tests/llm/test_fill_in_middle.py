import hashlib
import random

import pytest
from pyspark.sql import functions as F

from searchcredit.llm import fill_in_middle as fim


def plain_version(doc_id, text):
    """Form, characters of prefix and middle, and output, by slicing the text."""
    digits, n = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest(), len(text)
    h = [int(digits[i * 8 : i * 8 + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = min(h[0] % (n + 1), h[1] % (n + 1)), max(h[0] % (n + 1), h[1] % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


# Texts made up for the test: characters of one to four bytes, marks and parts of marks, passages shared by many.
def some_texts():
    rng = random.Random(5)
    alphabet = ["a", "é", "中", "\U0001f600", "<", ">", "P>", "<S", "\n", "word "]
    shared = ["".join(rng.choice(alphabet) for _ in range(3000)) for _ in range(3)]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 80))) + rng.choice(shared) * rng.randrange(3) for _ in range(150)]
    return [None, "", "a<P>b", "<M>", "é", "中" * 100_000, "x" * 50_000, *made, made[0]]


@pytest.mark.parametrize("mean_bits", [3, 10])
def test_matches_slicing(documents, monkeypatch, mean_bits):
    monkeypatch.setattr(fim, "MEAN_BITS", mean_bits)
    texts = some_texts()
    docs = documents(texts).withColumns({"output": F.lit(None).cast("string"), "meta.key": F.lit(1)})
    rows = {r.doc_id: r for r in fim.fill_in_middle(docs).collect()}
    digests = {r.doc_id: r for r in fim.digest(fim.fill_in_middle(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, text = rows[i], text or ""
        form, prefix, middle, output = plain_version(i, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), form, prefix, middle, output)
        assert fim.restore(r.output, r.form) == text
        assert digests[i].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digests[i].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_shared_chunks_are_summed_up_once():
    chunks = fim.Chunks()
    chunk = "é".encode() * 10
    assert chunks.summary(chunk[1:]) == (9, 1)
    assert chunks.summary(chunk[1:]) is chunks.summary(bytes(chunk[1:]))
    assert chunks.summary(b"\x80\x80") == (0, 2)


def test_ids_and_empty_tables(documents):
    docs = documents(["some text", "some text", "other"], [7, 7, None])
    rows = fim.fill_in_middle(docs).collect()
    assert len({r for r in rows if r.doc_id == 7}) == 1
    assert fim.restore(rows[2].output, rows[2].form) == "other"
    assert fim.digest(fim.fill_in_middle(docs.limit(0))).count() == 0
