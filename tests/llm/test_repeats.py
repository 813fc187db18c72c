import hashlib
import random
import re
from collections import Counter

import pytest

from searchcredit.llm import passages, repeated_bytes, repeated_words


def plain_removal(symbols, window):
    seen = Counter(tuple(s[i : i + window]) for s in symbols for i in range(len(s) - window + 1))
    out = []
    for s in symbols:
        gone = {j for i in range(len(s) - window + 1) if seen[tuple(s[i : i + window])] > 1 for j in range(i, i + window)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((len(s), len(gone), spans, [x for j, x in enumerate(s) if j not in gone]))
    return out


# Texts made up for the test: passages and copies that overlap, and long runs of one symbol.
def some_texts(rng):
    word = lambda: rng.choice(["a", "bc", "é", "日本", "Long-word,", "x."]) + str(rng.randrange(90))
    passages = [[word() for _ in range(rng.randrange(20, 90))] for _ in range(8)]
    texts = []
    for _ in range(50):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts += [word() for _ in range(rng.randrange(40))] + passage[cut : len(passage) - rng.randrange(5)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    edited = texts[3].replace("1", "one", 1)
    return [None, "", " \t", "z" * 1500, "ab " * 400, "z" * 199, *texts, texts[0], texts[0], edited, texts[1] + " end"]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(documents, seed):
    texts = some_texts(random.Random(seed))
    rows = {r.doc_id: (r.size, r.removed, r.spans, bytes(r.kept)) for r in repeated_bytes.remove_repeats(documents(texts)).collect()}
    expected = plain_removal([(t or "").encode() for t in texts], 200)
    assert rows == {i: (n, gone, spans, bytes(kept)) for i, (n, gone, spans, kept) in enumerate(expected)}


@pytest.mark.parametrize("block", [5, 20_000])
def test_words_match_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(repeated_words, "BLOCK", block)
    texts = some_texts(random.Random(block))
    rows = {r.doc_id: (r.size, r.removed, r.spans, r.kept.decode()) for r in repeated_words.remove_repeats(documents(texts)).collect()}
    expected = plain_removal([re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts], 35)
    assert rows == {i: (n, gone, spans, " ".join(kept)) for i, (n, gone, spans, kept) in enumerate(expected)}


# Made-up texts with one sentence in ever different surroundings, some of which repeat in part.
@pytest.mark.parametrize("sentence", [12, 34])
def test_busy_anchors_match_brute_force(documents, monkeypatch, sentence):
    monkeypatch.setattr(passages, "BUSY", 3)
    rng = random.Random(sentence)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    common, before, after = words(sentence), [words(40) for _ in range(4)], [words(40) for _ in range(4)]
    around = lambda some, n: rng.choice(some) if rng.random() < 0.4 else words(n)
    texts = []
    for _ in range(60):
        left, right = around(before, 40), around(after, 40)
        texts.append(" ".join(words(3) + left[rng.randrange(40) :] + common + right[: rng.randrange(40)] + words(3)))
    texts += some_texts(rng)[:20] + texts[:2]
    docs = documents(texts)
    for module, symbols, window in ((repeated_words, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts], 35), (repeated_bytes, [(t or "").encode() for t in texts], 200)):
        rows = {r.doc_id: (r.size, r.removed, r.spans) for r in module.remove_repeats(docs).collect()}
        assert rows == {i: found[:3] for i, found in enumerate(plain_removal(symbols, window))}


def test_repeated_rows_and_null_ids(documents):
    text = " ".join(f"w{i}" for i in range(80))
    docs = documents([text, text, None, text[:120]], [1, 1, None, None])
    for module in (repeated_bytes, repeated_words):
        assert sorted((r.doc_id or 0, r.removed == r.size) for r in module.remove_repeats(docs).collect()) == [(0, False), (0, True), (1, True), (1, True)]
        assert module.remove_repeats(docs.limit(0)).count() == 0


def test_very_long_texts_and_extra_columns(documents):
    long = " ".join(f"w{i}" for i in range(120_000))
    docs = documents([long, "w5 " + long[1000:400_000], "short"]).selectExpr("*", "1 as `meta.key`", "2 as anchor", "3 as row_key")
    for module in (repeated_bytes, repeated_words):
        found = {r.doc_id: r for r in module.remove_repeats(docs).collect()}
        assert found[1].removed > 0.99 * found[1].size and found[2].removed == 0
        assert 0.3 * found[0].size < found[0].removed < 0.8 * found[0].size


def test_documents_without_repeats(spark, documents, tables):
    texts = some_texts(random.Random(7))
    folder = tables(documents=documents(texts))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_bytes.documents_without_repeats(spark, folder).collect()}
    expected = plain_removal([(t or "").encode() for t in texts], 200)
    assert found == {i: (n, gone, spans, sha(bytes(kept))) for i, (n, gone, spans, kept) in enumerate(expected)}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_words.documents_without_repeats(spark, folder).collect()}
    expected = plain_removal([re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts], 35)
    assert found == {i: (n, gone, sha(" ".join(kept).encode())) for i, (n, gone, _, kept) in enumerate(expected)}
