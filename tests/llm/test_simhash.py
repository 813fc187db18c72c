import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash

from searchcredit.llm import simhash
from searchcredit.llm.components import components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


# Texts made up for the test, with edits, repeats and odd characters.
def some_texts(rng, n=60):
    vocabulary = ["Ab", "cd,", "é", " x", "THE", "the", "z" * 40, "日本", "q\x00r"]
    texts = [None, "", " \t\n", "one", "one two", "One TWO"]
    while len(texts) < n:
        base = [rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = "edited"
            texts.append("\n".join(base))
    return texts


def test_fingerprints_and_classes_match_brute_force(documents):
    texts = some_texts(random.Random(5))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    expected = [plain_fingerprint(t) for t in texts]
    assert [found[i].bits % (1 << 64) for i in range(len(texts))] == expected
    close = [(a, b) for a, b in combinations(range(len(texts)), 2) if (expected[a] ^ expected[b]).bit_count() <= 2]
    classes = plain_components(range(len(texts)), close)
    assert {i: found[i].component_id for i in found} == classes
    assert len(set(classes.values())) < len(texts) - 10


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 2000])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    bits = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4))) for c in centres for _ in range(12)}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    edges = simhash.links(spark.createDataFrame(pd.DataFrame({"bits": signed})), distance).toPandas()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in edges.itertuples(index=False))
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert plain_components(signed, edges.itertuples(index=False)) == plain_components(signed, close)


def test_one_row_of_each_class_stays(documents):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents(["other words here", text, text + " more", text, None, ""], [5, 3, 2, 3, 9, None])
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(5, "other words here"), (2, text + " more"), (None, "")}
    assert left.count() == 3
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(0, i) for i in range(1, 60)]
    edges = [*chain, *hub, (7, 7), (200, 200), (None, 3), (5, 0)]
    found = components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert sorted(found) == [*((i, 0) for i in range(60)), *((i, 100) for i in range(100, 141))]


def test_thresholds_add_up_and_parts_hold_every_bit():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    parts = simhash.correlated_parts(sample)
    assert sorted(b for p in parts for b in p) == list(range(64))
    for distance in (0, 2, 5):
        assert sum(t + 1 for t in simhash.allocate(sample, parts, distance)) == distance + 1
