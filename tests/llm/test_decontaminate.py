import hashlib
import random
import re

import pytest

from searchcredit.llm import decontaminate


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


# Texts and items made up for the test; few words, so that windows repeat and overlap.
@pytest.mark.parametrize(("window", "vocabulary"), [(13, 60), (6, 3)])
def test_occurrences_match_brute_force(spark, documents, window, vocabulary):
    rng = random.Random(window)

    def text(n):
        return "".join(rng.choice(["É", "Word", "x", "Ünd"]) + str(rng.randrange(vocabulary)) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 5, 12, 13, 14, 40]))) for i in range(25)]
    items += [(3, items[4][1]), (90, None), (91, "?!"), (None, items[5][1]), (92, items[6][1].upper())]
    texts = [None, "", "..."]
    for _ in range(60):
        parts = [text(rng.randrange(30)) for _ in range(rng.randrange(5))]
        parts += [rng.choice(items)[1] or "" for _ in range(rng.randrange(3))]
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    texts.append(texts[-1])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.occurrences(documents(texts), benchmark, window).collect()
    expected = {i: plain_hits(t, items, window) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert sum(hit for _, hit, _ in expected.values())


def test_an_instruction_that_many_items_share_is_one_window(spark, documents):
    shared = " ".join(f"s{i}" for i in range(13))
    benchmark = spark.createDataFrame([(i, f"{shared} own{i}") for i in range(300)], "item_id long, text string")
    windows = decontaminate.different_windows(decontaminate.item_windows(benchmark)).collect()
    assert sorted(len(w["items"]) for w in windows) == [1] * 300 + [300]
    found = decontaminate.occurrences(documents([f"a {shared} b {shared} own7", "s1 s2 s3"]), benchmark).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {0: (27, sorted(map(str, range(300)))), 1: (0, [])}


def test_only_contaminated_documents_go(spark, documents):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = documents(["clean text", passage, passage + " x" * 400, None, "clean text"])
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    left = decontaminate.decontaminate(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == 5
    assert decontaminate.decontaminate(docs.limit(0), benchmark).count() == 0


def test_document_contamination(spark, documents, tables):
    item = lambda k, n: (f"{k}", " ".join(f"{k}w{i}" for i in range(n)))
    items = [item("b", 30), item("a", 13), item("c", 4), ("d", item("a", 13)[1]), ("e", None)]
    long = " ".join(f"x{i}" for i in range(200_000))
    texts = [None, "", items[0][1], f"{items[1][1]} {'y ' * 247}", f"{items[1][1]} {'y ' * 248}", f"z {items[2][1].upper()}; {items[0][1]}", f"{long} {items[2][1]}"]
    folder = tables(documents=documents(texts), benchmark=spark.createDataFrame(items, "item_id string, text string"))
    expected = {}
    for i, text in enumerate(texts[:-1]):
        n, hit, found = plain_hits(text, items, 13)
        expected[i] = n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0 and 20 * hit >= n
    expected[6] = 200_004, 4, 1, hashlib.sha256(b"c").hexdigest(), False
    rows = decontaminate.document_contamination(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected
    assert [expected[i][4] for i in range(7)] == [False, False, True, True, False, True, False]
