import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchcredit.llm import periodic_runs


def plain_runs(words):
    """All runs by trying each period at each place."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


# Texts made up for the test: loops in loops, loops cut short, and few different words.
def made(rng):
    words = []
    while len(words) < rng.randrange(30, 260):
        part = [rng.choice("abcd") for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.4:
            part = part * rng.randrange(1, 5) + [rng.choice("ab")]
        part *= rng.choice([1, 1, 2, 3, 5, 9])
        words += part[: len(part) - rng.randrange(min(4, len(part)))]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(120):
        words = made(rng)
        values = np.array([ord(w) for w in words], np.uint64)
        expected = plain_runs(words)
        assert periodic_runs.runs(values) == expected
        assert not expected or periodic_runs.may_repeat(values, np.array([0, len(values)])).tolist() == [0]


def test_documents(documents):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "é " * 23, "é\n" * 24, *(" ".join(made(rng)) for _ in range(40)), "日本 x " * 30_000, "same words " * 12, "same words " * 12]
    docs = documents(texts).withColumns({"runs": F.lit(1), "meta.key": F.lit("x")})
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = [(0, 60_000, 2)] if len(words) > 1000 else plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == expected
        assert rows[i].collapsed == collapsed(words, expected)


def test_report_names_the_run_that_repeats_most(documents):
    docs = documents(["a b c " * 9 + "x " + "d e " * 15 + "y " + "f g " * 15, "no loop here"])
    loop, none = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert (loop.n_runs, loop.start, loop.length, loop.period, loop.exponent_milli) == (3, 28, 30, 2, 15_000)
    assert none.n_runs == 0 and none[2:6] == (None,) * 4
    assert none.runs_sha256.startswith("e3b0c442")  # of nothing
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_many_different_contexts_stay_cheap():
    # one phrase between ever new words: every two places are a maximal pair, none near enough for a run
    phrase = list(range(1, 21))
    values = np.array([w for i in range(4000) for w in [*phrase, 1000 + i]], np.uint64)
    assert periodic_runs.runs(values) == []
