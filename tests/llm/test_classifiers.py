import random
import zlib

import numpy as np
import pyarrow as pa

from searchcredit.llm import quality, toxicity
from searchcredit.llm.convolution import TextConvolution, best_cut, join


# Documents and labels made up for the test: some invented words mark a text, or it shouts.
def corpus(spark, mark, n=400):
    rng = random.Random(n)
    rows, labels = [], []
    for i in range(n):
        words = ["w" + str(rng.randrange(300)) for _ in range(rng.randrange(5, 200))]
        marked = i % 4 == 0
        text = " ".join(mark(words, rng) if marked else words)
        rows.append((i, text, "en" if i % 3 else "fr"))
        labels.append((i, int(not marked), int(marked)))
    rows += [(None, None, None), (n, "", "en"), (n + 1, None, "de"), (0, rows[0][1], "en"), (n + 2, "é" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs, spark.createDataFrame([*labels, (None, 1, 0), (n, None, None), (n + 9, 1, 1)], "doc_id long, quality int, toxic int")


def insult(words, rng):
    words.insert(rng.randrange(len(words)), rng.choice(["grumbleworth", "Snarkfish", "blatherskite"]))
    return words


def test_toxic_words_are_found_in_unseen_documents(spark):
    docs, labels = corpus(spark, insult)
    model, cuts = toxicity.train(docs, labels)
    rows = toxicity.score(docs, model, cuts).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    fresh = [r for r in rows if r.doc_id is not None and r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in fresh]) > 0.95
    assert set(cuts) == {"en", "fr"}
    assert toxicity.score(docs.limit(0), model, cuts).count() == 0


def test_shouting_is_found_in_unseen_documents(spark):
    docs, labels = corpus(spark, lambda words, _: [w.upper() + "!!" for w in words])
    rows = quality.score(docs, quality.train(docs, labels)).collect()
    fresh = [r for r in rows if r.doc_id is not None and r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(rows) == docs.count() and len(fresh) > 50
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in fresh]) > 0.95
    left = quality.good_documents(docs, labels)
    assert left.columns == docs.columns and 0.6 < left.count() / docs.count() < 0.85


def test_without_labels_scores_are_equal(spark):
    docs, labels = corpus(spark, insult, 12)
    model, cuts = toxicity.train(docs, labels.limit(0))
    assert not cuts and toxicity.score(docs, model, cuts).count() == docs.count()
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_gradients_match_differences():
    texts = quality.byte_blocks(pa.array(["some text here", "é", "", "another one, longer than the others are"]))
    labels = np.array([1, 0, 1, 0], np.float32)
    model = TextConvolution(257, 3, quality.BLOCK, (1, 2), 4, seed=1)
    # biases away from zero, where an empty text would sit on the edge of being counted
    model.weights = {k: v.astype(np.float64) + 0.05 * k.startswith("bias") for k, v in model.weights.items()}

    def loss():
        p = model.scores(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradients(texts, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-4
        up = loss()
        model.weights[name][at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - slope[at]) < 1e-3 + 0.02 * abs(slope[at]), name
        model.weights[name][at] += 1e-4


def test_texts_are_scored_alike_alone_and_together():
    texts = ["", "one", "x " * 5000, "é!"]
    model = TextConvolution(257, 6, quality.BLOCK, (1, quality.WIDTH), 16)
    alone = [model.scores(quality.byte_blocks(pa.array([t])))[0] for t in texts]
    together = model.scores(join([quality.byte_blocks(pa.array([t])) for t in texts]))
    assert np.allclose(alone, together) and np.allclose(alone, model.scores(quality.byte_blocks(pa.array(texts))))


def test_cut_lies_between_separable_labels():
    assert best_cut(np.array([0.0, 1, 5, 6]), np.array([0, 0, 1, 1]), np.ones(4)) == 3
    assert best_cut(np.array([1.0, 2]), np.array([1, 1]), np.ones(2)) == 0


def test_scores_match_plain_loops():
    texts = toxicity.word_blocks(pa.array(["", "One two, three", "a " * 40 + "b"]))
    model = TextConvolution(toxicity.BUCKETS, 5, 1, toxicity.WIDTHS, 4, seed=3)
    w, expected = model.weights, []
    for a, b in zip(texts.first[:-1], texts.first[1:], strict=True):
        blocks = [sum(w["embedding"][t] for t in texts.tokens[i, 0]) for i in range(a, b)]
        pooled = []
        for width in toxicity.WIDTHS:
            windows = [sum(blocks[i + k] @ w[f"filter{width}"][k] for k in range(width)) for i in range(len(blocks) - width + 1)]
            pooled += list(np.maximum(np.max(windows, axis=0) + w[f"bias{width}"], 0))
        expected.append(1 / (1 + np.exp(-(np.array(pooled) @ w["out"] + w["prior"][0]))))
    assert np.allclose(model.scores(texts), expected, atol=1e-5)


def test_jobs_hold_out_a_fold(spark, tables):
    docs, labels = corpus(spark, insult, 60)
    folder = tables(documents=docs, labels=labels)
    for job, folds, fold in ((toxicity.document_toxicity, 4, 2), (quality.document_quality, 5, 0)):
        rows = job(spark, folder).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold)
            assert r.predicted == (r.score >= 0.3)


def test_few_toxic_examples_are_enough_for_most(spark, data_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, f"{data_dir}/sf0.01").collect() if r.held_out]
    found = {label: [r.predicted for r in rows if labels.get(r.doc_id) == label] for label in (0, 1)}
    assert np.mean(found[1]) > 0.5 and np.mean(found[0]) < 0.1
