"""Toxic documents by a convolutional network over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.arrays import LOWER, WORD_BYTES, Rolling, slices, utf8, words
from searchcredit.llm.convolution import CUT, Blocks, TextConvolution, best_cut, fit, held_out, labelled_sample
from searchcredit.sources.tables import read_table

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
#: A word is hashed whole and by its first bytes, so that unseen forms of a known word are near it.
PREFIXES = (4, 6, 8)
#: Labelled documents to learn from, and batches of 32 to take from them.
SAMPLE, STEPS = 5_000, 600
#: Shares of the words to leave out while learning. With few examples half is better; where one word marks a text, none.
LEAVE_OUT = (0.0, 0.5)
FOLDS, FOLD = 4, 2


def word_blocks(texts: pa.Array) -> Blocks:
    """Every word of every text, A-Z lower-cased, as the buckets of its hashes."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, WORD_BYTES)
    rolling = Rolling(data)
    hashes = [rolling.runs(starts, ends), *(rolling.runs(starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in PREFIXES)]
    ids = np.stack([(h % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 for h in hashes], axis=1)
    n, pad = np.diff(first), max(WIDTHS)
    at = np.concatenate([[0], np.cumsum(n + pad)])
    tokens = np.zeros((at[-1], 1, len(hashes)), np.int32)
    tokens[np.arange(len(ids)) + np.repeat(np.arange(len(n)) * pad, n), 0] = ids
    return Blocks(tokens, at)


def train(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, fold: int = FOLD, sample: int = SAMPLE) -> tuple[TextConvolution, dict[str | None, float]]:
    """A model, and the score from which a text of each language is toxic.

    Learns from up to ``sample`` rows of ``labels`` (``doc_id``, ``toxic``) outside the
    held-out fold. Without usable labels every score is the same. A language with under
    20 toxic examples keeps the common cut.
    """
    rows = labelled_sample(docs, labels, "toxic", folds, fold, sample)
    model = TextConvolution(BUCKETS, 12, 1, WIDTHS, 16, spread=0.01)
    if not len(rows):
        return model, {}
    logits, cuts = fit(model, rows, word_blocks, STEPS, LEAVE_OUT), {}
    for lang, part in rows.groupby("lang"):
        if part["label"].sum() >= 20:
            cut = best_cut(logits[part.index], part["label"].to_numpy(), part["weight"].to_numpy())
            cuts[lang] = float(1 / (1 + np.exp(-cut)))
    return model, cuts


def score(docs: DataFrame, model: TextConvolution, cuts: dict[str | None, float]) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic`` (by the language's own cut) of every row.

    The score depends on the text alone. Null texts are empty and have a score too; a
    null or unknown language has the common cut. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(word_blocks(batch["text"]))
            cut = np.array([cuts.get(lang, CUT) for lang in batch["lang"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(scores >= cut)], ["doc_id", "score", "toxic"])

    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return plain.mapInArrow(run, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, score double, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, *train(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "toxic")
