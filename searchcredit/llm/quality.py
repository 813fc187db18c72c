"""Document quality by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.arrays import slices, utf8
from searchcredit.llm.convolution import CUT, Blocks, TextConvolution, fit, held_out, labelled_sample
from searchcredit.llm.rows import keep, row_key
from searchcredit.sources.tables import read_table

#: A filter sees chunks of WIDTH blocks of BLOCK bytes; the next chunk starts a block later.
BLOCK, WIDTH = 8, 4
#: Labelled documents to learn from, and batches of 32 to take from them.
SAMPLE, STEPS = 4_000, 600
FOLDS, FOLD = 5, 0


def byte_blocks(texts: pa.Array) -> Blocks:
    """All bytes of every text, each text filled up to whole blocks."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK) + WIDTH
    at = np.concatenate([[0], np.cumsum(blocks)])
    tokens = np.zeros(at[-1] * BLOCK, np.int16)
    tokens[np.arange(len(data)) + np.repeat(at[:-1] * BLOCK - offsets[:-1], sizes)] = data.astype(np.int16) + 1
    return Blocks(tokens.reshape(-1, BLOCK, 1), at)


def train(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, fold: int = FOLD, sample: int = SAMPLE) -> TextConvolution:
    """Learns from up to ``sample`` rows of ``labels`` (``doc_id``, ``quality``) outside the held-out fold.

    Without usable labels every score is the same.
    """
    rows = labelled_sample(docs, labels, "quality", folds, fold, sample)
    model = TextConvolution(257, 6, BLOCK, (1, WIDTH), 16)
    if len(rows):
        fit(model, rows, byte_blocks, STEPS)
    return model


def score(docs: DataFrame, model: TextConvolution) -> DataFrame:
    """``row_key``, ``doc_id`` and ``score`` (0 to 1, higher for better texts) of every row.

    The score depends on the text alone. Null texts are empty and have a score too; an
    empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(model.scores(byte_blocks(batch["text"])), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row_key"], batch["doc_id"], scores], ["row_key", "doc_id", "score"])

    plain = docs.select(row_key(docs).alias("row_key"), docs["doc_id"], docs["text"].cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in plain.schema}
    return plain.mapInArrow(run, f"row_key {kinds['row_key']}, doc_id {kinds['doc_id']}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id"), FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those of low quality, columns unchanged."""
    return keep(docs, score(docs, train(docs, labels)).where(F.col("score") >= CUT).select("row_key"))
