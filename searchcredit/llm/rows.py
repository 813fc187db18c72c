"""Telling rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """What results are joined back by: the document's id with a hash of its text.

    Rows with the same key are repeated rows and get the same result. The key is
    never null, and a null id equals a null id.
    """
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in the column ``row_key`` of ``keys``, columns unchanged."""
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_semi")


def drop(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in the column ``row_key`` of ``keys``."""
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_anti")


def whole(docs: DataFrame) -> Column:
    """All columns of a row as one struct, whatever their names."""
    quoted = (c.replace("`", "``") for c in docs.columns)
    return F.struct(*(F.col(f"`{c}`") for c in quoted))
