"""Operators that return documents keep every column, whatever its name."""

import pytest
from pyspark.sql import functions as F

from searchcredit.llm import decontaminate, personal_data, quality, simhash

# Texts and an address made up for the test.
TEXTS = ["write to ann@mail.example today", "some words that nobody else has", None, ""]


@pytest.fixture
def odd_columns(documents):
    names = {"meta.key": 1, "tick`s": 2, "row": 3, "row_key": 4, "spans": 5, "bits": 6, "component": 7, "copy": 8, "found": 9, "score": 10}
    return documents(TEXTS).withColumns({"extra": F.lit("x")}).select("*", *(F.lit(v).alias(name) for name, v in names.items()))


def test_columns_stay(spark, odd_columns):
    benchmark = spark.createDataFrame([("i", "none of these is in any document at all")], "item_id string, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int")
    kept = {
        "personal data": personal_data.sanitise(odd_columns),
        "near duplicates": simhash.one_of_each(odd_columns),
        "decontamination": decontaminate.decontaminate(odd_columns, benchmark),
        "quality": quality.good_documents(odd_columns, labels),
    }
    for name, docs in kept.items():
        assert docs.columns == odd_columns.columns, name
        for row in docs.collect():
            assert row[5:] == ("x", *range(1, 11)), name
    clean = {r.doc_id: r.text for r in kept["personal data"].collect()}
    assert clean == {0: "write to [EMAIL] today", 1: TEXTS[1], 2: None, 3: ""}
