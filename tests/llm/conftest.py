import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def documents(spark: SparkSession):
    """Builds a document table from texts; ids count up from 0."""

    def build(texts, ids=None):
        rows = [(i, text, "en", "made-up", None) for i, text in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture
def tables(scratch):
    """Writes tables into a new folder and returns its path."""

    def write(**named):
        for name, table in named.items():
            table.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
