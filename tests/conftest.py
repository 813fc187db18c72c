import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from searchcredit.config import HIT_COLUMNS, HIT_TABLE_SCHEMA
from searchcredit.sources.dictionary import SearchDictionary


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="searchcredit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("searchcredit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


# A made-up engine dictionary and keyword parameters for hand-written hits.
ENGINES = {
    "findwell.example": "findwell.example",
    "www.findwell.example": "findwell.example",
    "www.findwell.co.example": "findwell.example",
    "seekly.example": "seekly.example",
    "www.seekly.example": "seekly.example",
    "search.msq.example": "seekly.example",
    "search.lookabout.example": "lookabout.example",
    "askwise.example": "askwise.example",
}
PARAMS = ["q", "p", "query", "qs", "text", "searchTerm", "keyword"]


@pytest.fixture(scope="session")
def dictionary(spark):
    return SearchDictionary.from_values(spark, ENGINES, PARAMS)


def make_hits(spark, rows):
    """A hit table from dicts; unspecified text columns are empty strings.

    Every row gets the next hit_seq unless it names one.
    """
    full = []
    for i, r in enumerate(rows):
        row = {c: "" for c in HIT_COLUMNS}
        row.update({"hit_seq": i + 1, "log_file": "test.tsv"})
        row.update(r)
        full.append(tuple(row[f.name] for f in HIT_TABLE_SCHEMA.fields))
    return spark.createDataFrame(full, HIT_TABLE_SCHEMA)
