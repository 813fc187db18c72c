"""Jobs that read hit-log files and write the report file.

``keyword_revenue_file_job`` is the scheduled cluster job: fields bound by
position, attribution in event-time order with ties broken by arrival.
``keyword_revenue_header_file_job`` binds fields by each file's header and
attributes in arrival order, hit times unused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.operators import reports
from searchcredit.operators.attribution import ARRIVAL, TIME
from searchcredit.plans import pipeline
from searchcredit.plans.report_file import write_report
from searchcredit.sources.dictionary import SearchDictionary
from searchcredit.sources.workspace import materialize
from searchcredit.sources.tsv import scan_hits, scan_hits_by_header


def _ranked(hits: DataFrame, dictionary, order, config) -> DataFrame:
    att = pipeline.attributed_purchases(hits, dictionary, order, config)
    # stored, as both the report file and the caller read it
    return materialize(reports.rank_by_revenue(reports.keyword_revenue(att)), "ranked_report")


def keyword_revenue_file_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dictionary: SearchDictionary,
    run_time: dt.datetime | None = None,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> tuple[str, DataFrame]:
    """Read all files under ``input_dir`` by position, attribute in time
    order, write the report file; returns its path and the ranked report."""
    scanned = scan_hits(spark, input_dir)
    hits = scanned.withColumn("hit_seq", F.col("arrival")).drop("arrival")
    ranked = _ranked(hits, dictionary, TIME, config)
    path = write_report(ranked, output_dir, run_time, config)
    return path, ranked


def keyword_revenue_header_file_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dictionary: SearchDictionary,
    run_time: dt.datetime | None = None,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> tuple[str, DataFrame]:
    """Read all files under ``input_dir`` by header, attribute in arrival
    order, write the report file; returns its path and the ranked report."""
    hits = scan_hits_by_header(spark, input_dir)
    ranked = _ranked(hits, dictionary, ARRIVAL, config)
    path = write_report(ranked, output_dir, run_time, config)
    return path, ranked


def main(argv: list[str] | None = None) -> None:
    """Command line: ``INPUT OUTPUT --dictionary DIR [--by-header]``.

    ``DIR`` holds the ``engine_hosts`` and ``keyword_params`` parquet tables.
    Prints the path of the written report.
    """
    import argparse

    parser = argparse.ArgumentParser(description="Search keyword revenue report")
    parser.add_argument("input", help="folder of hit-log TSV files")
    parser.add_argument("output", help="folder for the report file")
    parser.add_argument("--dictionary", required=True, help="folder of the dictionary tables")
    parser.add_argument("--by-header", action="store_true", help="bind columns by header")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("keyword-revenue").getOrCreate()
    dictionary = SearchDictionary.from_dir(spark, args.dictionary)
    job = keyword_revenue_header_file_job if args.by_header else keyword_revenue_file_job
    path, _ = job(spark, args.input, args.output, dictionary)
    print(path)


if __name__ == "__main__":
    main()
