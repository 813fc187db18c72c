"""The report as one tab-separated file named by the run time.

Only the aggregated report (one row per credited pair) passes through the
single task that writes the file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.sources import files


def quote_field(col: Column) -> Column:
    """Enclose a field holding a tab, a double quote or a newline in double
    quotes, with inner quotes doubled."""
    needs = col.rlike('[\t"\n]')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(col)


def format_report(
    ranked: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, with_position: bool = False
) -> DataFrame:
    """The three report columns under their headers, revenue with exactly
    two decimals and no thousands separator, in position order."""
    d, k, r = config.report_header
    columns = [
        F.col("domain").alias(d),
        F.col("keyword").alias(k),
        F.col("revenue").cast("decimal(38,2)").cast("string").alias(r),
    ]
    if with_position:
        columns.insert(0, F.col("position"))
    return ranked.orderBy("position").select(*columns)


def report_lines(ranked: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``line_no, line``: the header, then one line per report row."""
    spark = ranked.sparkSession
    header = spark.range(1).select(
        F.lit(1).alias("line_no"), F.lit("\t".join(config.report_header)).alias("line")
    )
    body = ranked.select(
        (F.col("position") + 1).alias("line_no"),
        F.concat_ws(
            "\t",
            quote_field(F.col("domain")),
            quote_field(F.col("keyword")),
            F.col("revenue").cast("decimal(38,2)").cast("string"),
        ).alias("line"),
    )
    return header.unionByName(body)


def report_name(run_time: dt.datetime, config: AttributionConfig = DEFAULT_CONFIG) -> str:
    return run_time.strftime(config.report_time_format) + config.report_suffix


def write_report(
    ranked: DataFrame,
    out_dir: str,
    run_time: dt.datetime | None = None,
    config: AttributionConfig = DEFAULT_CONFIG,
) -> str:
    """Write the ranked report to ``<out_dir>/<run time><suffix>`` and return
    the file's path. An existing file of that name is an error; an empty
    report gives the header only. Lines end in LF.
    """
    spark = ranked.sparkSession
    run_time = run_time or dt.datetime.now()
    target = f"{out_dir.rstrip('/')}/{report_name(run_time, config)}"
    if files.exists(spark, target):
        raise FileExistsError(target)
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines = report_lines(ranked, config)
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.option("lineSep", "\n")
        .text(staging)
    )
    parts = files.list_files(spark, staging, ".txt")
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    files.rename(spark, parts[0], target)
    files.delete_tree(spark, staging)
    return target


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a text file, lines split on LF only.

    Line numbers come from per-split counts, so a large file is numbered
    without passing it through one task.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    per_block = raw.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    offsets = per_block.select(
        "block",
        "first",
        (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before"),
    )
    numbered = raw.join(offsets, "block").select(
        (F.col("before") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no"), "line"
    )
    return numbered
