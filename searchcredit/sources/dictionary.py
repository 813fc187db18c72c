"""The search dictionary: engine hosts and keyword parameters.

Both are configuration-sized tables. The keyword parameters become part of
the keyword expression, so they are read once on the driver. The host dictionary is inlined as a literal map when it is small,
which keeps the lookup inside the generated code of the scan stage; a larger
dictionary is joined instead, and Spark picks the join strategy.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig
from searchcredit.sources.tables import read_table


@dataclass(frozen=True)
class SearchDictionary:
    """Engine hosts (``host -> engine``) and keyword parameters by priority."""

    hosts: DataFrame
    params: tuple[str, ...]
    inline_hosts: tuple[tuple[str, str], ...] | None

    @classmethod
    def from_tables(
        cls,
        engine_hosts: DataFrame,
        keyword_params: DataFrame,
        config: AttributionConfig = DEFAULT_CONFIG,
    ) -> SearchDictionary:
        rows = keyword_params.orderBy("priority").select("param").collect()
        hosts = engine_hosts.select(F.col("host"), F.col("engine"))
        sample = hosts.limit(config.max_inline_hosts + 1).collect()
        inline = None
        if len(sample) <= config.max_inline_hosts:
            inline = tuple((r["host"], r["engine"]) for r in sample)
        return cls(hosts, tuple(r["param"] for r in rows), inline)

    @classmethod
    def from_dir(
        cls, spark: SparkSession, tables_dir: str, config: AttributionConfig = DEFAULT_CONFIG
    ) -> SearchDictionary:
        return cls.from_tables(
            read_table(spark, tables_dir, "engine_hosts"),
            read_table(spark, tables_dir, "keyword_params"),
            config,
        )

    @classmethod
    def from_values(
        cls, spark: SparkSession, hosts: dict[str, str], params: list[str]
    ) -> SearchDictionary:
        df = spark.createDataFrame(list(hosts.items()), "host string, engine string")
        return cls(df, tuple(params), tuple(hosts.items()))

    def tag_engine(self, df: DataFrame, host_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the engine of the host in ``host_col``, or null."""
        expr = self.engine_expr(F.col(host_col))
        if expr is not None:
            return df.withColumn(out_col, expr)
        right = self.hosts.select(
            F.col("host").alias("__dict_host"), F.col("engine").alias(out_col)
        )
        return df.join(right, F.col(host_col) == F.col("__dict_host"), "left").drop(
            "__dict_host"
        )

    def engine_expr(self, host: Column) -> Column | None:
        """The lookup as one expression, when the dictionary is inlined."""
        if self.inline_hosts is None:
            return None
        if not self.inline_hosts:
            return F.lit(None).cast("string")
        lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(self.inline_hosts)])
        return F.try_element_at(lookup, host)
