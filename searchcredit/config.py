"""Settings shared by every job, and the fixed schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The twelve hit-log columns, in the order a collector writes them.
HIT_COLUMNS: tuple[str, ...] = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)

HIT_LOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in HIT_COLUMNS])

# A hit table: the twelve columns plus the arrival sequence and delivery file.
HIT_TABLE_SCHEMA = StructType(
    [StructField("hit_seq", LongType(), True), StructField("log_file", StringType(), True)]
    + list(HIT_LOG_SCHEMA.fields)
)

HIT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
ENGINE_HOSTS_SCHEMA = StructType(
    [StructField("host", StringType()), StructField("engine", StringType())]
)
KEYWORD_PARAMS_SCHEMA = StructType(
    [StructField("param", StringType()), StructField("priority", IntegerType())]
)
TABLE_SCHEMAS = {
    "hits": HIT_TABLE_SCHEMA,
    "hit_lines": HIT_LINES_SCHEMA,
    "engine_hosts": ENGINE_HOSTS_SCHEMA,
    "keyword_params": KEYWORD_PARAMS_SCHEMA,
}

# The 29 characters for which Python's str.isspace() is true: U+0009-U+000D,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MONEY = "decimal(38,6)"
MONEY_2DP = "decimal(38,2)"


@dataclass(frozen=True)
class AttributionConfig:
    """Tunable behaviour of the attribution jobs.

    ``time_bucket_seconds`` and ``rows_per_slice`` split each visitor's
    timeline into ordered slices so that one very busy address (a proxy, the
    pooled blank address) is spread over many tasks instead of one.
    """

    purchase_code: str = "1"
    # Zero-based indexes of the name and the amount inside a `Category;Name;Qty;Amount;` item.
    name_field: int = 1
    amount_field: int = 3
    report_header: tuple[str, str, str] = ("Search Engine Domain", "Search Keyword", "Revenue")
    report_suffix: str = "_keyword_revenue.tab"
    report_time_format: str = "%Y-%m-%d_%H-%M-%S"
    # Hosts of the shop itself; their referrers are internal navigation.
    own_hosts: tuple[str, ...] = ("shop.example",)
    time_bucket_seconds: int = 3600
    rows_per_slice: int = 1_000_000
    # Dictionaries up to this many rows are inlined as literal maps; larger
    # host dictionaries are joined instead.
    max_inline_hosts: int = 10_000


DEFAULT_CONFIG = AttributionConfig()
