"""Search-keyword revenue attribution on Spark.

The package turns hit-level web logs into revenue per search engine and
keyword: it recognises search-engine referrers and their keywords, sums the
product amounts of purchase hits, credits each purchase to the visitor's most
recent search touch and totals the credit per (engine, keyword).

Layout:

* ``functions``  - column expressions (text cleaning, URL parsing, amounts).
* ``sources``    - table loading, TSV scans and incremental file ingestion.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - end-to-end jobs over a directory of tables.
* ``streaming``  - Structured Streaming forms of the attribution.
"""

from searchcredit.config import DEFAULT_CONFIG, AttributionConfig

__all__ = ["AttributionConfig", "DEFAULT_CONFIG"]
