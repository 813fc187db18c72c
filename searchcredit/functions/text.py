"""Text cleaning and URL percent-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.config import WHITESPACE


def strip(col: Column) -> Column:
    """Remove the 29 Unicode white-space characters from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean(col: Column) -> Column:
    """Missing becomes the empty string, then white space is stripped."""
    return strip(F.coalesce(col, F.lit("")))


def percent_decode(col: Column) -> Column:
    """Decode a query-string component once.

    ``+`` is a space, ``%XX`` is a byte and the bytes are read as UTF-8 with
    bad sequences replaced by U+FFFD. A ``%`` that is not followed by two hex
    digits is kept as it is, so it is escaped first.
    """
    return F.url_decode(F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25"))
