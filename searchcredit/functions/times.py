"""Hit times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.text import strip


def epoch_seconds(hit_time_gmt: Column) -> Column:
    """Whole epoch seconds from text: a base-10 integer with an optional sign
    that fits in 64 bits, after stripping; anything else is null."""
    s = strip(hit_time_gmt)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def utc_day(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone.

    Null outside Spark's date range, 0001-01-01 to 9999-12-31 (a time
    written in milliseconds lands tens of thousands of years ahead).
    """
    days = F.floor(seconds / F.lit(86400))
    return F.when(
        days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.cast("int"))
    )


# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
_FIRST_DAY = -719162
_LAST_DAY = 2932896

#: The first and last second of the dates that Spark can hold.
FIRST_SECOND, LAST_SECOND = _FIRST_DAY * 86400, _LAST_DAY * 86400 + 86399
