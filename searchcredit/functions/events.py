"""Event-list codes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.config import WHITESPACE
from searchcredit.functions.text import strip


def event_codes(event_list: Column) -> Column:
    """The stripped, non-empty codes of an event list."""
    codes = F.transform(F.split(F.coalesce(event_list, F.lit("")), ","), strip)
    return F.filter(codes, lambda c: c != F.lit(""))


def has_code(event_list: Column, code: str) -> Column:
    """True when a stripped code equals ``code`` exactly; never null.

    One native regular expression over the raw list: the code, with only
    white space around it, between commas or the ends of the list.
    """
    ws = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]*"
    pattern = f"(^|,){ws}{re.escape(code)}{ws}(,|$)"
    return F.coalesce(event_list.rlike(pattern), F.lit(False))
