"""Referrer URL parsing: host, query-string pairs and the search keyword."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.text import clean, percent_decode, strip

# Leading C0 controls and spaces, and tabs, CRs and LFs anywhere, are not part
# of a URL.
_URL_JUNK = r"^[\x00-\x20]+|[\t\r\n]"
# A host exists only after `//`, optionally preceded by a scheme and `:`.
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# User-info runs to the last `@`; the host ends at the first `:`.
_HOST_IN_AUTHORITY = r"^(?:.*@)?([^:]*)"
_QUERY = r"^[^?#]*\?([^#]*)"


def url_text(referrer: Column) -> Column:
    """The referrer as a URL parser sees it."""
    return F.regexp_replace(clean(referrer), _URL_JUNK, "")


def url_host(url: Column) -> Column:
    """Lower-cased host of a cleaned URL, or null when it has none."""
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    host = F.lower(F.regexp_extract(authority, _HOST_IN_AUTHORITY, 1))
    return F.when(authority.rlike(r"[\[\]]"), F.lit(None).cast("string")).otherwise(
        F.nullif(host, F.lit(""))
    )


def _decode_if_needed(col: Column) -> Column:
    return F.when(col.rlike("[%+]"), percent_decode(col)).otherwise(col)


def query_pairs(url: Column) -> Column:
    """``(name, raw)`` pairs of the query string, in URL order.

    Names are decoded; values stay raw until chosen. Pieces without ``=``
    and pairs with an empty value are dropped (a non-empty raw value never
    decodes to an empty one). Names may repeat.
    """
    query = F.regexp_extract(url, _QUERY, 1)
    pieces = F.transform(F.split(query, "&"), lambda p: F.split(p, "=", 2))
    usable = F.filter(pieces, lambda kv: (F.size(kv) == 2) & (kv[1] != F.lit("")))
    return F.transform(
        usable, lambda kv: F.struct(_decode_if_needed(kv[0]).alias("name"), kv[1].alias("raw"))
    )


def first_values(pairs: Column, params: Sequence[str]) -> Column:
    """For each parameter name, in priority order, the raw value of its first
    pair (or null), found in one pass over the pairs."""
    names = F.array(*[F.lit(p) for p in params])
    start = F.array_repeat(F.lit(None).cast("string"), len(params))
    return F.aggregate(
        pairs,
        start,
        lambda acc, pair: F.transform(
            acc,
            lambda slot, j: F.when(
                slot.isNull() & (pair["name"] == F.element_at(names, j + 1)), pair["raw"]
            ).otherwise(slot),
        ),
    )


def candidates(pairs: Column, params: Sequence[str]) -> Column:
    """Each parameter's first value decoded and stripped; null when blank."""
    return F.transform(
        first_values(pairs, params),
        lambda v: F.nullif(strip(_decode_if_needed(v)), F.lit("")),
    )


def keyword_from_pairs(pairs: Column, params: Sequence[str]) -> Column:
    """The first usable value by parameter priority, lower-cased."""
    if not params:
        return F.lit(None).cast("string")
    usable = F.filter(candidates(pairs, params), lambda v: v.isNotNull())
    return F.lower(F.get(usable, 0))


def keyword_param_from_pairs(pairs: Column, params: Sequence[str]) -> Column:
    """The name of the parameter that supplies the keyword."""
    if not params:
        return F.lit(None).cast("string")
    found = F.array_position(F.transform(candidates(pairs, params), lambda v: v.isNotNull()), True)
    names = F.array(*[F.lit(p) for p in params])
    return F.when(found > 0, F.element_at(names, found.cast("int")))
