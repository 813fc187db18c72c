"""Product-list items and their amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.config import MONEY
from searchcredit.functions.text import strip

# Optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def items(product_list: Column) -> Column:
    """The comma-separated items; a missing list has none."""
    return F.split(F.coalesce(product_list, F.lit("")), ",")


def raw_amount(item: Column, amount_field: int) -> Column:
    """The stripped amount field of an item, or null if the item is short."""
    return strip(F.get(F.split(item, ";"), amount_field))


def item_name(item: Column, name_field: int) -> Column:
    """The stripped name of an item, or null if the item is short."""
    return strip(F.get(F.split(item, ";"), name_field))


def item_amount(item: Column, amount_field: int) -> Column:
    """Exact amount of one item rounded half-up to 6 decimals, or null when
    the item is short, its amount is blank or it is not a decimal number."""
    raw = raw_amount(item, amount_field)
    return F.when(raw.rlike(_NUMBER), raw.try_cast(MONEY))


def skip_reason(item: Column, amount_field: int) -> Column:
    """Why an item has no usable amount; null when it has one."""
    raw = raw_amount(item, amount_field)
    return (
        F.when(raw.isNull(), F.lit("short"))
        .when(raw == F.lit(""), F.lit("blank_amount"))
        .when(item_amount(item, amount_field).isNull(), F.lit("not_a_number"))
    )


def items_total(product_list: Column, amount_field: int) -> Column:
    """Exact sum of the usable item amounts; 0 when there are none."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(
        items(product_list),
        zero,
        lambda acc, it: (acc + F.coalesce(item_amount(it, amount_field), zero)).cast(MONEY),
    )
