"""Purchase flags, item amounts and hit revenue."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from searchcredit.config import WHITESPACE

from searchcredit.operators.enrich import (
    add_hit_revenue,
    flag_purchases,
    malformed_product_items,
    product_amounts,
)
from tests.conftest import make_hits

# Made-up product and event lists, including malformed ones.
CASES = [
    ("Garden;Oak bench;2;379.80;;", "11,1,10", "379.80"),
    ("Bath;Towel;4;31.96;,Bath;Soap;;2.49;,Gifts;Card;1;0;", "1", "34.45"),
    ("Garden;Hose;1;24.99;", "10,12,201", "0"),
    ("Garden;Hose;1;24.99;", None, "0"),
    (None, "1", "0"),
    (" ,;;;,Tools;Saw;1", "1", "0"),
    ("E;A;3;10", "2, 1", "10"),
    ("E;A;1;10;", "10,11", "0"),
    ("E;A;1;free;,E;B;1; 4.25 ;", "1", "4.25"),
    ("E;A;1;10;,E;B;1;-30;", "1", "-20"),
    ("E;A, large;1;10;", "1", "0"),
    ("E;A;1;1e3;", "1", "1000"),
    ("E;A;1;nan;,E;B;1;5;", "1", "5"),
    ("E;A;1;inf;,E;B;1;1_000;", "1", "0"),
    ("E;A;1;12.345;", " 1", "12.345"),
    ("E;A;1;7;", "201", "0"),
]


@pytest.mark.parametrize("products,events,revenue", CASES)
def test_revenue_cases(spark, products, events, revenue):
    hits = make_hits(spark, [{"product_list": products, "event_list": events}])
    assert add_hit_revenue(hits).first()["revenue"] == Decimal(revenue)


def test_purchase_flag(spark):
    events = ["1", "2, 1", "12, 1", " 1", "201", "10", "11", "12", "", None, "1,1"]
    hits = make_hits(spark, [{"event_list": e} for e in events])
    got = [r["is_purchase"] for r in flag_purchases(hits).orderBy("hit_seq").collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, True]


def test_item_amounts_and_skips(spark):
    hits = make_hits(spark, [{"product_list": "E;A;1;2.5;,short,E;B;1; ;,E;C;1;x;,E;D;1;-1"}])
    amounts = [(r["item_pos"], r["amount"]) for r in product_amounts(hits).orderBy("item_pos").collect()]
    assert amounts == [(0, Decimal("2.5")), (4, Decimal("-1"))]
    skipped = [(r["item_pos"], r["reason"]) for r in malformed_product_items(hits).orderBy("item_pos").collect()]
    assert skipped == [(1, "short"), (2, "blank_amount"), (3, "not_a_number")]


_tokens = st.sampled_from(["1", "01", "11", "201", "2", " ", "\t", "　", "\xa0", ",", "1 ", " 1", "x1", "1x", ""])


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(_tokens, max_size=6).map("".join), min_size=1, max_size=15))
def test_purchase_flag_matches_plain_python(spark, lists):
    hits = make_hits(spark, [{"event_list": e} for e in lists])
    got = [r["is_purchase"] for r in flag_purchases(hits).orderBy("hit_seq").collect()]
    want = [any(t.strip(WHITESPACE) == "1" for t in e.split(",")) for e in lists]
    assert got == want
