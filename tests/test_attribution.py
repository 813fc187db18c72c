"""Crediting purchases to search touches."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.operators import attribution, reports
from searchcredit.operators.enrich import enrich_hits
from searchcredit.plans import pipeline
from tests.conftest import make_hits

# Made-up visitors, referrers and purchases for the test.
FIND = "http://www.findwell.example/search?q={}"
SEEK = "http://www.seekly.example/search?q={}"


def touch(kw, t=None, ip="1.1.1.1", engine=FIND):
    return {"referrer": engine.format(kw), "hit_time_gmt": t, "ip": ip}


def buy(amount, t=None, ip="1.1.1.1"):
    return {"event_list": "1", "product_list": f"E;X;1;{amount};", "hit_time_gmt": t, "ip": ip}


def totals(spark, dictionary, rows, order):
    att = pipeline.attributed_purchases(make_hits(spark, rows), dictionary, order)
    return {(r["domain"], r["keyword"]): r["revenue"] for r in reports.keyword_revenue(att).collect()}


@pytest.mark.parametrize("order", ["time", "arrival"])
@pytest.mark.parametrize(
    "rows,expected",
    [
        # A gardener compares two engines over a week and buys twice.
        (
            [touch("hose", "100"), touch("reel", "200", engine=SEEK), buy("24.99", "300"), touch("hose", "400"), buy("8.01", "500")],
            {("seekly.example", "reel"): "24.99", ("findwell.example", "hose"): "8.01"},
        ),
        # Two people at different addresses; only one of them ever searched.
        ([touch("soap", "10", "10.0.0.8"), buy("3.50", "20", "10.0.0.9"), buy("2.25", "30", "10.0.0.8")], {("findwell.example", "soap"): "2.25"}),
        # Buying first and searching later earns the search nothing.
        ([buy("60", "10"), touch("saw", "20")], {}),
        ([touch("a", "999"), buy(10, "1000")], {("findwell.example", "a"): "10"}),
        ([touch("a", "5") | buy(10, "5")], {("findwell.example", "a"): "10"}),
        (
            [touch("a", "1"), buy(10, "2"), {"referrer": FIND.format(""), "ip": "1.1.1.1", "hit_time_gmt": "3"}, buy(5, "4")],
            {("findwell.example", "a"): "15"},
        ),
        ([touch("a", "1", ip=" 9.9.9.9\t"), buy(7, "2", ip="9.9.9.9")], {("findwell.example", "a"): "7"}),
        ([touch("a", "1", ip=None), buy(7, "2", ip="  ")], {("findwell.example", "a"): "7"}),
        ([touch("a", "1"), buy(7, "2"), buy(7, "2") | {"hit_seq": 2}], {("findwell.example", "a"): "14"}),
        ([touch("a", "1"), buy(-5, "2")], {}),
    ],
)
def test_scenarios(spark, dictionary, rows, expected, order):
    got = totals(spark, dictionary, rows, order)
    assert got == {k: Decimal(v) for k, v in expected.items()}


def test_time_and_arrival_differ_on_late_touch(spark, dictionary):
    rows = [buy(10, "2000"), touch("a", "1000")]
    assert totals(spark, dictionary, rows, "time") == {("findwell.example", "a"): Decimal("10")}
    assert totals(spark, dictionary, rows, "arrival") == {}


def test_equal_times_break_on_hit_seq(spark, dictionary):
    assert totals(spark, dictionary, [buy(10, "1000"), touch("a", "1000")], "time") == {}


def test_bad_times_sort_first(spark, dictionary):
    rows = [touch("late", "3000"), touch("early", "1791000000.5"), buy(10, "n/a"), buy(5, "4000")]
    got = totals(spark, dictionary, rows, "time")
    assert got == {("findwell.example", "early"): Decimal("10"), ("findwell.example", "late"): Decimal("5")}


def test_first_touch_credit(spark, dictionary):
    rows = [touch("first", "1"), touch("second", "2"), buy(10, "3"), buy(4, "0")]
    enriched = enrich_hits(make_hits(spark, rows), dictionary)
    credited = attribution.credited_purchases(attribution.credit_first_touch(enriched))
    got = {(r["credit"]["keyword"], r["revenue"]) for r in credited.collect()}
    assert got == {("first", Decimal("10"))}


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_slicing_does_not_change_credit(spark, dictionary, data_dir, order):
    hits, dictionary_t = pipeline.load(spark, f"{data_dir}/sf0.01")
    enriched = enrich_hits(hits, dictionary_t)
    fine = AttributionConfig(time_bucket_seconds=97, rows_per_slice=7)
    whole = AttributionConfig(time_bucket_seconds=10**15, rows_per_slice=10**15)

    def credits(config):
        out = attribution.credit_last_touch(enriched, order, config)
        return sorted(
            (r["hit_seq"], r["credit"] and tuple(r["credit"])) for r in out.select("hit_seq", "credit").collect()
        )

    assert credits(fine) == credits(whole)


def test_repartitioning_changes_nothing(spark, data_dir):
    from searchcredit.plans import queries

    base = sorted(queries.keyword_revenue_report(spark, f"{data_dir}/sf0.01").collect())
    hits, dictionary = pipeline.load(spark, f"{data_dir}/sf0.01")
    shuffled = hits.repartition(13, F.rand(7))
    att = pipeline.attributed_purchases(shuffled, dictionary)
    assert sorted(reports.rank_by_revenue(reports.keyword_revenue(att)).collect()) == base


def test_orders_agree_on_time_sorted_table(spark, data_dir):
    hits, dictionary = pipeline.load(spark, f"{data_dir}/sf0.01")
    from searchcredit.functions.times import epoch_seconds

    timed = hits.withColumn("t", epoch_seconds(F.col("hit_time_gmt"))).where(F.col("t").isNotNull())
    resequenced = timed.withColumn(
        "hit_seq", F.dense_rank().over(__import__("pyspark.sql").sql.Window.orderBy("t", "hit_seq")).cast("long")
    ).drop("t")

    def report(order):
        att = pipeline.attributed_purchases(resequenced, dictionary, order)
        return sorted(reports.keyword_revenue(att).collect())

    assert report("time") == report("arrival")


def test_run_stats_and_visitor_state(spark, dictionary):
    rows = [touch("a", "1"), buy(10, "2"), touch("b", "3", ip="2.2.2.2"), buy(3, "1", ip="3.3.3.3")]
    credited = pipeline.credited_hits(make_hits(spark, rows), dictionary)
    assert tuple(reports.run_stats(credited).first()) == (4, 1, 1)
    enriched = enrich_hits(make_hits(spark, rows), dictionary)
    state = {r["ip"]: r["keyword"] for r in attribution.visitor_last_touch(enriched).collect()}
    assert state == {"1.1.1.1": "a", "2.2.2.2": "b"}


def test_rollup_has_total_when_empty(spark, dictionary):
    att = pipeline.attributed_purchases(make_hits(spark, [buy(5, "1")]), dictionary)
    rows = [tuple(r) for r in reports.keyword_revenue_rollup(att).collect()]
    assert rows == [("total", None, None, Decimal("0.00"))]


def test_rounding_is_half_up_once(spark, dictionary):
    rows = [touch("a", "1"), buy("1.0025", "2"), buy("1.0025", "3"), buy("0.67", "4")]
    got = totals(spark, dictionary, rows, "time")
    assert got == {("findwell.example", "a"): Decimal("2.68")}


def test_a_visitor_without_times_is_sliced(spark, dictionary):
    config = AttributionConfig(rows_per_slice=10)
    rows = [touch("a", None)] + [buy(1, "n/a") for _ in range(99)] + [buy(5, "7")]
    enriched = enrich_hits(make_hits(spark, rows), dictionary)
    slices = enriched.groupBy(attribution.slice_column(enriched, "time", config)).count()
    assert slices.agg(F.max("count")).first()[0] <= 10
    credited = attribution.credit_last_touch(enriched, "time", config)
    assert credited.where("credit.keyword = 'a'").count() == len(rows)


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_a_busy_visitor_is_sliced(spark, dictionary, order):
    config = AttributionConfig(rows_per_slice=10)
    rows = [touch("a", "3600")] + [buy(1, str(3600 + 30 * i)) for i in range(100)]
    # numbers with wide gaps, as files bound by header have them
    rows = [{**row, "hit_seq": i % 5 + (i // 5 << 36)} for i, row in enumerate(rows)]
    enriched = enrich_hits(make_hits(spark, rows), dictionary)
    slices = enriched.groupBy(attribution.slice_column(enriched, order, config)).count()
    assert slices.agg(F.max("count")).first()[0] <= 20
    credited = attribution.credit_last_touch(enriched, order, config)
    assert credited.where("credit.keyword = 'a'").count() == len(rows)


def test_touches_from_before_count_until_a_new_one(spark, dictionary):
    old = attribution.visitor_last_touch(enrich_hits(make_hits(spark, [touch("old", "1")] * 2), dictionary))
    hits = enrich_hits(make_hits(spark, [buy(1, "2"), touch("new", "3"), buy(2, "4")]), dictionary)
    credited = attribution.credited_purchases(attribution.credit_last_touch(hits, "arrival", before=old))
    assert {(r["credit"]["keyword"], r["revenue"]) for r in credited.collect()} == {("old", 1), ("new", 2)}
    both = attribution.later_touches(old, attribution.visitor_last_touch(hits))
    assert [r["keyword"] for r in both.collect()] == ["new"]


def test_hits_without_a_time_are_sliced_by_their_place_in_files(spark, dictionary):
    rows = [touch("a" if i % 7 else "b") if i % 3 else buy(i + 1) for i in range(300)]
    numbered = enrich_hits(make_hits(spark, rows), dictionary)
    place = F.struct((F.col("hit_seq") / 100).cast("int").cast("string").alias("file_name"), F.expr("hit_seq % 100 div 20 * 20L").alias("block"), F.col("hit_seq").alias("row"))
    placed = numbered.withColumn("hit_seq", place)
    config = AttributionConfig()
    assert placed.select(attribution.slice_column(placed, "time", config)).distinct().count() > 12

    def credits(enriched, seq):
        return sorted((r[0], r[1]) for r in attribution.credit_last_touch(enriched, "time", config).select(seq, "credit.keyword").collect())

    assert credits(placed, "hit_seq.row") == credits(numbered, "hit_seq")
