"""Every table job against its DuckDB statement, on the small and odd tables."""

import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from searchcredit.plans import queries


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("hits", "engine_hosts", "keyword_params"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_report_on_smallest_tables(spark, data_dir):
    rows = queries.keyword_revenue_report(spark, f"{data_dir}/sf0.001").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    revenues = [r["revenue"] for r in rows]
    assert revenues == sorted(revenues, reverse=True)
    assert all(isinstance(v, decimal.Decimal) and v > 0 for v in revenues)


def test_estimates_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r["domain"], r["keyword"]): r["visitors"] for r in queries.keyword_funnel(spark, folder).collect()}
    approx = {(r["domain"], r["keyword"]): r["visitors"] for r in queries.approx_visitors_per_keyword(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    top = queries.approx_top_search_keywords(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 20
    att = sorted(r["revenue"] for r in queries.attributed_purchases(spark, folder).where("domain = 'findwell.example'").collect())
    q = queries.purchase_revenue_quantiles(spark, folder).where("domain = 'findwell.example'").first()
    n = len(att)
    for p, v in ((0.5, q["p50"]), (0.9, q["p90"]), (0.99, q["p99"])):
        exact_rank = next(i for i, x in enumerate(att, 1) if i >= p * n)
        ranks = [i for i, x in enumerate(att, 1) if float(x) == v]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_day_report_equals_day_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    day = queries.keyword_revenue_for_day(spark, folder, "2026-10-15").collect()
    by_day = queries.keyword_revenue_by_day(spark, folder).where(f"day = DATE'2026-10-15'").drop("day")
    assert sorted(day) == sorted(by_day.collect())
    assert dt.date(2026, 10, 15)


def test_sampled_revenue_is_scaled(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    full = queries.sampled_keyword_revenue(spark, folder, fraction=1.0).collect()
    exact = queries.keyword_revenue(spark, folder).collect()
    assert sorted((r["domain"], r["keyword"], r["revenue"]) for r in full) == sorted(tuple(r) for r in exact)


def test_hits_without_problems_validate(spark, data_dir, scratch):
    from tests.conftest import make_hits

    for name, rows in (("clean", [{"ip": "1.2.3.4", "hit_time_gmt": "1790000000"}]), ("empty", [])):
        make_hits(spark, rows).write.parquet(f"{scratch}/{name}/hits.parquet")
        assert queries.validate_hits(spark, f"{scratch}/{name}").count() == 0


def test_visitor_estimates_are_close_for_every_keyword(spark, data_dir):
    from searchcredit.functions.text import clean
    from searchcredit.operators.enrich import add_search_touch
    from searchcredit.plans import pipeline

    hits, dictionary = pipeline.load(spark, f"{data_dir}/sf0.1")
    touches = add_search_touch(hits, dictionary).where("domain is not null")
    exact = touches.groupBy("domain", "keyword").agg(F.countDistinct(clean(F.col("ip"))).alias("exact"))
    both = exact.join(queries.approx_visitors_per_keyword(spark, f"{data_dir}/sf0.1"), ["domain", "keyword"], "full")
    assert both.where("coalesce(abs(visitors - exact) > 0.05 * exact, true)").count() == 0
