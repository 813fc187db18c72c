"""Rankings and top-k against plain Python sorts."""

import random
from decimal import Decimal

from searchcredit.operators import reports


def _totals(spark, n=5000, seed=1):
    rng = random.Random(seed)
    common = ["0.01", "0.02", "1.00", "99.99", "100.00", "480.00", "2.68", "2.67", "-5.00", "0.00"]
    rows = []
    for i in range(n):
        if rng.random() < 0.3:
            value = Decimal(rng.choice(common))
        else:
            value = Decimal(rng.randint(-10_000, 10**8)) / 100
        rows.append((f"engine{rng.randint(0, 4)}.example", f"kw{rng.randint(0, n // 3)}", value))
    rows = list({(d, k): (d, k, v) for d, k, v in rows}.values())
    return rows, spark.createDataFrame(rows, "domain string, keyword string, revenue decimal(38,2)")


def test_rank_by_revenue_matches_sorted(spark):
    rows, df = _totals(spark)
    got = reports.rank_by_revenue(df).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
    want = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert [(r["domain"], r["keyword"], r["revenue"]) for r in got] == want


def test_top_keywords_per_engine_matches_sorted(spark):
    rows, df = _totals(spark, seed=2)
    got = sorted(tuple(r) for r in reports.top_keywords_per_engine(df, k=10, salt=7).collect())
    want = []
    for domain in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == domain), key=lambda r: (-r[2], r[1]))[:10]
        want += [(domain, i + 1, k, v) for i, (_, k, v) in enumerate(mine)]
    assert got == sorted(want)


def test_many_equal_revenues_rank_exactly(spark):
    from decimal import Decimal

    from searchcredit.operators.reports import rank_by_revenue

    rows = [(f"e{i % 3}.example", f"{i * 7919 % 1000:03d}é{i}", Decimal("19.99") if i % 50 else Decimal(i)) for i in range(2000)]
    totals = spark.createDataFrame(rows, "domain string, keyword string, revenue decimal(38,2)")
    ranked = sorted(rank_by_revenue(totals).collect())
    want = sorted(rows, key=lambda r: (-r[2], r[0], r[1].encode()))
    assert [tuple(r) for r in ranked] == [(i + 1, *r) for i, r in enumerate(want)]
