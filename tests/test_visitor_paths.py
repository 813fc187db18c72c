"""Visits, journeys and restated reports against plain Python over the same enriched hits."""

import datetime as dt
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest

from searchcredit.config import DEFAULT_CONFIG
from searchcredit.operators.journeys import removal_effects
from searchcredit.plans import pipeline, visitor_paths

CONFIG = replace(DEFAULT_CONFIG, rows_per_slice=50)
LAST_SECOND = 253_402_300_799


def cents(value):
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def place(hit):
    return (hit.hit_time is not None, hit.hit_time or 0, hit.hit_seq)


def paying(hit):
    return hit.is_purchase and hit.revenue > 0


def timelines(hits):
    found = defaultdict(list)
    for hit in sorted(hits, key=place):
        found[hit.ip].append(hit)
    return found


def last_touches(hits):
    """Each paying purchase with the latest touch at or before it."""
    for line in timelines(hits).values():
        touch = None
        for hit in line:
            touch = hit if hit.domain else touch
            if paying(hit) and touch:
                yield hit, touch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    hits, dictionary = pipeline.load(spark, folder)
    kept = ("page_url", "event_list", "product_list")
    return folder, pipeline.enriched_table(hits, dictionary, keep=kept).collect()


def visits_of(hits):
    for ip, line in timelines(h for h in hits if h.hit_time is not None).items():
        runs = [[line[0]]]
        for hit in line[1:]:
            if hit.hit_time - runs[-1][-1].hit_time > 1800:
                runs.append([])
            runs[-1].append(hit)
        for number, run in enumerate(runs, 1):
            yield ip, number, run, next((h for h in run if h.domain), None)


def test_visits(spark, tables):
    folder, hits = tables
    want = {
        (ip, n, run[0].hit_time, run[-1].hit_time, len(run), run[0].page_url, touch and touch.domain, touch and touch.keyword,
         sum(map(paying, run)), cents(sum(h.revenue for h in run if paying(h))))
        for ip, n, run, touch in visits_of(hits)
    }
    got = visitor_paths.build_visits(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_funnel(spark, tables):
    folder, hits = tables
    want = defaultdict(lambda: [0] * 5)
    for _, _, run, touch in visits_of(hits):
        depth = 0
        for hit in run:
            codes = {c.strip() for c in (hit.event_list or "").split(",")}
            while depth < 4 and ("2", "12", "11", "1")[depth] in codes:
                depth += 1
        for k in range(depth + 1):
            want[touch and touch.domain][k] += 1
    got = visitor_paths.shopping_funnel(spark, folder).collect()
    assert {r[0]: list(r[1:]) for r in got} == dict(want)


def test_shared_revenue(spark, tables):
    folder, hits = tables
    want = defaultdict(float)
    for line in timelines(hits).values():
        for hit in filter(paying, line):
            touches = [h for h in line if h.domain and place(h) <= place(hit)]
            for touch in touches:
                want[touch.domain, touch.keyword] += float(hit.revenue) / len(touches)
    got = visitor_paths.multi_touch_revenue(spark, folder, CONFIG).collect()
    assert {(r.domain, r.keyword): r.revenue for r in got} == pytest.approx(dict(want))


def test_removal_effect(spark, tables):
    folder, hits = tables
    steps, journeys, total = Counter(), Counter(), Decimal(0)
    for line in timelines({h.hit_seq: h for h in hits}.values()).values():
        path = []
        for hit in [*line, None]:
            if hit and hit.domain:
                path.append(hit.domain)
            if hit is None or paying(hit):
                journeys.update(set(path))
                steps.update(zip([None, *path], path))
                if path and hit:
                    steps[path[-1], None] += 1
                    total += hit.revenue
                path = []
    got = {r.domain: r for r in visitor_paths.engine_removal_effect(spark, folder, CONFIG).collect()}
    effects = removal_effects(steps)
    assert {k: r.removal_effect for k, r in got.items()} == pytest.approx(effects)
    assert {k: r.journeys for k, r in got.items()} == (journeys if effects else {})
    assert sum(r.revenue for r in got.values()) == pytest.approx(float(total))


def test_removal_effect_of_a_known_graph():
    # of four made-up journeys, a leads to a sale in one of two, b in one of three (once by way of a)
    steps = {(None, "a"): 1, (None, "b"): 3, ("b", "a"): 1, ("a", None): 1, ("b", None): 1}
    # a: 1/2; b: 1/3 + 1/3 * 1/2 = 1/2; all: 1/2. Without a: 3/4 * 1/3. Without b: 1/4 * 1/2.
    assert removal_effects(steps) == pytest.approx({"a": 0.5, "b": 0.75})
    assert removal_effects({(None, "a"): 2}) == {}


def test_product_affinity(spark, tables):
    folder, hits = tables
    bought, of_keyword, of_product, revenue = Counter(), Counter(), Counter(), Counter()
    for hit, touch in last_touches(hits):
        of_keyword[touch.keyword] += 1
        names = set()
        for item in hit.product_list.split(","):
            fields = [f.strip() for f in item.split(";")]
            try:
                amount = Decimal(fields[3])
            except (ArithmeticError, IndexError):
                continue
            if amount.is_finite() and "_" not in fields[3] and fields[1]:
                names.add(fields[1])
                revenue[touch.keyword, fields[1]] += amount
        of_product.update(names)
        bought.update((touch.keyword, n) for n in names)
    n = of_keyword.total()
    got = visitor_paths.keyword_product_affinity(spark, folder).collect()
    assert {(r.keyword, r.product): (r.purchases, r.revenue) for r in got} == {k: (c, cents(revenue[k])) for k, c in bought.items()}
    want = {(k, p): c * n / of_keyword[k] / of_product[p] for (k, p), c in bought.items()}
    assert {(r.keyword, r.product): r.lift for r in got} == pytest.approx(want)


def test_restated_days(spark, tables):
    folder, hits = tables

    def revenue_on(day, known):
        sums = Counter()
        for hit, touch in last_touches(known):
            if hit.hit_time is not None and hit.hit_time // 86400 == day:
                sums[touch.domain, touch.keyword] += hit.revenue
        return {k: cents(v) for k, v in sums.items()}

    want = set()
    times = [(h.hit_seq, h.hit_time) for h in hits if h.hit_time is not None and h.hit_time <= LAST_SECOND]
    for day in {t // 86400 for _, t in times}:
        after = [s for s, t in times if t >= (day + 1) * 86400 + 6 * 3600]
        if after:
            first, final = revenue_on(day, [h for h in hits if h.hit_seq < min(after)]), revenue_on(day, hits)
            for pair in first.keys() | final.keys():
                a, b = first.get(pair, cents(0)), final.get(pair, cents(0))
                if a != b:
                    want.add((dt.date(1970, 1, 1) + dt.timedelta(day), *pair, a, b, b - a))
    got = visitor_paths.daily_revenue_restatement(spark, folder, CONFIG).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert want or folder.endswith("odd")
