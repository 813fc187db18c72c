"""Keyword, product, path and reach jobs against plain Python over the same enriched hits."""

import datetime as dt
import random
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from statistics import median

import pytest

from searchcredit.config import DEFAULT_CONFIG
from searchcredit.operators import baskets, keyword_values, page_paths, spelling, visits
from searchcredit.plans import pipeline, search_insights, visitor_paths
from searchcredit.sources.workspace import materialize
from tests.test_visitor_paths import LAST_SECOND, cents, last_touches, paying, timelines, visits_of

CONFIG = replace(DEFAULT_CONFIG, rows_per_slice=50)
FIRST_SECOND = -62_135_596_800


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    hits, dictionary = pipeline.load(spark, folder)
    return folder, pipeline.enriched_table(hits, dictionary, keep=("pagename", "product_list")).collect()


def day_of(second):
    in_range = second is not None and FIRST_SECOND <= second <= LAST_SECOND
    return dt.date(1970, 1, 1) + dt.timedelta(second // 86400) if in_range else None


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def main_spellings(searches):
    parents = {}
    for k, n in searches.items():
        near = []
        for h, more in searches.items():
            if more >= 10 * n and min(len(k), len(h)) >= 4 and abs(len(k) - len(h)) <= 2:
                distance = edits(k, h)
                if distance == 1 or distance == 2 and min(len(k), len(h)) >= 8:
                    near.append((distance, -more, h))
        if near:
            parents[k] = min(near)[2]
    found = {}
    for k in searches:
        found[k] = k
        while found[k] in parents:
            found[k] = parents[found[k]]
    return found


def test_keyword_spelling_groups(spark, tables):
    folder, hits = tables
    searches = Counter(h.keyword for h in hits if h.domain)
    revenue = Counter()
    for sale, touch in last_touches(hits):
        revenue[touch.keyword] += sale.revenue
    mains = main_spellings(searches)
    group, earned = Counter(), Counter()
    for k, main in mains.items():
        group[main] += searches[k]
        earned[main] += revenue[k]
    rows = search_insights.keyword_spelling_groups(spark, folder, CONFIG).collect()
    assert {tuple(r) for r in rows} == {(k, m, searches[k], group[m], cents(earned[m])) for k, m in mains.items()}
    assert len(rows) == len(mains)


def test_misspelt_keywords_of_all_lengths(spark):
    # made-up keywords with up to three edits each, some around the limits of four, eight and 24 characters
    rng = random.Random(2)
    letters = "abé日 "
    searches = {}
    for size in [3, 4, 5, 7, 8, 9, 12, 22, 23, 24, 25, 26, 27, 60, 1200] * 2:
        word = "".join(rng.choice(letters) for _ in range(size))
        searches[word] = rng.choice([100, 1000])
        for _ in range(8):
            other = list(word)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(other))
                other[at : at + rng.randrange(2)] = rng.choice(["", "x", rng.choice(letters)])
            searches.setdefault("".join(other), rng.choice([1, 9, 10, 11]))
    table = spark.createDataFrame([(k, n) for k, n in searches.items()], "keyword string, searches long")
    got = {r.keyword: r.main_keyword for r in spelling.main_spellings(table).collect()}
    assert got == {k: m for k, m in main_spellings(searches).items() if k != m} and len(got) > 50


def follows(pages, path):
    rest = iter(pages)
    return all(page in rest for page in path)


def plain_paths(sequences, least):
    """Paths of two pages or more with the visits and buying visits that follow them; ``sequences`` has a weight per visit."""
    found, paths = {}, [()]
    names = {page for pages, _ in sequences for page in pages}
    while paths:
        grown = []
        for path in paths:
            for name in names:
                buys = [b for pages, b in sequences if follows(pages, (*path, name))]
                if buys and len(buys) >= least:
                    grown.append((*path, name))
                    found[grown[-1]] = (len(buys), sum(buys))
        paths = grown
    return {path: counts for path, counts in found.items() if len(path) > 1}


def page_sequences(hits):
    for _, _, run, _ in visits_of(hits):
        pages = [h.pagename.strip() for h in run if h.pagename and h.pagename.strip()]
        yield [p for i, p in enumerate(pages) if not i or p != pages[i - 1]], any(map(paying, run))


def test_frequent_page_paths(spark, tables):
    folder, hits = tables
    sequences = list(page_sequences(hits))
    share = 0.05
    rows = visitor_paths.frequent_page_paths(spark, folder, CONFIG, share).collect()
    assert {tuple(r.path): (r.visits, r.buying_visits) for r in rows} == plain_paths(sequences, share * len(sequences))


def test_visits_of_many_pages_are_kept_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(page_paths, "WHOLE", 8)
    monkeypatch.setattr(page_paths, "BLOCK", 4)
    rng = random.Random(6)
    sequences = [([rng.choice("ABCDEF") for _ in range(rng.choice([1, 3, 9, 40]))], rng.random() < 0.5) for _ in range(25)]
    pages = spark.createDataFrame([("ip", v, n + 1, p) for v, (names, _) in enumerate(sequences) for n, p in enumerate(names)], "ip string, visit_no long, n long, page string")
    buyers = spark.createDataFrame([("ip", v) for v, (_, buys) in enumerate(sequences) if buys], "ip string, visit_no long")
    rows = page_paths.frequent_paths(pages, buyers, 11).collect()
    expected = plain_paths(sequences, 11)
    assert {tuple(r.path): (r.visits, r.buying_visits) for r in rows} == expected and len(expected) > 20


def test_visits_are_not_written_again_for_each_path(spark, monkeypatch):
    written = []

    def counted(df, name):
        table = materialize(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(page_paths, "materialize", counted)
    rng = random.Random(3)
    sequences = [(rng.sample("ABCDEFGH", 8), v % 3 == 0) for v in range(40)]
    pages = spark.createDataFrame([("ip", v, n + 1, p) for v, (names, _) in enumerate(sequences) for n, p in enumerate(names)], "ip string, visit_no long, n long, page string")
    buyers = spark.createDataFrame([("ip", v) for v, (_, buys) in enumerate(sequences) if buys], "ip string, visit_no long")
    rows = page_paths.frequent_paths(pages, buyers, 18).collect()
    assert {tuple(r.path): (r.visits, r.buying_visits) for r in rows} == plain_paths(sequences, 18) and len(rows) > 20
    assert max(written) == 40 * 8


def test_peak_concurrent_visits(spark, tables):
    folder, hits = tables
    changes, spans = Counter(), []
    for _, _, run, _ in visits_of(hits):
        start, end = max(run[0].hit_time, FIRST_SECOND), min(run[-1].hit_time, LAST_SECOND)
        if start <= end:
            spans.append((start, end))
            changes[start] += 1
            changes[end + 1] -= 1
    days = {d for start, end in spans for d in range(start // 86400, end // 86400 + 1)}
    open_, best = 0, {}
    for second in sorted({*changes, *(d * 86400 for d in days)}):
        open_ += changes[second]
        if second // 86400 in days and open_ > best.get(second // 86400, (0, 0))[0]:
            best[second // 86400] = (open_, second)
    rows = visitor_paths.peak_concurrent_visits(spark, folder, CONFIG).collect()
    assert {tuple(r) for r in rows} == {(day_of(d * 86400), *peak) for d, peak in best.items()}


def test_a_visit_over_several_days_is_open_on_each(spark):
    table = spark.createDataFrame([(86_000, 300_000), (86_400, 86_400), (10**12, 10**12)], "start_time long, end_time long")
    rows = visits.concurrent_visits(table).orderBy("day").collect()
    assert [(r.peak_visits, r.peak_time) for r in rows] == [(1, 86_000), (2, 86_400), (1, 172_800), (1, 259_200)]


def plain_sets(held, least):
    names = sorted({n for b in held for n in b})
    single = {n: sum(n in b for b in held) / len(held) for n in names}
    found, sets = {}, [(n,) for n in names]
    while sets:
        counts = {s: sum(set(s) <= b for b in held) for s in sets}
        kept = {s: n for s, n in counts.items() if n >= least}
        found |= kept
        sets = [(*s, n) for s in kept for n in names if n > s[-1]]
    out = {}
    for s, n in found.items():
        if len(s) > 1 and not any(len(t) == len(s) + 1 and set(s) < set(t) and m == n for t, m in found.items()):
            chance = 1.0
            for name in s:
                chance *= single[name]
            out[s] = (n, pytest.approx(n / len(held) / chance))
    return out


def test_products_bought_together(spark, tables):
    folder, hits = tables
    names = {}
    for h in hits:
        if paying(h):
            items = [item.split(";") for item in h.product_list.split(",")]
            held = set()
            for item in items:
                try:
                    usable = len(item) > 3 and "_" not in item[3] and Decimal(item[3].strip()).is_finite()
                except ArithmeticError:
                    usable = False
                if usable and item[1].strip():
                    held.add(item[1].strip())
            names[h.hit_seq] = held
    held = [b for b in names.values() if b]
    rows = visitor_paths.products_bought_together(spark, folder, CONFIG).collect()
    assert {tuple(r.products): (r.purchases, r.lift) for r in rows} == plain_sets(held, max(2, len(held) / 1000))


def test_sets_within_larger_ones(spark):
    table = spark.createDataFrame([(list(b),) for b in ["abc", "abc", "ab", "d", "de"]], "products array<string>")
    rows = baskets.bought_together(table).collect()
    assert {"".join(r.products): r.purchases for r in rows} == {"ab": 3, "abc": 2}
    assert baskets.bought_together(table.limit(0)).count() == 0


def test_engine_reach(spark, tables):
    folder, hits = tables
    came = defaultdict(set)
    for h in hits:
        if h.domain and day_of(h.hit_time):
            came[h.domain, day_of(h.hit_time)].add(h.ip)

    def over(domain, day, first, last):
        return set().union(*(came.get((domain, day - dt.timedelta(n)), ()) for n in range(last, first + 1) if (day - dt.date.min).days >= n))

    expected = {(*k, len(over(*k, 6, 0)), len(over(*k, 27, 0)), len(over(*k, 6, 0) & over(*k, 13, 7))) for k in came}
    assert {tuple(r) for r in search_insights.engine_reach(spark, folder, CONFIG).collect()} == expected  # exact while few


def test_search_to_sale_curve(spark, tables):
    folder, hits = tables
    timed = [h for h in hits if day_of(h.hit_time)]
    end, spans = max(h.hit_time for h in timed), defaultdict(list)
    for line in timelines(timed).values():
        first = next((i for i, h in enumerate(line) if h.domain), None)
        if first is not None:
            sold = next((h.hit_time for h in line[first:] if paying(h)), None)
            spans[line[first].domain].append((((end if sold is None else sold) - line[first].hit_time) // 3600, sold is not None))
    expected = {}
    for domain, seen in spans.items():
        left = 1.0
        for hours in sorted({h for h, sold in seen if sold}):
            risk, sales = sum(h >= hours for h, _ in seen), seen.count((hours, True))
            left *= 1 - sales / risk
            expected[domain, hours] = (risk, sales, pytest.approx(1 - left))
    rows = search_insights.search_to_sale_curve(spark, folder, CONFIG).collect()
    assert {(r.domain, r.hours): tuple(r)[2:] for r in rows} == expected


def test_keyword_bid_values(spark, tables):
    folder, hits = tables
    hits = list({h.hit_seq: h for h in hits}.values())
    earned = {h.hit_seq: 0.0 for h in hits if h.domain}
    for sale, touch in last_touches(hits):
        earned[touch.hit_seq] += float(sale.revenue)
    engines = defaultdict(lambda: defaultdict(list))
    for h in hits:
        if h.domain:
            engines[h.domain][h.keyword].append(earned[h.hit_seq])
    expected = {}
    for domain, keywords in engines.items():
        every = [x for xs in keywords.values() for x in xs]
        n, k, m = len(every), len(keywords), sum(every) / len(every)
        means = {key: sum(xs) / len(xs) for key, xs in keywords.items()}
        spread = noise = 0.0
        if k > 1 and n > k:
            noise = sum((x - means[key]) ** 2 for key, xs in keywords.items() for x in xs) / (n - k)
            between = sum(len(xs) * (means[key] - m) ** 2 for key, xs in keywords.items())
            spread = (between - (k - 1) * noise) / (n - sum(len(xs) ** 2 for xs in keywords.values()) / n)
        for key, xs in keywords.items():
            weight = len(xs) * spread / (len(xs) * spread + noise) if spread > 0 else 0.0
            expected[domain, key] = (len(xs), *(pytest.approx(v, abs=1e-9) for v in (means[key], weight, weight * means[key] + (1 - weight) * m)))
    rows = search_insights.keyword_bid_values(spark, folder, CONFIG).collect()
    assert {(r.domain, r.keyword): tuple(r)[2:] for r in rows} == expected


def test_odd_revenue_days(spark):
    # made-up revenue: a weekday pattern with a few days far off, one pair that seldom earns, and a gap in the calendar
    rng = random.Random(8)
    start = dt.date(2026, 10, 1)
    days = [start + dt.timedelta(n) for n in range(60) if n != 17]
    pairs = {}
    for pair in range(6):
        for day in days:
            if pair == 5 and rng.random() < 0.7 or rng.random() < 0.05:
                continue
            revenue = Decimal(rng.randrange(900_000, 1_100_000) * (1 + day.weekday())) / 10_000
            pairs[f"k{pair}", day] = revenue * rng.choice([1] * 15 + [9])
    expected = {}
    for keyword in {k for k, _ in pairs}:
        line = [pairs.get((keyword, d), Decimal(0)) for d in days]
        if not median(line):
            continue
        trend = [median(line[max(0, i - 3) : i + 4]) for i in range(len(line))]
        season = {w: median(x - t for d, x, t in zip(days, line, trend) if d.weekday() == w) for w in range(7)}
        fit = [t + season[d.weekday()] for d, t in zip(days, trend)]
        spread = median(abs(x - e) for x, e in zip(line, fit))
        for d, x, e in zip(days, line, fit):
            if spread and abs(0.6745 * float(x - e) / float(spread)) > 3.5:
                expected[keyword, d] = (cents(x), cents(e), pytest.approx(0.6745 * float(x - e) / float(spread)))
    table = spark.createDataFrame([("e", k, d, x) for (k, d), x in pairs.items()], "domain string, keyword string, day date, revenue decimal(38,6)")
    rows = keyword_values.odd_days(table).collect()
    assert {(r.keyword, r.day): tuple(r)[3:] for r in rows} == expected and len(expected) > 5


def test_odd_revenue_days_of_tables(spark, tables):
    folder, _ = tables
    assert search_insights.odd_revenue_days(spark, folder, CONFIG).columns == ["domain", "keyword", "day", "revenue", "expected", "score"]
