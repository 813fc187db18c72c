import re
from urllib.parse import urljoin

from searchcredit.llm import url_filter
from searchcredit.llm.url_filter import Rule

RULES = [Rule("ok.example", "/", "allow"), Rule("bad.example", "/x/", "block"), Rule("bad.example", "/x/fine", "allow"), Rule("example", "/ads", "block")]


def plain_judgement(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


# Addresses and pages made up for the test.
URLS = [
    None, "", "no scheme/x", "http://", "HTTP://A.Bad.Example/x/1?q#f", "http://bad.example/x/fine/2", "https://notbad.example/x/1", "http://ok.example/ads",
    "http://ok.example", "x://sub.ok.example/?u=http://bad.example/x/", "http://\u0130.example/ads\n2", "http://bad.example/x/1", "http://bad.example/x/1", "http://bad.example?/x/",
]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")


def test_rules_match_a_plain_reading(spark):
    table = pages(spark, URLS)
    found = url_filter.judge(table, url_filter.same_page_links(table), RULES).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: plain_judgement(u) for i, u in enumerate(URLS)}
    assert url_filter.judge(table.limit(0), url_filter.same_page_links(table.limit(0)), RULES).count() == 0


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    chain = ["http://a.test/1", "https://b.test/2?utm_source=z", "http://c.test/3", "http://bad.example/x/9"]
    links = [*zip(chain, chain[1:], strict=False), ("http://d.test/", "http://bad.example/x/8"), ("http://d.test/", "http://ok.example/8")]
    table = pages(spark, ["http://a.test/1#top", "http://b.test/2", "http://d.test/", "http://ok.example/8", "http://bad.example/x/8", "http://free.test/"])
    found = url_filter.judge(table, spark.createDataFrame(links, "source string, target string"), RULES)
    assert {r.page_id: r.verdict for r in found.collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}


def test_links_are_read_from_pages(spark):
    html = """<html><head><LINK href='/new?a=1&amp;b=2' rel="canonical"><link rel=stylesheet href=/style.css>
        <meta http-equiv="refresh" content="0; url=https://other.test/y"></head>"""
    table = spark.createDataFrame([(1, "http://a.test/old", html), (2, None, html), (3, "http://b.test/", None)], "page_id long, url string, html string")
    found = {tuple(r) for r in url_filter.same_page_links(table).collect()}
    assert found == {("http://a.test/old", "http://a.test/new?a=1&b=2"), ("http://a.test/old", "https://other.test/y")}


def test_relative_links_are_resolved(spark):
    targets = ["page2.html", "?id=1", "#top", "../up?x=../y", "./a/./b/..", "../../../far", "/from/../root", "next?u=http://c.test/", "https://d.test/z"]
    sources = ["http://a.test/one/two/old?q=1#f", "http://a.test", "http://a.test?q=/x/"]
    cases = [(s, t, "") for s in sources for t in targets] + [(sources[0], "page2.html", base) for base in ("/other/x", "http://e.test/f/")]
    html = "{2}<link rel=canonical href='{1}'>"
    rows = [(i, c[0], html.format(*c[:2], f"<base href='{c[2]}'>" if c[2] else "")) for i, c in enumerate([*cases, (sources[0], "mailto:x", "")])]
    found = url_filter.same_page_links(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    full = lambda s, t, base: urljoin(urljoin(s, base), t)
    assert sorted(map(tuple, found)) == sorted((c[0], full(*c)) for c in cases)


def test_pages_without_a_host_have_no_aliases(spark):
    # made-up pages: one links to a blocked address, and all lack "://" or what should follow it
    links = [("first text", "http://bad.example/x/1"), ("", "http://bad.example/x/2"), ("http://", "http://bad.example/x/3"), (None, "http://bad.example/x/4")]
    table = pages(spark, ["first text", "other text", "", None, "http://", "x://?q", "http://bad.example/x/1"])
    found = url_filter.judge(table, spark.createDataFrame(links, "source string, target string"), RULES)
    assert {r.page_id: r.verdict for r in found.collect()} == dict.fromkeys(range(6), "allow") | {6: "block"}
