"""Search touches from referrer URLs."""

import urllib.parse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from searchcredit.config import WHITESPACE
from searchcredit.operators.enrich import add_search_touch, extract_search_keyword
from tests.conftest import ENGINES, PARAMS, make_hits

# Made-up referrers (hosts, user-info and keywords are invented for the test).
CASES = [
    ("https://askwise.example/de/alles?seite=3&searchTerm=Garten+Stuhl&sort=", "askwise.example", "garten stuhl"),
    ("http://search.msq.example?keyword=1%2F2%22+PIPE", "seekly.example", "1/2\" pipe"),
    ("ftp://search.lookabout.example/?text=Kettle;red", "lookabout.example", "kettle;red"),
    ("https://forum.garden.example/thread?query=benches", None, None),
    ("https://askwise.example/topics?sort=new&lang=en", None, None),
    (" \t ", None, None),
    ("https://u:p@WWW.Findwell.CO.Example:443/?q=A#top", "findwell.example", "a"),
    ("//askwise.example?q=x", "askwise.example", "x"),
    ("www.findwell.example/s?q=x", None, None),
    ("http://www.findwell.de/?q=x", None, None),
    ("http://www.findwell.example@evil.test/?q=x", None, None),
    ("http://[x@askwise.example/?q=x", None, None),
    ("http://askwise.example/#q=x", None, None),
    ("http://askwise.example/?Q=x", None, None),
    ("http://askwise.example/?p=second&q=first", "askwise.example", "first"),
    ("http://askwise.example/?q=&q=x", "askwise.example", "x"),
    ("http://askwise.example/?q=+&q=x&p=y", "askwise.example", "y"),
    ("http://www.seekly.example/search?q=&qs=n", "seekly.example", "n"),
    ("http://askwise.example/?q=100%+wool", "askwise.example", "100% wool"),
    ("http://askwise.example/?q=c%2B%2B", "askwise.example", "c++"),
    ("http://askwise.example/?q=%2520", "askwise.example", "%20"),
    ("http://askwise.example/?%71=%C2%A0CAF%C3%89%09", "askwise.example", "café"),
    ("  http://askwise.example/?q=pad\t", "askwise.example", "pad"),
    ("http://findwell.example./?q=x", None, None),
    ("http://askwise.example:8080/path?q=Two%20Words", "askwise.example", "two words"),
]


def test_hits_without_referrer_have_no_touch(spark, dictionary):
    hits = make_hits(spark, [{"referrer": missing} for missing in (None, "")])
    assert add_search_touch(hits, dictionary).where("domain is null and keyword is null").count() == 2


@pytest.mark.parametrize("referrer,domain,keyword", CASES)
def test_touch_cases(spark, dictionary, referrer, domain, keyword):
    hits = make_hits(spark, [{"referrer": referrer}])
    row = add_search_touch(hits, dictionary).select("domain", "keyword").first()
    assert (row["domain"], row["keyword"]) == (domain, keyword)


def _plain_python_keyword(referrer):
    """The keyword rules written out in plain Python, one referrer at a time."""
    url = (referrer or "").strip(WHITESPACE).lstrip("".join(map(chr, range(0x21))))
    url = url.replace("\t", "").replace("\r", "").replace("\n", "")
    query = url.split("#", 1)[0]
    if "?" not in query:
        return None
    query = query.split("?", 1)[1]
    values = {}
    for piece in query.split("&"):
        if "=" not in piece:
            continue
        name, value = piece.split("=", 1)
        if not value:
            continue
        name = urllib.parse.unquote(name.replace("+", " "), errors="replace")
        value = urllib.parse.unquote(value.replace("+", " "), errors="replace")
        values.setdefault(name, value)
    for p in PARAMS:
        v = values.get(p)
        if v is not None and v.strip(WHITESPACE):
            return v.strip(WHITESPACE).lower()
    return None


_pieces = st.sampled_from(
    ["q", "p", "Q", "qs", "text", "=", "&", "+", "%", "%2", "%41", "%C3%A9", "%2520", "#", "?",
     "a", "B", " ", "\t", " ", "%20", "x y", "é"]
)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(_pieces, max_size=8).map("".join), min_size=1, max_size=12))
def test_keyword_matches_plain_python(spark, dictionary, queries):
    referrers = [f"http://askwise.example/s?{q}" for q in queries]
    hits = make_hits(spark, [{"referrer": r} for r in referrers])
    got = [r["search_keyword"] for r in extract_search_keyword(hits, dictionary).orderBy("hit_seq").collect()]
    assert got == [_plain_python_keyword(r) for r in referrers]


def test_unknown_engine_has_no_touch_but_keyword(spark, dictionary):
    hits = make_hits(spark, [{"referrer": "http://blog.partner.example/p?q=Lamp"}])
    kw = extract_search_keyword(hits, dictionary).first()["search_keyword"]
    touch = add_search_touch(hits, dictionary).first()
    assert kw == "lamp" and touch["domain"] is None and touch["keyword"] is None


def test_large_dictionary_is_joined(spark):
    from searchcredit.config import AttributionConfig
    from searchcredit.operators.enrich import tag_search_engine
    from searchcredit.sources.dictionary import SearchDictionary

    hosts = spark.createDataFrame(list(ENGINES.items()), "host string, engine string")
    params = spark.createDataFrame([(p, i + 1) for i, p in enumerate(PARAMS)], "param string, priority int")
    small = SearchDictionary.from_tables(hosts, params, AttributionConfig(max_inline_hosts=2))
    assert small.inline_hosts is None
    hits = make_hits(spark, [{"referrer": "http://seekly.example/?q=a"}, {"referrer": "x"}])
    got = sorted(tag_search_engine(hits, small).select("hit_seq", "engine").collect())
    assert [r["engine"] for r in got] == ["seekly.example", None]
