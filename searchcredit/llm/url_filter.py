"""Judging URLs by host and path rules, with decisions shared among aliases.

Redirects and canonical links say that two addresses are the same page. Connected
components over them give each page its aliases, and a block of one alias reaches
all that no rule names themselves. An explicit allow among the aliases comes first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.components import components
from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"
BASE = r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
TRACKING = r"(?<=[?&])utm_[^&]*(&|$)"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``; the longest fitting rule counts."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The URL without what doesn't choose a page: scheme, fragment and ``utm_`` parameters. Null without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(F.nullif(host(url), F.lit("")), path(url), F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "[?&]$", ""))


def resolve(target: Column, page: Column) -> Column:
    """The full URL of a link ``target`` on ``page``; null for one without a host, like ``mailto:``."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    own, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    folder = F.regexp_extract(path(page), r"(?s)^.*/", 0)
    place = F.when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    # "." and ".." stand for folders, also at the end
    steps = F.split(F.regexp_replace(place, r"(/\.\.?)$", "$1/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walk = lambda done, s: F.when(s == "..", up(done)).when(s == ".", done).otherwise(F.concat(done, F.array(s)))
    place = F.array_join(F.aggregate(steps, F.expr("cast(array() as array<string>)"), walk), "/")
    query = F.when(rest.startswith("?"), "").otherwise(F.regexp_extract(page, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1))
    full = F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None).when(target.startswith("//"), F.concat(F.lit("http:"), target))
    return full.when(site == "", None).when(own == "", F.concat(site, path(page), query, rest)).otherwise(F.concat(site, place, rest))


def same_page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` URL of each canonical link and immediate redirect in ``pages`` (``url``, ``html``).

    A target without a host is looked up from the page's own URL, or from the base that the page names.
    """
    targets = F.concat(F.regexp_extract_all("html", F.lit(CANONICAL), 1), F.regexp_extract_all("html", F.lit(REFRESH), 1))
    base = F.regexp_extract("html", BASE, 1)
    found = pages.where("url is not null and html is not null").select(F.col("url").alias("source"), base.alias("base"), F.explode(targets).alias("target"))
    plain = lambda name: F.replace(F.col(name), F.lit("&amp;"), F.lit("&"))
    page = F.when(F.col("base") == "", F.col("source")).otherwise(F.coalesce(resolve(plain("base"), F.col("source")), F.col("source")))
    found = found.select("source", page.alias("page"), plain("target").alias("target"))
    return found.select("source", resolve(F.col("target"), F.col("page")).alias("target")).where("target is not null")


def match_rules(places: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for the distinct places that a rule fits."""
    table = places.sparkSession.createDataFrame([(r.host, r.path, r.verdict) for r in rules], "rule_host string, rule_path string, verdict string")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents)).join(table, "rule_host").where("startswith(path, rule_path)")
    best = F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host")))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``links`` (``source``, ``target``) joins URLs of the same page. The longest
    fitting rule decides. Without one, a page is allowed if a rule allows one of
    its aliases, else blocked if a rule blocks one, else allowed. A null URL or one
    without ``://`` has an empty host and path; without a host there are no aliases. Repeated rows are
    judged alike; an empty table gives no rows.
    """
    place = [host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address")]
    own = pages.select("page_id", *place)
    known = links.select(F.col("source").alias("url")).union(links.select("target")).select(*place).distinct()
    ruled = materialize(match_rules(own.select("host", "path").union(known.select("host", "path")), rules), "ruled_places")
    pairs = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    groups = materialize(components(pairs), "aliases")
    named = known.union(own.select("host", "path", "address")).join(ruled, ["host", "path"]).select("address", "verdict").distinct()
    shared = named.join(groups, named["address"] == groups["node"]).groupBy("component").agg(F.min("verdict").alias("shared"))
    inherited = groups.join(shared, "component").select(F.col("node").alias("address"), "shared")
    judged = own.join(ruled, ["host", "path"], "left").join(inherited, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by RULES and by the redirects and canonical links of the pages."""
    pages = read_table(spark, tables_dir, "pages")
    return judge(pages, materialize(same_page_links(pages), "page_links"), RULES)
