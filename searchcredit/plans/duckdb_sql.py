"""The same results stated in DuckDB SQL, as an independent check.

Each ``*_SQL`` constant is a query over views named after the tables
(``hits``, ``engine_hosts``, ``keyword_params``). They restate the rules
with SQL joins and window functions instead of the Spark expressions, and
the tests compare both.
"""

from __future__ import annotations

from searchcredit.config import WHITESPACE

# The 29 white-space characters as a DuckDB string expression.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _decode(x: str) -> str:
    # `+` is a space; a `%` without two hex digits after it is kept literally.
    protected = f"regexp_replace(replace({x}, '+', ' '), '%([0-9A-Fa-f]{{2}})', chr(1) || '\\1', 'g')"
    return f"try(url_decode(replace(replace({protected}, '%', '%25'), chr(1), '%')))"


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD4 = _strip("string_split(it, ';')[4]")
_AMOUNT = (
    f"CASE WHEN len(string_split(it, ';')) >= 4 AND regexp_full_match({_FIELD4}, '{_NUMBER}') "
    f"THEN TRY_CAST({_FIELD4} AS DECIMAL(38,6)) END"
)

# Per-hit enrichment: cleaned ip, hit_time, touch (domain, keyword, param),
# purchase flag and revenue. Rows sharing hit_seq are identical, so URL
# parsing runs once per hit_seq and joins back.
ENRICHED_CTE = f"""
base AS (
  SELECT *,
    {_strip("coalesce(ip, '')")} AS cip,
    CASE WHEN regexp_full_match({_strip("coalesce(hit_time_gmt, '')")}, '[+-]?[0-9]+')
         THEN TRY_CAST({_strip("hit_time_gmt")} AS BIGINT) END AS hit_time,
    regexp_replace(regexp_replace({_strip("coalesce(referrer, '')")}, '^[\\x00-\\x20]+', ''),
                   '[\\t\\r\\n]', '', 'g') AS url
  FROM hits
),
urls AS (SELECT DISTINCT hit_seq, url FROM base),
hosted AS (
  SELECT hit_seq,
    regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS authority,
    regexp_extract(url, '^[^?#]*\\?([^#]*)', 1) AS query
  FROM urls
),
hosts AS (
  SELECT hit_seq, query,
    CASE WHEN regexp_matches(authority, '[\\[\\]]') THEN NULL
         ELSE nullif(lower(regexp_extract(authority, '(?s)^(?:.*@)?([^:]*)', 1)), '') END AS host
  FROM hosted
),
pieces AS (
  SELECT hit_seq, unnest(string_split(query, '&')) AS piece,
         generate_subscripts(string_split(query, '&'), 1) AS pos
  FROM hosts
),
pairs AS (
  SELECT hit_seq, pos,
    {_decode("substr(piece, 1, strpos(piece, '=') - 1)")} AS n,
    {_decode("substr(piece, strpos(piece, '=') + 1)")} AS v
  FROM pieces
  WHERE strpos(piece, '=') > 0 AND strpos(piece, '=') < length(piece)
),
firsts AS (SELECT hit_seq, n, arg_min(v, pos) AS v FROM pairs GROUP BY hit_seq, n),
keywords AS (
  SELECT f.hit_seq,
    arg_min(lower({_strip("f.v")}), k.priority) AS keyword,
    arg_min(k.param, k.priority) AS param
  FROM firsts f JOIN keyword_params k ON f.n = k.param
  WHERE {_strip("f.v")} <> ''
  GROUP BY f.hit_seq
),
touches AS (
  SELECT h.hit_seq, h.host, e.engine, k.keyword AS any_keyword,
    CASE WHEN e.engine IS NOT NULL AND k.keyword IS NOT NULL THEN e.engine END AS domain,
    CASE WHEN e.engine IS NOT NULL THEN k.keyword END AS keyword,
    CASE WHEN e.engine IS NOT NULL THEN k.param END AS param
  FROM hosts h
  LEFT JOIN engine_hosts e ON e.host = h.host
  LEFT JOIN keywords k ON k.hit_seq = h.hit_seq
),
enriched AS (
  SELECT b.*, t.host, t.engine, t.any_keyword, t.domain, t.keyword, t.param,
    coalesce(list_contains(list_transform(string_split(coalesce(b.event_list, ''), ','),
                                          lambda e: {_strip("e")}), '1'), false) AS is_purchase
  FROM base b JOIN touches t ON t.hit_seq = b.hit_seq
),
revenued AS (
  SELECT *,
    CASE WHEN is_purchase THEN coalesce(list_sum(list_transform(
           string_split(coalesce(product_list, ''), ','), lambda it: {_AMOUNT})), 0)
         ELSE 0 END::DECIMAL(38,6) AS revenue
  FROM enriched
)"""


def credited_cte(order: str, name: str = "credited") -> str:
    """Every hit with its last-touch credit in ``time`` or ``arrival`` order."""
    sort = "hit_time ASC NULLS FIRST, hit_seq" if order == "time" else "hit_seq"
    return f"""
{name} AS (
  SELECT *,
    last_value(CASE WHEN domain IS NOT NULL THEN
        {{'domain': domain, 'keyword': keyword, 'hit_seq': hit_seq, 'hit_time': hit_time}} END
      IGNORE NULLS) OVER (PARTITION BY cip ORDER BY {sort}
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS credit
  FROM revenued
)"""


def attributed_cte(order: str, name: str = "attributed") -> str:
    credited = f"credited_{order}"
    return credited_cte(order, credited) + f""",
{name} AS (
  SELECT hit_seq, cip AS ip, hit_time, credit.domain AS domain, credit.keyword AS keyword,
         revenue, credit, geo_country
  FROM {credited}
  WHERE is_purchase AND credit IS NOT NULL AND revenue > 0
)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


def _report(order: str) -> str:
    return with_ctes(
        ENRICHED_CTE,
        attributed_cte(order),
        select="""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, domain, keyword) AS INTEGER) AS position,
       domain, keyword, revenue
FROM (SELECT domain, keyword, round(sum(revenue), 2)::DECIMAL(38,2) AS revenue
      FROM attributed GROUP BY domain, keyword)""",
    )


KEYWORD_REVENUE_REPORT_SQL = _report("time")
KEYWORD_REVENUE_REPORT_ARRIVAL_SQL = _report("arrival")


def _enriched(select: str, *more: str) -> str:
    return with_ctes(ENRICHED_CTE, *more, select=select)


_ROUND = "round(sum(revenue), 2)::DECIMAL(38,2)"

CLEAN_HITS_SQL = _enriched(
    f"""
SELECT hit_seq, cip AS ip, {_strip("coalesce(referrer, '')")} AS referrer,
       {_strip("coalesce(event_list, '')")} AS event_list,
       {_strip("coalesce(product_list, '')")} AS product_list
FROM base"""
)
CAST_HIT_TIME_SQL = _enriched("SELECT hit_seq, hit_time FROM base")
TAG_SEARCH_ENGINE_SQL = _enriched("SELECT hit_seq, engine FROM enriched")
EXTRACT_SEARCH_KEYWORD_SQL = _enriched("SELECT hit_seq, any_keyword AS keyword FROM enriched")
ADD_SEARCH_TOUCH_SQL = _enriched("SELECT hit_seq, domain, keyword FROM enriched")
FLAG_PURCHASES_SQL = _enriched("SELECT hit_seq, is_purchase FROM enriched")
ADD_HIT_REVENUE_SQL = _enriched("SELECT hit_seq, revenue FROM revenued")

_ITEMS = """
items AS (
  SELECT hit_seq, unnest(string_split(product_list, ',')) AS it,
         CAST(generate_subscripts(string_split(product_list, ','), 1) - 1 AS INTEGER) AS item_pos
  FROM hits WHERE coalesce(product_list, '') <> ''
)"""
PRODUCT_AMOUNTS_SQL = with_ctes(
    _ITEMS,
    select=f"""
SELECT hit_seq, item_pos, amount FROM (SELECT hit_seq, item_pos, {_AMOUNT} AS amount FROM items)
WHERE amount IS NOT NULL""",
)
MALFORMED_PRODUCT_ITEMS_SQL = with_ctes(
    _ITEMS,
    select=f"""
SELECT hit_seq, item_pos, it AS item,
  CASE WHEN len(string_split(it, ';')) < 4 THEN 'short'
       WHEN {_FIELD4} = '' THEN 'blank_amount'
       ELSE 'not_a_number' END AS reason
FROM items WHERE ({_AMOUNT}) IS NULL""",
)


def _last_touch(order: str) -> str:
    return with_ctes(
        ENRICHED_CTE,
        credited_cte(order),
        select="""
SELECT hit_seq, cip AS ip, hit_time, credit.domain AS domain, credit.keyword AS keyword
FROM credited""",
    )


LAST_TOUCH_BY_TIME_SQL = _last_touch("time")
LAST_TOUCH_BY_ARRIVAL_SQL = _last_touch("arrival")


def _attributed(select: str, order: str = "time", *more: str) -> str:
    return with_ctes(ENRICHED_CTE, attributed_cte(order), *more, select=select)


ATTRIBUTED_PURCHASES_SQL = _attributed("SELECT hit_seq, domain, keyword, revenue FROM attributed")
PURCHASE_ATTRIBUTION_AUDIT_SQL = _attributed(
    """
SELECT hit_seq, ip, hit_time, domain, keyword, revenue,
       credit.hit_seq AS touch_hit_seq, credit.hit_time AS touch_time
FROM attributed"""
)
KEYWORD_REVENUE_SQL = _attributed(
    f"SELECT domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword"
)
ORDER_BY_REVENUE_SQL = KEYWORD_REVENUE_REPORT_SQL
ENGINE_REVENUE_SQL = _attributed(
    f"SELECT domain, count(*) AS purchases, {_ROUND} AS revenue FROM attributed GROUP BY domain"
)
KEYWORD_REVENUE_ROLLUP_SQL = _attributed(
    f"""
SELECT 'keyword' AS level, domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword
UNION ALL
SELECT 'engine', domain, NULL, {_ROUND} FROM attributed GROUP BY domain
UNION ALL
SELECT 'total', NULL, NULL, coalesce({_ROUND}, 0)::DECIMAL(38,2) FROM attributed"""
)
TOP_KEYWORDS_PER_ENGINE_SQL = _attributed(
    f"""
SELECT domain, rank, keyword, revenue FROM (
  SELECT domain, keyword, revenue,
    CAST(row_number() OVER (PARTITION BY domain ORDER BY revenue DESC, keyword) AS INTEGER) AS rank
  FROM (SELECT domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword))
WHERE rank <= 10"""
)
KEYWORD_REVENUE_BY_DAY_SQL = _attributed(
    f"""
SELECT CASE WHEN hit_time IS NULL THEN NULL
            WHEN floor(hit_time / 86400) BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER) END AS day,
       domain, keyword, {_ROUND} AS revenue
FROM attributed GROUP BY ALL"""
)
KEYWORD_REVENUE_FOR_DAY_SQL = _attributed(
    f"""
SELECT domain, keyword, {_ROUND} AS revenue FROM attributed
WHERE hit_time BETWEEN epoch(TIMESTAMP '2026-10-15 00:00:00')
                   AND epoch(TIMESTAMP '2026-10-15 23:59:59')
GROUP BY domain, keyword"""
)
KEYWORD_REVENUE_BY_COUNTRY_SQL = _attributed(
    f"""
SELECT geo_country AS country, domain, keyword, {_ROUND} AS revenue
FROM attributed GROUP BY geo_country, domain, keyword"""
)
TOUCH_TO_PURCHASE_LATENCY_SQL = _attributed(
    """
SELECT domain, count(*) AS purchases, avg(hit_time - credit.hit_time)::DOUBLE AS avg_lag_seconds,
       max(hit_time - credit.hit_time) AS max_lag_seconds
FROM attributed WHERE hit_time IS NOT NULL AND credit.hit_time IS NOT NULL
GROUP BY domain"""
)
RUN_STATS_SQL = _attributed(
    """
SELECT (SELECT count(*) FROM hits) AS hits, count(*) AS attributed,
       count(DISTINCT (domain, keyword)) AS pairs
FROM attributed"""
)
KEYWORD_REVENUE_REPORT_DEDUP_SQL = with_ctes(
    ENRICHED_CTE.replace("FROM hits\n", "FROM (SELECT DISTINCT * FROM hits)\n", 1),
    attributed_cte("time"),
    select="""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, domain, keyword) AS INTEGER) AS position,
       domain, keyword, revenue
FROM (SELECT domain, keyword, round(sum(revenue), 2)::DECIMAL(38,2) AS revenue
      FROM attributed GROUP BY domain, keyword)""",
)
UNATTRIBUTED_PURCHASES_SQL = with_ctes(
    ENRICHED_CTE,
    credited_cte("time"),
    select="""
SELECT hit_seq, cip AS ip, hit_time, revenue FROM credited
WHERE is_purchase AND revenue > 0 AND credit IS NULL""",
)
REATTRIBUTED_PURCHASES_SQL = with_ctes(
    ENRICHED_CTE,
    credited_cte("time", "by_time"),
    credited_cte("arrival", "by_arrival"),
    select="""
SELECT t.hit_seq, t.credit.domain AS time_domain, t.credit.keyword AS time_keyword,
       a.credit.domain AS arrival_domain, a.credit.keyword AS arrival_keyword, t.revenue
FROM (SELECT * FROM by_time WHERE is_purchase AND revenue > 0) t
JOIN (SELECT DISTINCT hit_seq, credit FROM by_arrival WHERE is_purchase AND revenue > 0) a
  ON a.hit_seq = t.hit_seq
WHERE t.credit.domain IS DISTINCT FROM a.credit.domain
   OR t.credit.keyword IS DISTINCT FROM a.credit.keyword""",
)
ATTRIBUTION_ORDER_DIFF_SQL = with_ctes(
    ENRICHED_CTE,
    attributed_cte("time", "att_time"),
    attributed_cte("arrival", "att_arrival"),
    select=f"""
SELECT domain, keyword, by_time, by_arrival, (by_time - by_arrival)::DECIMAL(38,2) AS difference
FROM (
  SELECT coalesce(t.domain, a.domain) AS domain, coalesce(t.keyword, a.keyword) AS keyword,
         coalesce(t.revenue, 0)::DECIMAL(38,2) AS by_time,
         coalesce(a.revenue, 0)::DECIMAL(38,2) AS by_arrival
  FROM (SELECT domain, keyword, {_ROUND} AS revenue FROM att_time GROUP BY ALL) t
  FULL OUTER JOIN (SELECT domain, keyword, {_ROUND} AS revenue FROM att_arrival GROUP BY ALL) a
    ON t.domain = a.domain AND t.keyword = a.keyword)
WHERE by_time <> by_arrival""",
)
FIRST_TOUCH_REVENUE_SQL = with_ctes(
    ENRICHED_CTE,
    """
first_credits AS (
  SELECT *,
    first_value(CASE WHEN domain IS NOT NULL THEN {'domain': domain, 'keyword': keyword} END
      IGNORE NULLS) OVER (PARTITION BY cip ORDER BY hit_time ASC NULLS FIRST, hit_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS credit
  FROM revenued
)""",
    select=f"""
SELECT credit.domain AS domain, credit.keyword AS keyword, {_ROUND} AS revenue
FROM first_credits WHERE is_purchase AND revenue > 0 AND credit IS NOT NULL
GROUP BY ALL""",
)
KEYWORD_FUNNEL_SQL = _attributed(
    """
SELECT s.domain, s.keyword, s.touches, s.visitors, coalesce(p.purchases, 0) AS purchases,
       coalesce(p.revenue, 0)::DECIMAL(38,2) AS revenue
FROM (SELECT domain, keyword, count(*) AS touches, count(DISTINCT cip) AS visitors
      FROM revenued WHERE domain IS NOT NULL GROUP BY domain, keyword) s
LEFT JOIN (SELECT domain, keyword, count(*) AS purchases, round(sum(revenue), 2) AS revenue
           FROM attributed GROUP BY domain, keyword) p
  ON p.domain = s.domain AND p.keyword = s.keyword"""
)
REVENUE_RECONCILIATION_SQL = _attributed(
    """
SELECT purchase_hits, paying_hits, total::DECIMAL(38,2) AS total_revenue, attributed_hits,
       credited::DECIMAL(38,2) AS attributed_revenue,
       (total - credited)::DECIMAL(38,2) AS unattributed_revenue
FROM (
  SELECT count(*) FILTER (WHERE is_purchase) AS purchase_hits,
         count(*) FILTER (WHERE is_purchase AND revenue > 0) AS paying_hits,
         round(coalesce(sum(revenue) FILTER (WHERE is_purchase AND revenue > 0), 0), 2) AS total,
         (SELECT count(*) FROM attributed) AS attributed_hits,
         round((SELECT coalesce(sum(revenue), 0) FROM attributed), 2) AS credited,
         coalesce(sum(revenue) FILTER (WHERE is_purchase AND revenue > 0), 0)
           - (SELECT coalesce(sum(revenue), 0) FROM attributed) AS raw_gap
  FROM revenued)"""
).replace(
    "(total - credited)::DECIMAL(38,2) AS unattributed_revenue",
    "round(raw_gap, 2)::DECIMAL(38,2) AS unattributed_revenue",
)
VISITOR_PURCHASE_SUMMARY_SQL = _attributed(
    """
SELECT r.cip AS ip, count(*) AS hits, count(r.domain) AS touches,
  count(*) FILTER (WHERE r.is_purchase AND r.revenue > 0) AS purchases,
  coalesce(round(sum(r.revenue) FILTER (WHERE r.is_purchase AND r.revenue > 0), 2), 0)::DECIMAL(38,2)
    AS revenue,
  coalesce(round(sum(r.revenue) FILTER (WHERE r.is_purchase AND r.revenue > 0
                                          AND c.credit IS NOT NULL), 2), 0)::DECIMAL(38,2)
    AS attributed_revenue,
  min(r.hit_time) AS first_time, max(r.hit_time) AS last_time
FROM revenued r JOIN (SELECT DISTINCT hit_seq, credit FROM credited_time) c ON c.hit_seq = r.hit_seq
GROUP BY r.cip"""
)
KEYWORD_PARAM_USAGE_SQL = _enriched(
    "SELECT domain, param, count(*) AS touches FROM enriched WHERE domain IS NOT NULL GROUP BY ALL"
)


def _visitor_last_touch(order: str) -> str:
    sort = "hit_time DESC NULLS LAST, hit_seq DESC" if order == "time" else "hit_seq DESC"
    return _enriched(
        f"""
SELECT cip AS ip, domain, keyword, hit_seq, hit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY cip ORDER BY {sort}) AS rn
  FROM enriched WHERE domain IS NOT NULL)
WHERE rn = 1"""
    )


VISITOR_LAST_TOUCH_SQL = _visitor_last_touch("time")

DUPLICATE_HITS_SQL = (
    "SELECT hit_seq, count(*) AS copies FROM hits GROUP BY hit_seq HAVING count(*) > 1"
)
DEDUPLICATE_HITS_SQL = "SELECT DISTINCT * FROM hits"
VALIDATE_HITS_SQL = _enriched(
    f"""
SELECT hit_seq, reason FROM (
  SELECT hit_seq, 'missing_time' AS reason FROM base WHERE {_strip("coalesce(hit_time_gmt, '')")} = ''
  UNION ALL
  SELECT hit_seq, 'bad_time' FROM base
  WHERE {_strip("coalesce(hit_time_gmt, '')")} <> '' AND hit_time IS NULL
  UNION ALL
  SELECT hit_seq, 'missing_ip' FROM base WHERE cip = ''
  UNION ALL
  SELECT hit_seq, 'padded_ip' FROM base WHERE ip IS NOT NULL AND ip <> cip)"""
)
OUT_OF_ORDER_HITS_SQL = _enriched(
    """
SELECT hit_seq, ip, hit_time, lateness_seconds FROM (
  SELECT hit_seq, cip AS ip, hit_time,
    max(hit_time) OVER (PARTITION BY cip ORDER BY hit_seq
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - hit_time AS lateness_seconds
  FROM (SELECT DISTINCT hit_seq, cip, hit_time FROM base WHERE hit_time IS NOT NULL))
WHERE lateness_seconds > 0"""
)
VISITOR_HIT_COUNTS_SQL = _enriched(
    """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits,
       hits / (SELECT count(*) FROM hits)::DOUBLE AS share
FROM (SELECT cip AS ip, count(*) AS hits FROM base GROUP BY cip)
ORDER BY hits DESC, ip LIMIT 20"""
)
EVENT_CODE_COUNTS_SQL = f"""
SELECT code, count(*) AS hits FROM (
  SELECT DISTINCT rid, code FROM (
    SELECT row_number() OVER () AS rid,
           list_transform(string_split(coalesce(event_list, ''), ','), lambda e: {_strip("e")}) AS codes
    FROM hits), unnest(codes) AS u(code)
  WHERE code <> '')
GROUP BY code"""
UNMATCHED_REFERRER_HOSTS_SQL = _enriched(
    """
SELECT host, count(*) AS hits, count(any_keyword) AS with_keyword
FROM enriched
WHERE host IS NOT NULL AND engine IS NULL AND host <> 'shop.example'
GROUP BY host"""
)
ENGINE_HOST_USAGE_SQL = _enriched(
    """
SELECT e.host, e.engine, coalesce(u.hits, 0) AS hits, coalesce(u.touches, 0) AS touches
FROM engine_hosts e LEFT JOIN (
  SELECT host, count(*) AS hits, count(domain) AS touches FROM enriched GROUP BY host) u
  ON u.host = e.host"""
)
ENRICH_HITS_SQL = _enriched(
    """
SELECT hit_seq, cip AS ip, hit_time,
       CASE WHEN floor(hit_time / 86400) BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER) END AS day,
       domain, keyword, is_purchase, revenue
FROM revenued"""
)
ARRIVAL_KEYWORD_REVENUE_SQL = _attributed(
    f"SELECT domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword",
    "arrival",
)
ARRIVAL_ATTRIBUTED_PURCHASES_SQL = _attributed(
    "SELECT hit_seq, domain, keyword, revenue FROM attributed", "arrival"
)
APPROX_TOP_SEARCH_KEYWORDS_SQL = _enriched(
    """
SELECT CAST(row_number() OVER (ORDER BY touches DESC, domain, keyword) AS INTEGER) AS rank,
       domain, keyword, touches
FROM (SELECT domain, keyword, count(*) AS touches FROM enriched
      WHERE domain IS NOT NULL GROUP BY domain, keyword)
ORDER BY touches DESC, domain, keyword LIMIT 20"""
)


def _quoted(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '[\\t\"\\n]') "
        f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END"
    )


WRITE_REPORT_SQL = _attributed(
    f"""
SELECT 1 AS line_no, 'Search Engine Domain' || chr(9) || 'Search Keyword' || chr(9) || 'Revenue' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY revenue DESC, domain, keyword) AS INTEGER),
       {_quoted("domain")} || chr(9) || {_quoted("keyword")} || chr(9) || CAST(revenue AS VARCHAR)
FROM (SELECT domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword)"""
)
_DAY = """CASE WHEN floor(hit_time / 86400) BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER) END"""
DAILY_ENGINE_SUMMARY_SQL = _attributed(
    f"""
SELECT day, domain, sum(touches)::BIGINT AS touches, sum(visitors)::BIGINT AS visitors,
       sum(purchases)::BIGINT AS purchases, coalesce(round(sum(revenue), 2), 0)::DECIMAL(38,2) AS revenue
FROM (
  SELECT {_DAY} AS day, domain, count(*) AS touches, count(DISTINCT cip) AS visitors,
         0 AS purchases, NULL::DECIMAL(38,6) AS revenue
  FROM revenued WHERE domain IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT {_DAY}, domain, 0, 0, count(*), sum(revenue) FROM attributed GROUP BY 1, 2)
GROUP BY day, domain"""
)
KEYWORD_REVENUE_WITHIN_WINDOW_SQL = _attributed(
    f"""
SELECT domain, keyword, {_ROUND} AS revenue FROM attributed
WHERE hit_time - credit.hit_time BETWEEN 0 AND 30 * 86400
GROUP BY domain, keyword"""
)
FORMAT_REPORT_SQL = _attributed(
    f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, domain, keyword) AS INTEGER) AS position,
       domain AS "Search Engine Domain", keyword AS "Search Keyword",
       CAST(revenue AS VARCHAR) AS "Revenue"
FROM (SELECT domain, keyword, {_ROUND} AS revenue FROM attributed GROUP BY domain, keyword)"""
)
