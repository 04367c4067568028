"""DuckDB queries for the jobs in :mod:`tariffmill.plans.markets` that have an exact result."""

from tariffmill.plans.shared_sql import AMOUNTS


def _trade_totals_sql(group_keys: str, condition: str) -> str:
    return f"""
    SELECT period_year, {group_keys}, sum(amount)::BIGINT AS amount FROM ({AMOUNTS})
    WHERE {condition} GROUP BY ALL HAVING sum(amount) > 0
    """


DESTINATION_CONCENTRATION = f"""
WITH shares AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY period_year, hs_code) AS share
    FROM ({_trade_totals_sql("hs_code, country", "country IS NOT NULL")})
)
SELECT period_year, hs_code, sum(s.amount)::BIGINT AS amount, count(*) AS n_countries,
       sum(share * share) AS hhi, first(country ORDER BY s.amount DESC, country) AS top_country,
       max(share) AS top_share
FROM shares s GROUP BY period_year, hs_code
"""

OFFICE_SPECIALISATION = f"""
SELECT *, (amount / sum(amount) OVER office) / (sum(amount) OVER product / sum(amount) OVER whole)
              AS advantage,
       amount * sum(amount) OVER whole >= sum(amount) OVER office * sum(amount) OVER product
              AS is_specialised
FROM ({_trade_totals_sql("customs, heading", "customs IS NOT NULL")})
WINDOW whole AS (PARTITION BY period_year), office AS (PARTITION BY period_year, customs),
       product AS (PARTITION BY period_year, heading)
"""

MARKET_SIMILARITY = f"""
WITH shares AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY period_year, country) AS share
    FROM ({_trade_totals_sql("country, hs_code", "country IN (SELECT country FROM countries)")})
)
SELECT period_year, a.country AS country_a, b.country AS country_b, count(*) AS n_common,
       sum(least(a.share, b.share)) AS similarity
FROM shares a JOIN shares b USING (period_year, hs_code) WHERE a.country < b.country GROUP BY ALL
"""

PRODUCT_PROXIMITY = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY heading) AS n
    FROM ({_trade_totals_sql("customs, country, heading", "customs IS NOT NULL AND country IS NOT NULL")})
)
SELECT a.heading AS heading_a, b.heading AS heading_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / greatest(a.n, b.n) AS proximity
FROM held a JOIN held b USING (period_year, customs, country) WHERE a.heading < b.heading
GROUP BY a.heading, b.heading, a.n, b.n
"""

COMPLEXITY_SCORES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT period_year, unnest(['office', 'heading']) AS kind,
           unnest([customs, heading]) AS member, unnest([heading, customs]) AS partner
    FROM ({OFFICE_SPECIALISATION}) WHERE is_specialised
),
scores AS (
    SELECT 0 AS iteration, period_year, kind, member, 1::DOUBLE AS score, count(*) AS n_links
    FROM links GROUP BY ALL
    UNION ALL
    SELECT * REPLACE (score / avg(score) OVER (PARTITION BY period_year, kind) AS score) FROM (
        SELECT iteration + 1, l.period_year, l.kind, l.member,
               CASE WHEN l.kind = 'office' THEN sum(s.score) ELSE 1 / sum(1 / s.score) END AS score,
               count(*)
        FROM links l JOIN scores s
            ON s.period_year = l.period_year AND s.member = l.partner AND s.kind <> l.kind
        WHERE iteration < 20 GROUP BY iteration, l.period_year, l.kind, l.member
    )
)
SELECT * EXCLUDE (iteration) FROM scores WHERE iteration = 20
"""

FLOW_BALANCING = f"""
WITH RECURSIVE sums AS MATERIALIZED ({_trade_totals_sql("heading, country", "country IS NOT NULL")}),
headings AS (SELECT period_year, heading, sum(amount)::DOUBLE AS by_heading FROM sums GROUP BY ALL),
markets AS (SELECT period_year, country, sum(amount)::DOUBLE AS by_country FROM sums GROUP BY ALL),
fitted AS (
    SELECT 0 AS step, period_year, heading, country, by_heading, by_country,
           amount::DOUBLE AS expected
    FROM (SELECT * REPLACE (period_year + 1 AS period_year) FROM sums)
    JOIN headings USING (period_year, heading) JOIN markets USING (period_year, country)
    UNION ALL
    SELECT step + 1, period_year, heading, country, by_heading, by_country,
           expected * CASE WHEN step % 2 = 0
               THEN by_heading / sum(expected) OVER (PARTITION BY period_year, heading)
               ELSE by_country / sum(expected) OVER (PARTITION BY period_year, country) END
    FROM fitted WHERE step < 40
)
SELECT period_year, heading, country, expected, coalesce(amount, 0) AS actual
FROM fitted LEFT JOIN sums USING (period_year, heading, country) WHERE step = 40
"""
