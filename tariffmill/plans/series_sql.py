"""DuckDB queries for the jobs in :mod:`tariffmill.plans.series`."""

from tariffmill.plans.shared_sql import AMOUNTS

_PERIOD_COLUMNS = "year(month_start)::INTEGER AS period_year, month(month_start)::INTEGER AS period_month"
_MONTH_SERIES = """
unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
"""


def _sum_amounts_by(group_keys: str) -> str:
    return f"SELECT {group_keys}, sum(amount)::BIGINT AS amount FROM ({AMOUNTS}) GROUP BY ALL"


YEAR_ON_YEAR = f"""
WITH monthly AS ({_sum_amounts_by("hs_code, month_start")}),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start) FROM monthly),
compared AS (
    SELECT hs_code, {_PERIOD_COLUMNS}, coalesce(m.amount, 0) AS amount, coalesce(e.amount, 0) AS previous
    FROM monthly m FULL JOIN earlier e USING (hs_code, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM monthly)
)
SELECT *, (amount - previous) / nullif(previous, 0) AS growth,
       (amount - previous) / nullif(sum(previous) OVER (PARTITION BY period_year, period_month), 0)
           AS contribution
FROM compared
"""

TRAILING_TOTALS = f"""
WITH monthly AS ({_sum_amounts_by("hs_code, country, month_start")}),
grid AS (SELECT hs_code, country, {_MONTH_SERIES} FROM monthly GROUP BY hs_code, country),
filled AS (
    SELECT hs_code, country, {_PERIOD_COLUMNS}, sum(amount)::BIGINT AS amount
    FROM (SELECT * FROM monthly UNION ALL SELECT *, 0 FROM grid) GROUP BY ALL
)
SELECT *,
       (sum(amount) OVER (PARTITION BY hs_code, country, period_year ORDER BY period_month))::BIGINT
           AS year_to_date,
       (sum(amount) OVER (
           PARTITION BY hs_code, country ORDER BY period_year, period_month ROWS 11 PRECEDING
       ))::BIGINT AS trailing_12
FROM filled
"""

EXPORT_SPELLS = f"""
WITH active AS (
    SELECT *, lag(month_start) OVER flow IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS starts
    FROM ({_sum_amounts_by("hs_code, customs, country, month_start")}) WHERE amount > 0
    WINDOW flow AS (PARTITION BY hs_code, customs, country ORDER BY month_start)
),
runs AS (
    SELECT *, max(month_start) FILTER (starts) OVER (
        PARTITION BY hs_code, customs, country ORDER BY month_start
    ) AS first_month
    FROM active
)
SELECT hs_code, customs, country, first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS n_months, sum(amount)::BIGINT AS amount,
       max(month_start) = (SELECT max(month_start) FROM active) AS is_open
FROM runs GROUP BY hs_code, customs, country, first_month
"""

GROWTH_MARGINS = f"""
WITH yearly AS ({_sum_amounts_by("period_year, country, hs_code")}),
traded AS (SELECT * FROM yearly WHERE amount > 0),
compared AS (
    SELECT coalesce(l.period_year, e.period_year + 1) AS period_year,
           coalesce(l.country, e.country) AS country, l.amount AS later, e.amount AS earlier
    FROM traded l FULL JOIN traded e ON e.period_year + 1 = l.period_year
        AND e.hs_code = l.hs_code AND e.country IS NOT DISTINCT FROM l.country
)
SELECT period_year, country, count(later - earlier) AS n_continuing,
       coalesce(sum(later - earlier), 0)::BIGINT AS continuing_change,
       count(*) FILTER (earlier IS NULL) AS n_new,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS new_amount,
       count(*) FILTER (later IS NULL) AS n_lost,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS lost_amount
FROM compared
WHERE period_year IN (SELECT period_year FROM yearly INTERSECT SELECT period_year + 1 FROM yearly)
GROUP BY ALL
"""

SEASONAL_ADJUSTMENT = f"""
WITH monthly AS ({_sum_amounts_by("heading, month_start")}),
grid AS (
    SELECT heading, unnest((SELECT list(month_start) FROM (SELECT {_MONTH_SERIES} FROM monthly)))
        AS month_start
    FROM monthly GROUP BY heading
),
filled AS (
    SELECT heading, {_PERIOD_COLUMNS}, coalesce(amount, 0) AS amount
    FROM grid LEFT JOIN monthly USING (heading, month_start)
),
trended AS (
    SELECT *, CASE WHEN count(*) OVER wide = 13
                   THEN (sum(amount) OVER wide + sum(amount) OVER narrow) / 24 END AS trend
    FROM filled
    WINDOW in_time AS (PARTITION BY heading ORDER BY period_year, period_month),
           wide AS (in_time ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           narrow AS (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
),
ratios AS (
    SELECT heading, period_month, avg(amount / nullif(trend, 0)) AS ratio FROM trended GROUP BY ALL
),
factors AS (
    SELECT heading, period_month, CASE WHEN count(ratio) OVER whole = 12
                                       THEN ratio / nullif(avg(ratio) OVER whole, 0) END AS factor
    FROM ratios WINDOW whole AS (PARTITION BY heading)
)
SELECT t.*, factor, amount / nullif(factor, 0) AS adjusted
FROM trended t JOIN factors USING (heading, period_month)
"""
