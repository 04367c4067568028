"""DuckDB queries for the non-approximate jobs in :mod:`tariffmill.plans.prices`."""

from tariffmill.plans.shared_sql import DESTINATION, DATASET_PERIOD_LIST, number

UNIT_VALUES = f"""
SELECT *, CASE WHEN amount > 0 AND quantity > 0 THEN amount / quantity END AS unit_value
FROM (
    SELECT {DATASET_PERIOD_LIST}, hs_code, customs, {DESTINATION} AS country,
           (sum({number("value")}) FILTER (measure_label = period_month || '月_金額'))::BIGINT
               AS amount,
           (sum({number("value")}) FILTER (measure_label = period_month || '月_数量2'))::BIGINT
               AS quantity
    FROM observations WHERE length(hs_code) = 9 GROUP BY ALL
) WHERE amount IS NOT NULL
"""

PRICED_CELLS = f"SELECT * FROM ({UNIT_VALUES}) WHERE unit_value IS NOT NULL"

UNIT_VALUE_OUTLIERS = f"""
SELECT {DATASET_PERIOD_LIST}, hs_code, customs, country, unit_value,
       median(unit_value) OVER product AS median,
       unit_value / median(unit_value) OVER product AS ratio, count(*) OVER product AS n_cells
FROM ({PRICED_CELLS}) WINDOW product AS (PARTITION BY period_year, hs_code)
QUALIFY n_cells >= 5 AND (ratio > 10 OR ratio < 0.1)
"""

UNIT_VALUE_INDEX = f"""
WITH yearly AS (
    SELECT period_year, hs_code, sum(quantity) AS q, sum(amount) / sum(quantity) AS p
    FROM ({PRICED_CELLS}) GROUP BY ALL
),
links AS (
    SELECT l.hs_code[:2] AS chapter, l.period_year, count(*) AS n_codes,
           sum(l.p * e.q) / sum(e.p * e.q) AS laspeyres, sum(l.p * l.q) / sum(e.p * l.q) AS paasche
    FROM yearly l JOIN yearly e ON e.hs_code = l.hs_code AND e.period_year = l.period_year - 1
    GROUP BY ALL
)
SELECT *, sqrt(laspeyres * paasche) AS fisher,
       100 * exp(sum(ln(laspeyres * paasche) / 2) OVER (PARTITION BY chapter ORDER BY period_year))
           AS chained
FROM links
"""

UNIT_VALUE_TRENDS = f"""
WITH centred AS (
    SELECT hs_code, (customs, country) AS route_key,
           (period_year * 12 + period_month - avg(period_year * 12 + period_month) OVER route) / 12
               AS x,
           ln(unit_value) - avg(ln(unit_value)) OVER route AS y
    FROM ({PRICED_CELLS}) WINDOW route AS (PARTITION BY hs_code, customs, country)
)
SELECT hs_code, count(*) AS n_cells, count(DISTINCT route_key) AS n_routes,
       exp(sum(x * y) / nullif(sum(x * x), 0)) AS yearly_factor
FROM centred GROUP BY hs_code
"""
