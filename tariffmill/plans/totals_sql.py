"""DuckDB SQL for the jobs in :mod:`tariffmill.plans.totals` that need no NFKC normalization."""

from tariffmill.plans.shared_sql import AMOUNTS, LEVEL_LIST, blanks_as_null
from tariffmill.schemas import LEVELS

_LABEL_COLUMNS = f"section_no, chapter_no, {LEVEL_LIST}"

HIERARCHY_ROLLUP = f"""
WITH labels AS (
    SELECT edition_year AS period_year, hs_code,
           {blanks_as_null("section_no", "chapter_no", *LEVELS)}
    FROM hs_masters QUALIFY count(*) OVER (PARTITION BY edition_year, hs_code) = 1
)
SELECT period_year, (8 - bit_count(grouping({_LABEL_COLUMNS})))::INTEGER AS depth, {_LABEL_COLUMNS},
       sum(amount)::BIGINT AS amount, count(DISTINCT hs_code) AS n_codes
FROM ({AMOUNTS}) LEFT JOIN labels USING (period_year, hs_code)
GROUP BY period_year, ROLLUP ({_LABEL_COLUMNS})
"""

REGION_CUSTOMS_CUBE = f"""
SELECT period_year, grouping(region, customs, chapter)::INTEGER AS rolled, region, customs, chapter,
       sum(amount)::BIGINT AS amount, count(*) AS n_rows
FROM ({AMOUNTS}) a
LEFT JOIN (SELECT country, min(region) AS region FROM countries GROUP BY country) c
    ON c.country IS NOT DISTINCT FROM a.country
GROUP BY period_year, CUBE (region, customs, chapter)
"""

_YEARLY_FLOW_TOTALS = f"""
SELECT period_year, hs_code, country, sum(amount)::BIGINT AS amount FROM ({AMOUNTS}) GROUP BY ALL
"""

TOP_PRODUCTS = f"""
SELECT period_year, country,
       row_number() OVER (market ORDER BY amount DESC, hs_code)::INTEGER AS rank, hs_code, amount,
       amount / nullif(sum(amount) OVER market, 0) AS share
FROM ({_YEARLY_FLOW_TOTALS}) WINDOW market AS (PARTITION BY period_year, country) QUALIFY rank <= 10
"""

_MONTH_SUMS = ", ".join(
    f"(sum(amount) FILTER (period_month = {month}))::BIGINT AS m{month:02d}"
    for month in range(1, 13)
)

MONTHLY_CROSSTAB = f"""
SELECT period_year, hs_code, customs, {_MONTH_SUMS}, sum(amount)::BIGINT AS total,
       count(DISTINCT period_month)::INTEGER AS n_months
FROM ({AMOUNTS}) GROUP BY ALL
"""

FLOW_PARETO = f"""
WITH flows AS (
    SELECT period_year, hs_code, customs, country, sum(amount)::BIGINT AS amount
    FROM ({AMOUNTS}) GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS rank,
       sum(amount) OVER ranked / sum(amount) OVER (PARTITION BY period_year) AS cumulative_share
FROM flows WHERE amount > 0
WINDOW ranked AS (
    PARTITION BY period_year ORDER BY amount DESC, hs_code, customs NULLS FIRST, country NULLS FIRST
)
"""

HEAVY_FLOWS = f"""
SELECT *, (sum(amount) OVER (PARTITION BY period_year))::BIGINT AS year_total FROM ({_YEARLY_FLOW_TOTALS})
QUALIFY year_total > 0 AND amount::HUGEINT * 1000 >= year_total
"""
