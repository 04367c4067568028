"""DuckDB reference queries for the final output of :mod:`tariffmill.streaming.observations`."""

from tariffmill.plans.revisions_sql import LATEST_PULL_ROWS
from tariffmill.plans.shared_sql import (
    AMOUNTS,
    PAIR_JOIN_CONDITION,
    number,
    split_labels,
)

STREAM_PAIR_MEASURES = f"""
WITH once AS ({split_labels("(SELECT DISTINCT * FROM observations)")})
SELECT a.obs_id AS amount_id, q.obs_id AS quantity_id, a.dataset_id, a.period_year, a.period_month,
       a.hs_code, a.customs, a.country, a.value AS amount, q.value AS quantity,
       greatest(a.landed_at, q.landed_at) AS paired_at
FROM once a JOIN once q ON {PAIR_JOIN_CONDITION}
"""

STREAM_REVISED_TOTALS = f"""
SELECT period_year, period_month, hs_code[:2] AS chapter, sum({number("value")})::BIGINT AS amount,
       count(*) AS n_rows, count(*) FILTER (pull_no > 1) AS n_revised
FROM ({LATEST_PULL_ROWS})
WHERE measure_label = period_month || '月_金額' AND length(hs_code) = 9
  AND {number("value")} IS NOT NULL
GROUP BY ALL
"""

STREAM_ARRIVALS = f"""
SELECT day, count(*) AS n_delivered, count(DISTINCT obs_id) AS n_distinct,
       count(DISTINCT obs_id) FILTER (
           day >= make_date(period_year, period_month, 1) + INTERVAL 3 MONTH
       ) AS n_late,
       count(DISTINCT obs_id) FILTER ({number("value")} IS NULL) AS n_bad_values
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS day FROM observations) GROUP BY day
"""

STREAM_NEW_MARKETS = f"""
WITH monthly AS (
    SELECT hs_code, country, month_start, sum(amount)::BIGINT AS total FROM ({AMOUNTS})
    WHERE amount > 0 AND country IS NOT NULL GROUP BY ALL
)
SELECT hs_code, country, min(month_start) AS first_month, max(month_start) AS last_month,
       arg_min(total, month_start) AS first_amount, count(*)::INTEGER AS n_months
FROM monthly GROUP BY ALL
"""
