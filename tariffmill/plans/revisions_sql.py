"""DuckDB queries for the jobs in :mod:`tariffmill.plans.revisions`."""

from tariffmill.plans.shared_sql import DATASET_PERIOD_LIST, PULL_LIST, number

ALL_PULLS = """
SELECT *, 1 AS pull_no FROM observations UNION ALL BY NAME SELECT * FROM observation_revisions
"""

LATEST_PULL_ROWS = f"""
SELECT * FROM ({ALL_PULLS}) QUALIFY pull_no = max(pull_no) OVER (PARTITION BY {DATASET_PERIOD_LIST})
"""

_OBSERVATION_KEY = (
    f"{DATASET_PERIOD_LIST}, hs_code, measure_label, customs, country, year"
)

_DEDUPLICATED_OBSERVATIONS = f"""
SELECT {_OBSERVATION_KEY}, pull_no, value FROM ({ALL_PULLS})
QUALIFY row_number() OVER (PARTITION BY {_OBSERVATION_KEY}, pull_no ORDER BY obs_id DESC) = 1
"""

REVISION_DIFF = f"""
WITH ends AS (
    SELECT *, max(pull_no) OVER (PARTITION BY {DATASET_PERIOD_LIST}) AS newest FROM ({_DEDUPLICATED_OBSERVATIONS})
    QUALIFY newest > 1 AND pull_no IN (1, newest)
),
compared AS (
    SELECT {_OBSERVATION_KEY}, newest, min(pull_no) AS first_pull, max(pull_no) AS last_pull,
           min(value) FILTER (pull_no = 1) AS old_value,
           min(value) FILTER (pull_no > 1) AS new_value
    FROM ends GROUP BY ALL
)
SELECT {_OBSERVATION_KEY}, newest AS pull_no,
       CASE WHEN first_pull > 1 THEN 'added' WHEN last_pull = 1 THEN 'removed'
            ELSE 'changed' END AS change,
       old_value, new_value, {number("new_value")} - {number("old_value")} AS delta
FROM compared WHERE first_pull = last_pull OR old_value IS DISTINCT FROM new_value
"""

OBSERVATION_HISTORY = f"""
WITH pulls AS (
    SELECT {PULL_LIST},
           lead(pull_no) OVER (PARTITION BY {DATASET_PERIOD_LIST} ORDER BY pull_no) AS next_pull
    FROM ({ALL_PULLS}) GROUP BY {PULL_LIST}
),
marked AS (
    SELECT *, lag((next_pull, value)) OVER (PARTITION BY {_OBSERVATION_KEY} ORDER BY pull_no)
              IS DISTINCT FROM (pull_no, value) AS starts
    FROM ({_DEDUPLICATED_OBSERVATIONS}) JOIN pulls USING ({PULL_LIST})
),
runs AS (
    SELECT *, max(pull_no) FILTER (starts) OVER (PARTITION BY {_OBSERVATION_KEY} ORDER BY pull_no)
                  AS from_pull
    FROM marked
)
SELECT {_OBSERVATION_KEY}, from_pull, next_pull AS to_pull, value FROM runs
QUALIFY pull_no = max(pull_no) OVER (PARTITION BY {_OBSERVATION_KEY}, from_pull)
"""

REVISION_TRIANGLE = f"""
WITH landed AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(landed_at)))::DATE AS landing
    FROM ({ALL_PULLS})
), vintages AS (
    SELECT DISTINCT period_year, period_month, landing AS vintage FROM landed
), known AS (
    SELECT * FROM landed JOIN vintages USING (period_year, period_month) WHERE landing <= vintage
    QUALIFY pull_no = max(pull_no) OVER (PARTITION BY {DATASET_PERIOD_LIST}, vintage)
), totals AS (
    SELECT period_year, period_month, hs_code[:2] AS chapter, vintage,
           sum({number("value")})::BIGINT AS total, count(*) AS n
    FROM known
    WHERE measure_label = period_month || '月_金額' AND length(hs_code) = 9
      AND {number("value")} IS NOT NULL
    GROUP BY ALL
)
SELECT *, amount - lag(amount) OVER (series ORDER BY vintage) AS change,
       amount / nullif(arg_max(amount, vintage) OVER series, 0) AS share_of_latest
FROM (
    SELECT period_year, period_month, chapter, vintage,
           coalesce(total, 0) AS amount, coalesce(n, 0) AS n_rows
    FROM (SELECT DISTINCT period_year, period_month, chapter FROM totals)
    JOIN vintages USING (period_year, period_month)
    LEFT JOIN totals USING (period_year, period_month, chapter, vintage)
)
WINDOW series AS (PARTITION BY period_year, period_month, chapter)
"""
