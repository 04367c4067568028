"""DuckDB reference queries for the final output of :mod:`tariffmill.streaming.responses`."""

from tariffmill.plans.responses_sql import CURRENT_ROWS, RESPONSE_ROWS, SPLIT_RESPONSES
from tariffmill.plans.shared_sql import PULL_LIST, facts

STREAM_RESPONSE_INGEST = f"""
WITH parsed AS (SELECT response_id, count(*) AS n_parsed FROM ({RESPONSE_ROWS}) GROUP BY ALL),
sized AS (SELECT response_id, greatest(len(lines) - 1, 0) AS n_lines FROM ({SPLIT_RESPONSES}))
SELECT {PULL_LIST}, count(*) AS n_responses,
       count(*) FILTER (body IS NULL OR NOT contains(body, '"VALUE"')) AS n_without_marker,
       sum(coalesce(n_parsed, 0))::BIGINT AS n_rows,
       sum(n_lines - coalesce(n_parsed, 0))::BIGINT AS n_quarantined
FROM stat_responses JOIN sized USING (response_id) LEFT JOIN parsed USING (response_id)
GROUP BY ALL
"""

STREAM_TRADE_PUBLISH = facts(f"({CURRENT_ROWS})", also="a.pull_no")
