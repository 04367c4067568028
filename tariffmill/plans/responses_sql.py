"""DuckDB queries for the jobs in :mod:`tariffmill.plans.responses`."""

from tariffmill.plans.shared_sql import DATASET_PERIOD_LIST, LISTED_DATASETS, PULL_LIST
from tariffmill.schemas import RESPONSE_HEADERS


def _metadata(key: str) -> str:
    return (
        f"""try_cast(regexp_extract(body, '"{key}","([0-9]{{1,18}})"', 1) AS BIGINT)"""
    )


def _fields(line_expr: str) -> str:
    return f"""[
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]"""


SPLIT_RESPONSES = rf"""
SELECT * EXCLUDE (body),
       coalesce({_metadata("NEXT_KEY")}, 1) AS next_position,
       {_metadata("TOTAL_NUMBER")} AS n_announced,
       CASE WHEN contains(body, '"VALUE"') THEN [
           line FOR line IN string_split_regex(body[strpos(body, '"VALUE"') + 7:], '\r?\n')
           IF line <> ''
       ] ELSE [] END AS lines
FROM stat_responses
"""

REQUEST_GRID = f"""
SELECT dataset_id, period_year, period_month,
       unnest(string_split(measure_codes, ',')) AS cat02_code, period_year || '000000' AS time_code
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS period_month FROM ({LISTED_DATASETS}))
JOIN month_codes ON month_key::INTEGER = period_month
"""

_FIELD_PROJECTIONS = ", ".join(
    f"nullif(fields[list_position(headings, '{header}')], '') AS {column}"
    for column, header in RESPONSE_HEADERS.items()
)

RESPONSE_ROWS = f"""
WITH numbered AS (
    SELECT response_id, {PULL_LIST}, {_fields("lines[1]")} AS headings,
           unnest(range(len(lines)))::INTEGER AS line_no, unnest(lines) AS line
    FROM ({SPLIT_RESPONSES})
),
parsed AS (
    SELECT *, {_fields("line")} AS fields FROM numbered
    WHERE line_no > 0 AND len(string_split(line, '"')) % 2 = 1
)
SELECT response_id, line_no, {PULL_LIST}, {_FIELD_PROJECTIONS} FROM parsed
"""

_RESOLVED_PAGES = f"""
WITH RECURSIVE cursors AS MATERIALIZED (
    SELECT * EXCLUDE (lines), len(lines) >= 2 AS has_data,
           dense_rank() OVER (ORDER BY {PULL_LIST}) AS pull
    FROM ({SPLIT_RESPONSES})
),
counted AS MATERIALIZED (
    SELECT * FROM cursors QUALIFY row_number() OVER (
        PARTITION BY pull, start_position ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
walk AS (
    SELECT pull, response_id, next_position, has_data, 1 AS page_no, [start_position] AS seen
    FROM counted WHERE start_position = 1
    UNION ALL
    SELECT c.pull, c.response_id, c.next_position, c.has_data, page_no + 1,
           list_append(seen, c.start_position)
    FROM walk w JOIN counted c ON c.pull = w.pull AND c.start_position = w.next_position
    WHERE w.has_data AND w.next_position > 1 AND NOT list_contains(seen, c.start_position)
),
endings AS (
    SELECT pull, CASE WHEN bool_or(has_data AND next_position <= 1) THEN 'complete'
                      WHEN bool_or(NOT has_data AND page_no = 1) THEN 'empty' END AS ending
    FROM walk GROUP BY pull
)
SELECT c.*, w.page_no, coalesce(ending, 'broken') AS pull_status,
       w.page_no IS NOT NULL AND pull_no IS NOT DISTINCT FROM
           max(pull_no) FILTER (ending = 'complete') OVER (PARTITION BY {DATASET_PERIOD_LIST})
           AS is_current
FROM cursors c
LEFT JOIN walk w ON w.response_id = c.response_id LEFT JOIN endings e ON e.pull = c.pull
"""

RESPONSE_CHAIN = f"""
SELECT response_id, next_position, page_no, pull_status, is_current FROM ({_RESOLVED_PAGES})
"""

CURRENT_ROWS = f"""
SELECT * FROM ({RESPONSE_ROWS})
WHERE response_id IN (SELECT response_id FROM ({_RESOLVED_PAGES}) WHERE is_current)
"""

PULL_RECONCILIATION = f"""
SELECT {PULL_LIST}, count(*) AS n_pages, coalesce(sum(n), 0)::BIGINT AS n_rows,
       max(f.n_announced) FILTER (start_position = 1) AS n_announced,
       coalesce(sum(n), 0) IS NOT DISTINCT FROM max(f.n_announced) FILTER (start_position = 1)
           AS balanced
FROM ({_RESOLVED_PAGES}) f
LEFT JOIN (SELECT response_id, count(*) AS n FROM ({RESPONSE_ROWS}) GROUP BY ALL)
    USING (response_id)
WHERE pull_status = 'complete' AND page_no IS NOT NULL
GROUP BY {PULL_LIST}
"""

PERIOD_COVERAGE = f"""
WITH mentions AS (
    SELECT DISTINCT {DATASET_PERIOD_LIST}, true AS is_listed FROM ({REQUEST_GRID})
    UNION ALL BY NAME SELECT {DATASET_PERIOD_LIST}, obs_id FROM observations
    UNION ALL BY NAME SELECT {PULL_LIST}, pull_status FROM ({_RESOLVED_PAGES})
),
summary AS (
    SELECT {DATASET_PERIOD_LIST}, count(is_listed) > 0 AS listed, count(obs_id) AS n_observations,
           count(DISTINCT pull_no) AS n_pulls,
           max(pull_no) FILTER (pull_status = 'complete') AS current_pull,
           arg_max(pull_status, pull_no) AS last_status
    FROM mentions GROUP BY ALL
)
SELECT *,
       listed AND n_observations = 0 AND coalesce(last_status, 'broken') = 'broken' AS needs_fetch
FROM summary
"""

REFETCH_PLAN = f"""
WITH resumable AS (
    SELECT {PULL_LIST},
           arg_max(CASE WHEN has_data THEN next_position ELSE start_position END, page_no) AS stop
    FROM ({_RESOLVED_PAGES}) GROUP BY {PULL_LIST}
    QUALIFY pull_no = max(pull_no) OVER (PARTITION BY {DATASET_PERIOD_LIST})
)
SELECT {DATASET_PERIOD_LIST}, coalesce(pull_no, 1) AS pull_no, coalesce(stop, 1) AS start_position,
       period_year || '000000' AS time_code, measure_codes
FROM ({PERIOD_COVERAGE}) LEFT JOIN resumable USING ({DATASET_PERIOD_LIST})
JOIN month_codes ON month_key::INTEGER = period_month
WHERE needs_fetch
"""

_EXPECTED_HEADERS = str(list(RESPONSE_HEADERS.values()))

RESPONSE_HEADER_DRIFT = f"""
WITH layouts AS (
    SELECT period_year, lines[1] AS header, count(*) AS n_responses,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM ({SPLIT_RESPONSES}) WHERE len(lines) > 0 GROUP BY ALL
)
SELECT * EXCLUDE (headings),
       [heading FOR heading IN {_EXPECTED_HEADERS} IF NOT list_contains(headings, heading)] AS missing,
       [heading FOR heading IN headings IF NOT list_contains({_EXPECTED_HEADERS}, heading)] AS extra
FROM (SELECT *, {_fields("header")} AS headings FROM layouts)
"""

RESPONSE_INDEX = f"""
SELECT response_id, {PULL_LIST}, start_position, fetched_at, next_position,
       len(lines) >= 2 AS has_data
FROM ({SPLIT_RESPONSES})
"""
