"""DuckDB SQL for the steps in :mod:`tariffmill.plans.steps.trade`."""

from tariffmill.plans.masters_sql import MASTER_STORE
from tariffmill.plans.responses_sql import CURRENT_ROWS, REQUEST_GRID, SPLIT_RESPONSES
from tariffmill.plans.shared_sql import (
    PAIR_JOIN_CONDITION,
    DESTINATION,
    DATASET_PERIOD_LIST,
    LISTED_DATASETS,
    PULL_LIST,
    blanks_as_null,
    facts,
    filter_requested,
    split_labels,
)
from tariffmill.schemas import CHAPTER_LABELS, FACT_COLUMNS, LEVELS

_SPLIT_OBSERVATIONS = split_labels("observations")

CATALOG_FILTER = LISTED_DATASETS

PERIOD_GRID = f"SELECT DISTINCT {DATASET_PERIOD_LIST} FROM ({REQUEST_GRID})"

PERIOD_CODES = """
SELECT response_id, period_year || '000000' AS time_code,
       unnest(string_split(measure_codes, ',')) AS cat02_code
FROM stat_responses JOIN month_codes ON month_key = printf('%02d', period_month)
"""

RESPONSE_CURSOR = (
    f"SELECT response_id, start_position, next_position FROM ({SPLIT_RESPONSES})"
)

SKIP_EMPTY_RESULTS = f"""
SELECT response_id, {PULL_LIST}, start_position FROM ({SPLIT_RESPONSES}) WHERE len(lines) >= 2
"""

UNION_RESPONSE_PAGES = CURRENT_ROWS

PERIOD_FILTER = f"""
SELECT obs_id, {DATASET_PERIOD_LIST}, cat02_code, time_code FROM ({filter_requested("observations")})
"""

CODE_LENGTH_FILTER = (
    "SELECT obs_id, hs_code FROM observations WHERE length(hs_code) = 9"
)

COUNTRY_NAME = f"SELECT obs_id, country, {DESTINATION} AS name FROM observations"

MEASURE_LABEL_PARTS = (
    f"SELECT obs_id, measure_label, month, measure FROM ({_SPLIT_OBSERVATIONS})"
)

MEASURE_SPLIT = f"""
SELECT {DATASET_PERIOD_LIST}, hs_code, month, customs, country, year,
       CASE WHEN measure = '金額' THEN value END AS amount,
       CASE WHEN measure = '金額' THEN unit END AS amount_unit,
       CASE WHEN measure = '数量2' THEN value END AS quantity
FROM ({_SPLIT_OBSERVATIONS}) WHERE measure IN ('金額', '数量2')
"""

PAIR_MEASURES = f"""
SELECT a.dataset_id, a.period_year, a.period_month, a.hs_code, a.month, a.customs, a.country,
       a.year, a.value AS amount, a.unit AS amount_unit, q.value AS quantity
FROM ({_SPLIT_OBSERVATIONS}) a JOIN ({_SPLIT_OBSERVATIONS}) q ON {PAIR_JOIN_CONDITION}
"""

MASTER_SCAN = MASTER_STORE

ENRICH_HIERARCHY = f"""
SELECT obs_id, period_year, o.hs_code, {blanks_as_null(*CHAPTER_LABELS, *LEVELS)},
       nullif(unit2, '') AS quantity_unit
FROM observations o LEFT JOIN hs_masters m ON m.hs_code = o.hs_code AND edition_year = period_year
"""

ENRICH_REGION = f"""
SELECT obs_id, o.country, region
FROM ({_SPLIT_OBSERVATIONS}) o LEFT JOIN countries c ON c.country IS NOT DISTINCT FROM o.country
"""

TRADE_COLUMNS = f"SELECT * EXCLUDE ({DATASET_PERIOD_LIST}) FROM ({facts()})"

TRADE_SINK = f"SELECT period_year, period_month, {blanks_as_null(*FACT_COLUMNS)} FROM ({facts()})"
