"""DuckDB queries for the jobs in :mod:`tariffmill.plans.facts`."""

from tariffmill.plans.drafts_sql import MASTER_UPSERT
from tariffmill.plans.revisions_sql import LATEST_PULL_ROWS
from tariffmill.plans.shared_sql import (
    PAIR_JOIN_CONDITION,
    DATASET_PERIOD_LIST,
    LISTED_DATASETS,
    blanks_as_null,
    facts,
    number,
    filter_requested,
    split_labels,
)

TRADE_FACTS = facts()

RESUMABLE_LOAD = f"""
SELECT period_year, period_month, count(*) AS n_facts, count(DISTINCT dataset_id) AS n_datasets,
       coalesce(sum({number("amount")}), 0)::BIGINT AS amount_total, 1 AS run_no
FROM ({TRADE_FACTS}) GROUP BY period_year, period_month
"""

BACKFILL_RESUME = f"""
SELECT * REPLACE (ntile(2) OVER (ORDER BY period_year, period_month)::INTEGER AS run_no)
FROM ({RESUMABLE_LOAD})
"""

TRADE_MONTH_REPLACE = facts(f"({LATEST_PULL_ROWS})", also="a.pull_no")

TRADE_RELABEL = facts(masters=f"({MASTER_UPSERT})", also="m.draft_id")

TYPED_TRADE_TABLE = f"""
SELECT *, amount IS NOT NULL AND quantity IS NOT NULL AS is_clean FROM (
    SELECT {blanks_as_null("dataset_id")}, make_date(period_year, period_month, 1) AS month_start,
           {blanks_as_null("region", "country", "customs", "hs_code")},
           {number("amount")} AS amount, {blanks_as_null("amount_unit")},
           {number("quantity")} AS quantity, quantity_unit
    FROM ({TRADE_FACTS})
)
"""

_STAGES = (
    "landed",
    "listed",
    "in_period",
    "product",
    "matched",
    "paired",
    "labelled",
    "published",
)
_STAGE_ROWS = " UNION ALL ".join(
    f"SELECT {DATASET_PERIOD_LIST}, '{stage}' AS stage, value, 1 AS n FROM {stage}_rows"
    for stage in _STAGES
)

TRADE_RECONCILIATION = f"""
WITH split AS ({split_labels("observations")}),
landed_rows AS (FROM split WHERE measure = '金額'),
listed_rows AS (FROM landed_rows SEMI JOIN ({LISTED_DATASETS}) USING (dataset_id, period_year)),
in_period_rows AS ({filter_requested("listed_rows")}),
product_rows AS (FROM in_period_rows WHERE length(hs_code) = 9),
partners AS ({filter_requested("split")}),
matched_rows AS (FROM product_rows a SEMI JOIN partners q ON {PAIR_JOIN_CONDITION}),
paired_rows AS (SELECT a.* FROM product_rows a JOIN partners q ON {PAIR_JOIN_CONDITION}),
labelled_rows AS (
    SELECT a.* FROM paired_rows a
    LEFT JOIN hs_masters m ON m.edition_year = a.period_year AND m.hs_code = a.hs_code
),
published_rows AS (SELECT *, amount AS value FROM ({TRADE_FACTS})),
lines AS (
    SELECT DISTINCT {DATASET_PERIOD_LIST}, unnest(range(1, 9))::INTEGER AS stage_no,
           unnest({list(_STAGES)}) AS stage
    FROM landed_rows
), totals AS (
    SELECT {DATASET_PERIOD_LIST}, stage_no, stage, count(n) AS n_rows,
           coalesce(sum({number("value")}), 0)::BIGINT AS amount
    FROM lines LEFT JOIN ({_STAGE_ROWS}) USING ({DATASET_PERIOD_LIST}, stage) GROUP BY ALL
)
SELECT *, n_rows - lag(n_rows) OVER steps AS rows_change,
       amount - lag(amount) OVER steps AS amount_change
FROM totals WINDOW steps AS (PARTITION BY {DATASET_PERIOD_LIST} ORDER BY stage_no)
"""
