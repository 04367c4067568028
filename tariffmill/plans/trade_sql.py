"""DuckDB SQL for the jobs in :mod:`tariffmill.plans.trade` that use the stored masters."""

from tariffmill.plans.responses_sql import CURRENT_ROWS
from tariffmill.plans.shared_sql import facts

_FACTS = facts(f"({CURRENT_ROWS})")

MONTHLY_TRADE = (
    f"SELECT * FROM ({_FACTS}) WHERE period_year = 2022 AND period_month = 1"
)

TRADE_BACKFILL = f"SELECT * FROM ({_FACTS}) WHERE period_year BETWEEN 2017 AND 2022"
