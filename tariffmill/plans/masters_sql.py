"""DuckDB query for the job in :mod:`tariffmill.plans.masters` that needs no HTML parsing."""

from tariffmill.plans.shared_sql import blanks_as_null
from tariffmill.schemas import MASTER_COLUMNS

MASTER_STORE = f"SELECT edition_year, {blanks_as_null(*MASTER_COLUMNS)} FROM hs_masters"
