"""DuckDB SQL for the steps in :mod:`tariffmill.plans.steps.masters` that do not read pages."""

from tariffmill.plans.drafts_sql import CHECKED_CELLS, QUALITY_REPORT
from tariffmill.plans.outlines_sql import LABELLED_PRODUCTS
from tariffmill.plans.shared_sql import MASTER_LIST
from tariffmill.plans.steps.repairs_sql import CHAPTER_NUMBER, FIRST_CHAPTER_LINES


def _count_failures(rule: str) -> str:
    return f"""
    SELECT draft_id, edition_year, column_name, check_name, count(*) FILTER (fails) AS n
    FROM ({CHECKED_CELLS}) WHERE rule = '{rule}' GROUP BY ALL
    """


MASTER_COLUMNS = f"""
SELECT outline_id, row_no, {MASTER_LIST}
FROM (SELECT *, code AS hs_code FROM ({LABELLED_PRODUCTS}))
LEFT JOIN ({FIRST_CHAPTER_LINES}) USING (chapter)
"""

CHAPTER_FROM_LABEL = f"""
SELECT draft_id, row_no, chapter_no, {CHAPTER_NUMBER} AS chapter FROM master_drafts
"""

IS_VALID_CODE = f"""
SELECT draft_id, row_no, value AS hs_code, NOT fails AS is_valid
FROM ({CHECKED_CELLS}) WHERE rule = 'bad_code'
"""

NULL_COUNTS = _count_failures("missing")
DEPTH_VIOLATIONS = _count_failures("wrong_depth")
CODE_FORMAT_VIOLATIONS = _count_failures("bad_code")
HIERARCHY_GAPS = _count_failures("gap")

STACK_CHECKS = f"""
SELECT edition_year, check_no, column_name, check_name, count(*) FILTER (fails) AS n,
       count(*) AS n_rows
FROM ({CHECKED_CELLS}) GROUP BY ALL
"""

RUN_STAMP = """
SELECT DISTINCT draft_id,
       strftime(make_timestamp(epoch_us(saved_at)), '%Y-%m-%d_%H-%M-%S')
       || '_hs_check_log_' || edition_year AS log
FROM master_drafts
"""

QUALITY_LOG_SINK = (
    f"SELECT draft_id, column_name, check_name, n FROM ({QUALITY_REPORT})"
)
