"""DuckDB reference queries for the jobs in :mod:`tariffmill.plans.drafts`."""

from tariffmill.plans.shared_sql import IS_ASCII_CODE, LEVEL_LIST, MASTER_LIST, depth
from tariffmill.schemas import LEVELS, MASTER_COLUMNS

# One (rule, column, name in the log, failure condition) tuple per check, in check order.
_CHECKS = [
    *(("missing", column, "欠損値", f"{column} IS NULL") for column in MASTER_COLUMNS),
    *(
        (
            "wrong_depth",
            f"level{k}",
            f"-が{k}つではない",
            f"{depth(f'level{k}')} <> {k}",
        )
        for k in range(1, 6)
    ),
    (
        "bad_code",
        "hs_code",
        "桁数が9桁ではない",
        r"NOT regexp_full_match(coalesce(hs_code, ''), '\p{Nd}{9}')",
    ),
    *(
        (
            "gap",
            f"level{k}",
            "データ間抜け",
            f"level{k} IS NULL AND coalesce({', '.join(LEVELS[k:])}) IS NOT NULL",
        )
        for k in range(5)
    ),
]

CHECKED_CELLS = " UNION ALL ".join(
    f"""SELECT draft_id, edition_year, row_no, {check_no} AS check_no, '{rule}' AS rule,
               '{column}' AS column_name, '{name}' AS check_name, {column} AS value,
               {fails} AS fails
        FROM master_drafts"""
    for check_no, (rule, column, name, fails) in enumerate(_CHECKS, start=1)
)

QUALITY_REPORT = f"""
SELECT draft_id, edition_year, check_no, column_name, check_name, count(*) FILTER (fails) AS n
FROM ({CHECKED_CELLS}) GROUP BY ALL
"""

MASTER_VIOLATIONS = f"""
SELECT draft_id, row_no, column_name, rule, value FROM ({CHECKED_CELLS})
WHERE fails AND rule <> 'missing'
UNION ALL
SELECT draft_id, row_no, 'hs_code', 'repeated_code', hs_code FROM master_drafts
QUALIFY count(hs_code) OVER (PARTITION BY draft_id, hs_code) > 1
"""

DRAFT_REVIEW = f"""
WITH stored AS (
    SELECT edition_year, hs_code, [{MASTER_LIST}] AS cells FROM hs_masters WHERE {IS_ASCII_CODE}
),
drafts AS (
    SELECT draft_id, edition_year, hs_code, [{MASTER_LIST}] AS cells, {IS_ASCII_CODE} AS is_valid
    FROM master_drafts
),
judged AS (
    SELECT draft_id, edition_year,
           CASE WHEN NOT is_valid THEN 'malformed'
                WHEN variants IS NULL THEN 'new'
                WHEN list_contains(variants, cells) THEN 'same' ELSE 'changed' END AS verdict
    FROM drafts LEFT JOIN (
        SELECT edition_year, hs_code, list(cells) AS variants FROM stored GROUP BY ALL
    ) USING (edition_year, hs_code)
),
touched AS (
    SELECT DISTINCT draft_id, edition_year, hs_code[:2] AS chapter FROM drafts WHERE is_valid
),
lacking AS (
    SELECT draft_id, hs_code FROM touched t
    JOIN stored s ON s.edition_year = t.edition_year AND s.hs_code[:2] = t.chapter
    EXCEPT SELECT draft_id, hs_code FROM drafts
)
SELECT draft_id, edition_year,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'new') AS n_new,
       count(*) FILTER (verdict = 'same') AS n_same,
       count(*) FILTER (verdict = 'changed') AS n_changed,
       (SELECT count(*) FROM lacking l WHERE l.draft_id = j.draft_id) AS n_absent
FROM judged j GROUP BY draft_id, edition_year
"""

MASTER_UPSERT = f"""
WITH winners AS (
    SELECT edition_year, {MASTER_LIST}, draft_id FROM master_drafts WHERE {IS_ASCII_CODE}
    QUALIFY row_number() OVER (
        PARTITION BY edition_year, hs_code ORDER BY saved_at DESC, draft_id DESC, row_no DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT edition_year, {MASTER_LIST}, NULL
FROM hs_masters ANTI JOIN winners USING (edition_year, hs_code)
"""

HIERARCHY_NODES = f"""
WITH labelled AS (
    SELECT draft_id, chapter_no, hs_code,
           [level FOR level IN [{LEVEL_LIST}] IF level <> ''] AS labels
    FROM master_drafts
)
SELECT draft_id, chapter_no, labels[:n] AS path, count(*) AS n_rows,
       count(DISTINCT hs_code) AS n_codes, count(DISTINCT labels[n + 1]) AS n_children
FROM labelled JOIN range(1, 7) lengths(n) ON n <= len(labels)
GROUP BY ALL
"""
