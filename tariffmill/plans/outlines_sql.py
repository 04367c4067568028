"""DuckDB queries for the jobs in :mod:`tariffmill.plans.outlines`."""

from tariffmill.plans.shared_sql import LEVEL_LIST, depth

IS_CAPTION = "(major = '' AND minor = '' AND starts_with(name, '第'))"
IS_TOO_DEEP = f"(chapter = '72' AND {depth('name')} > 5)"

_OUTLINE_WINDOW = "(PARTITION BY outline_id ORDER BY row_no)"


def _fill_minor_sql(source: str, target_depth: int) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN chapter <> '80' AND minor = '' AND depth = {target_depth}
                           THEN lead(minor, 1, '') OVER {_OUTLINE_WINDOW} ELSE minor END AS minor)
    FROM {source}
    """


REPAIRED_ROWS = f"""
WITH printed AS (
    SELECT outline_id, row_no, chapter, minor, unit2, major AS printed_major,
           minor AS printed_minor, name AS printed_name, {depth("name")} AS printed_depth,
           lead(name, 1, '') OVER {_OUTLINE_WINDOW} AS next_name,
           lead(major, 1, '') OVER {_OUTLINE_WINDOW} AS next_major
    FROM outline_rows WHERE NOT {IS_CAPTION} AND NOT {IS_TOO_DEEP}
),
anchored AS (
    SELECT *,
           CASE WHEN chapter <> '80' AND printed_major <> '' AND printed_name = ''
                THEN next_name ELSE printed_name END AS name,
           CASE WHEN printed_major <> '' THEN printed_major
                WHEN chapter = '80' THEN CASE WHEN printed_depth <> 1 THEN '' END
                WHEN printed_depth = 0 THEN ''
                WHEN printed_depth = 1 AND starts_with(next_name, '－－') THEN next_major
           END AS anchor
    FROM printed
),
filled AS (
    SELECT *, {depth("name")} AS depth,
           coalesce(last_value(anchor IGNORE NULLS) OVER {_OUTLINE_WINDOW}, '') AS major
    FROM anchored
),
first_pass AS ({_fill_minor_sql("filled", 4)}),
second_pass AS ({_fill_minor_sql("first_pass", 3)}),
third_pass AS ({_fill_minor_sql("second_pass", 2)})
SELECT *, replace(major || minor, '.', '') AS code, unit2 IS DISTINCT FROM '' AS is_leaf
FROM third_pass
"""

OUTLINE_REPAIR = f"""
SELECT outline_id, row_no, major, minor, name, depth, code, is_leaf FROM ({REPAIRED_ROWS})
"""


def in_special_range(table_alias: str) -> str:
    """Return a SQL predicate that checks whether a row's code is in chapter 72's special range."""
    return f"""({table_alias}.chapter = '72' AND regexp_full_match({table_alias}.code[:8], '[0-9]{{8}}')
                AND {table_alias}.code[:8] BETWEEN '72149000' AND '72150000')"""


def _unique_header_sql(level: int, condition: str) -> str:
    return f"""(SELECT CASE WHEN count(*) = 1 THEN min(h.name) END FROM headers h
                WHERE h.outline_id = p.outline_id AND h.depth = {level} AND {condition})"""


def _header_by_prefix_sql(level: int, prefix_length: int) -> str:
    return _unique_header_sql(
        level,
        f"h.chapter <> '80' AND h.code[:{prefix_length}] = p.code[:{prefix_length}]",
    )


LABELLED_PRODUCTS = f"""
WITH repaired AS MATERIALIZED ({REPAIRED_ROWS}),
headers AS (SELECT * FROM repaired WHERE NOT is_leaf),
ranged AS (
    SELECT outline_id, code[:8] AS prefix, min(name) AS name FROM headers h
    WHERE depth = 4 AND {in_special_range("h")} GROUP BY ALL HAVING count(*) = 1
)
SELECT outline_id, row_no, chapter, depth, code, unit2,
    CASE WHEN depth = 0 THEN name
         WHEN chapter = '80' THEN {_unique_header_sql(0, "h.code[:4] = p.code[:4] AND h.name <> ''")}
         ELSE {_unique_header_sql(0, "h.code = p.code[:4]")} END AS level0,
    CASE WHEN depth = 1 THEN name
         WHEN chapter = '72' THEN coalesce({_header_by_prefix_sql(1, 5)}, {_header_by_prefix_sql(1, 6)})
         ELSE {_header_by_prefix_sql(1, 5)} END AS level1,
    CASE WHEN depth = 2 THEN name
         ELSE coalesce({_header_by_prefix_sql(2, 6)}, {_header_by_prefix_sql(2, 7)}) END AS level2,
    CASE WHEN depth = 3 THEN name
         ELSE coalesce({_header_by_prefix_sql(3, 7)}, {_header_by_prefix_sql(3, 8)}) END AS level3,
    CASE WHEN depth = 4 THEN name
         WHEN depth = 5 AND {in_special_range("p")}
         THEN (SELECT arg_max(r.name, r.prefix) FROM ranged r
               WHERE r.outline_id = p.outline_id AND r.prefix <= p.code[:8])
         ELSE {_header_by_prefix_sql(4, 8)} END AS level4,
    CASE WHEN depth = 5 THEN name END AS level5
FROM repaired p WHERE is_leaf
"""

HIERARCHY_INHERIT = f"""
SELECT outline_id, row_no, code AS hs_code, {LEVEL_LIST}, unit2 FROM ({LABELLED_PRODUCTS})
"""

KEYED_HEADERS = f"""
WITH keyed AS (
    SELECT outline_id, row_no, depth, name,
           CASE WHEN depth = 0 THEN code ELSE code[:depth + 4] END AS lookup_key,
           CASE WHEN depth IN (2, 3) OR (depth = 1 AND chapter = '72')
                THEN code[:depth + 5] END AS retry_key
    FROM ({REPAIRED_ROWS}) WHERE NOT is_leaf AND depth <= 4 AND chapter <> '80'
)
SELECT outline_id, row_no, depth, name, lookup_key,
       count(*) OVER (PARTITION BY outline_id, depth, lookup_key) AS n_sharing, retry_key,
       count(retry_key) OVER (PARTITION BY outline_id, depth, lookup_key, retry_key) = 1 AS resolved
FROM keyed
"""

AMBIGUOUS_HEADER_KEYS = f"SELECT * FROM ({KEYED_HEADERS}) WHERE n_sharing > 1"


def _lineage_ctes(source_query: str) -> str:
    """Return the CTEs ``nodes`` (each row's parent) and ``lineage`` (the row and its ancestors)."""
    return f"""
    WITH RECURSIVE given AS MATERIALIZED ({source_query}),
    nodes AS MATERIALIZED (
        SELECT *, (SELECT max(e.row_no) FROM given e WHERE e.outline_id = g.outline_id
                   AND e.row_no < g.row_no AND e.depth < g.depth) AS parent_row_no
        FROM given g
    ),
    lineage AS (
        SELECT outline_id, row_no, is_leaf, row_no AS member, depth, name, parent_row_no FROM nodes
        UNION ALL
        SELECT l.outline_id, l.row_no, l.is_leaf, n.row_no, n.depth, n.name, n.parent_row_no
        FROM lineage l JOIN nodes n ON n.outline_id = l.outline_id AND n.row_no = l.parent_row_no
    )
    """


_NAMED_ROWS = f"""
SELECT outline_id, row_no, name, {depth("name")} AS depth, unit2 IS DISTINCT FROM '' AS is_leaf
FROM outline_rows WHERE name <> '' AND NOT {IS_CAPTION}
"""

OUTLINE_TREE = f"""
{_lineage_ctes(_NAMED_ROWS)},
paths AS (
    SELECT outline_id, row_no, list(ltrim(name, '－') ORDER BY depth) AS path
    FROM lineage GROUP BY ALL
),
sizes AS (
    SELECT outline_id, member AS row_no, count(*) FILTER (is_leaf) AS n_products
    FROM lineage GROUP BY outline_id, member
)
SELECT outline_id, row_no, depth, parent_row_no, path, n_products
FROM nodes JOIN paths USING (outline_id, row_no) JOIN sizes USING (outline_id, row_no)
"""

INHERITANCE_DISAGREEMENTS = f"""
{_lineage_ctes(REPAIRED_ROWS)},
prefixed AS (
    SELECT outline_id, row_no, code, unnest([0, 1, 2, 3, 4]) AS level_no,
           unnest([level0, level1, level2, level3, level4]) AS by_prefix
    FROM ({LABELLED_PRODUCTS})
)
SELECT p.outline_id, p.row_no, level_no, code AS hs_code, by_prefix, l.name AS by_position,
       CASE WHEN by_prefix IS NULL THEN 'missing' WHEN l.name IS NULL THEN 'extra'
            ELSE 'different' END AS kind
FROM prefixed p
LEFT JOIN lineage l ON l.outline_id = p.outline_id AND l.row_no = p.row_no AND l.depth = level_no
WHERE by_prefix IS DISTINCT FROM l.name
"""
