"""DuckDB SQL for the steps in :mod:`tariffmill.plans.steps.inheritance`."""

from tariffmill.plans.outlines_sql import (
    KEYED_HEADERS,
    LABELLED_PRODUCTS,
    REPAIRED_ROWS,
    in_special_range,
)


def _select_headers(key_column: str, condition: str) -> str:
    return f"SELECT outline_id, row_no, depth, {key_column}, name FROM ({KEYED_HEADERS}) WHERE {condition}"


def _select_level(level: int, condition: str = "true") -> str:
    return f"""
    SELECT outline_id, row_no, code, level{level} AS label,
           level{level} IS NOT NULL AND depth <> {level} AS is_inherited
    FROM ({LABELLED_PRODUCTS}) product WHERE {condition}
    """


CODE_PREFIX = f"""
SELECT outline_id, row_no, code, code[:4] AS key0, code[:5] AS key1, code[:6] AS key2,
       code[:7] AS key3, code[:8] AS key4
FROM ({REPAIRED_ROWS}) WHERE is_leaf
"""

HEADER_LOOKUPS = _select_headers("lookup_key", "true")
DUPLICATE_KEYS = _select_headers("lookup_key", "n_sharing > 1")
UNIQUE_KEYS_ONLY = _select_headers("lookup_key", "n_sharing = 1")
REFINE_AMBIGUOUS_KEYS = _select_headers("retry_key", "n_sharing > 1 AND resolved")

INHERIT_LEVEL0 = _select_level(0)
INHERIT_LEVEL0_FLAT = _select_level(0, "chapter = '80'")
INHERIT_LEVEL1 = _select_level(1)
INHERIT_LEVEL2 = _select_level(2)
INHERIT_LEVEL3 = _select_level(3)
INHERIT_LEVEL4 = _select_level(4)
ASOF_LEVEL4 = _select_level(4, f"depth = 5 AND {in_special_range('product')}")

DENSIFY_CODE_RANGE = f"""
WITH given AS (
    SELECT outline_id, try_cast(code[:8] AS INTEGER) AS prefix,
           CASE WHEN count(*) = 1 THEN min(name) END AS header
    FROM ({REPAIRED_ROWS}) h WHERE NOT is_leaf AND depth = 4 AND {in_special_range("h")} GROUP BY ALL
),
prefixes AS (
    SELECT outline_id, unnest(generate_series(72149000, 72150000))::INTEGER AS prefix
    FROM outline_rows WHERE chapter = '72' GROUP BY outline_id
)
SELECT * FROM prefixes LEFT JOIN given USING (outline_id, prefix)
"""

RANGE_FORWARD_FILL = f"""
WITH dense AS ({DENSIFY_CODE_RANGE})
SELECT d.*, h.header AS label FROM dense d
ASOF LEFT JOIN (SELECT * FROM dense WHERE header IS NOT NULL) h
    ON h.outline_id = d.outline_id AND h.prefix <= d.prefix
"""
