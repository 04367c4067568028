"""DuckDB SQL for the steps in :mod:`tariffmill.plans.steps.repairs`."""

from tariffmill.plans.outlines_sql import IS_CAPTION, IS_TOO_DEEP, REPAIRED_ROWS
from tariffmill.plans.shared_sql import depth

_CELL_COLUMNS = "outline_id, row_no, major, minor, name, unit1, unit2"
_LABEL_COLUMNS = "section_no, section_name, chapter_no, chapter_name"

CHAPTER_NUMBER = """
CASE WHEN regexp_full_match(chapter_no, '第[0-9０-９]+類')
     THEN printf('%02d', translate(chapter_no[2:-2], '０１２３４５６７８９', '0123456789')::BIGINT)
     ELSE chapter_no END
"""

FIRST_CHAPTER_LINES = f"""
SELECT * EXCLUDE (ordinal) FROM (SELECT {CHAPTER_NUMBER} AS chapter, * FROM chapters)
QUALIFY row_number() OVER (PARTITION BY chapter ORDER BY ordinal) = 1
"""


def _select_repaired(columns: str, condition: str = "true") -> str:
    return (
        f"SELECT outline_id, row_no, {columns} FROM ({REPAIRED_ROWS}) WHERE {condition}"
    )


INDENT_DEPTH = (
    f"SELECT outline_id, row_no, name, {depth('name')} AS depth FROM outline_rows"
)

CHAPTER_PROFILE = """
SELECT DISTINCT outline_id, chapter,
       CASE chapter WHEN '72' THEN 'deep' WHEN '80' THEN 'flat' ELSE 'standard' END AS profile
FROM outline_rows
"""

FIRST_CHAPTER_MATCH = f"""
SELECT DISTINCT outline_id, chapter, {_LABEL_COLUMNS}
FROM outline_rows LEFT JOIN ({FIRST_CHAPTER_LINES}) USING (chapter)
"""

ATTACH_CHAPTER = f"""
SELECT outline_id, row_no, name, {_LABEL_COLUMNS}
FROM outline_rows LEFT JOIN ({FIRST_CHAPTER_LINES}) USING (chapter)
"""

DROP_CAPTIONS = f"SELECT {_CELL_COLUMNS} FROM outline_rows WHERE NOT {IS_CAPTION}"

DEPTH_CAP = f"SELECT {_CELL_COLUMNS} FROM outline_rows WHERE NOT {IS_TOO_DEEP}"

NAME_FROM_NEXT = _select_repaired("major, name", "name <> printed_name")

MAJOR_LOOKAHEAD = _select_repaired(
    "major, name", "printed_major = '' AND printed_depth = 1 AND anchor IS NOT NULL"
)

MAJOR_FORWARD_FILL = _select_repaired(
    "major, name", "anchor IS NULL AND chapter <> '80'"
)

MAJOR_FILL_FLAT = _select_repaired("major, name", "anchor IS NULL AND chapter = '80'")

MINOR_BACKFILL = _select_repaired("minor, name", "minor <> printed_minor")

ASSEMBLE_CODE = _select_repaired("major, minor, code")

LEAF_HEADER_SPLIT = _select_repaired("name, unit2, is_leaf")

LEVEL_SPREAD = _select_repaired(
    ", ".join(
        f"CASE WHEN depth = {level} THEN name END AS level{level}" for level in range(6)
    )
)
