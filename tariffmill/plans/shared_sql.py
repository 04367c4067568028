"""DuckDB SQL fragments shared by the queries of several jobs."""

from tariffmill.schemas import CHAPTER_LABELS, LEVELS, MASTER_COLUMNS

LEVEL_LIST = ", ".join(LEVELS)
MASTER_LIST = ", ".join(MASTER_COLUMNS)
DATASET_PERIOD_LIST = "dataset_id, period_year, period_month"
PULL_LIST = f"{DATASET_PERIOD_LIST}, pull_no"

IS_ASCII_CODE = "coalesce(regexp_full_match(hs_code, '[0-9]{9}'), false)"
DESTINATION = "string_split(country, '_')[2]"
WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"


def depth(name_expr: str) -> str:
    """Return an expression that counts the leading indent markers in a name."""
    return f"length(regexp_extract({name_expr}, '^－*'))::INTEGER"


def number(text_expr: str) -> str:
    """Return an expression that casts 1 to 12 ASCII digits to BIGINT and is otherwise null."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[0-9]{{1,12}}') THEN {text_expr}::BIGINT END"


def blanks_as_null(*columns: str) -> str:
    """Return a select list that converts empty strings in the given columns to null."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


AMOUNTS = f"""
SELECT * FROM (
    SELECT obs_id, {DATASET_PERIOD_LIST}, hs_code, customs, {DESTINATION} AS country,
           hs_code[:2] AS chapter, hs_code[:4] AS heading,
           make_date(period_year, period_month, 1) AS month_start, {number("value")} AS amount
    FROM observations
    WHERE measure_label = period_month || '月_金額' AND length(hs_code) = 9
) WHERE amount IS NOT NULL
"""

LISTED_DATASETS = """
SELECT DISTINCT dataset_id, try_cast(trim(year, ' ') AS INTEGER) AS period_year
FROM dataset_catalog
WHERE dataset_id IS NOT NULL AND category = 'HS' AND regexp_full_match(year, ' *[0-9]{4} *')
"""


def split_labels(source: str) -> str:
    """Return a query that parses ``month``, ``measure`` and the country name from their labels."""
    return f"""
    SELECT * REPLACE ({DESTINATION} AS country),
           string_split(measure_label, '_')[1] AS month,
           string_split(measure_label, '_')[2] AS measure
    FROM {source}
    """


def filter_requested(source: str) -> str:
    """Return a query for observations in catalog datasets whose codes match their period."""
    return f"""
    SELECT o.* FROM {source} o
    JOIN ({LISTED_DATASETS}) l ON l.dataset_id = o.dataset_id AND l.period_year = o.period_year
    JOIN month_codes m ON m.month_key::INTEGER = o.period_month
    WHERE list_contains(string_split(m.measure_codes, ','), o.cat02_code)
      AND o.time_code = o.period_year || '000000'
    """


PAIR_JOIN_CONDITION = """
a.measure = '金額' AND q.measure = '数量2' AND a.dataset_id = q.dataset_id
AND a.period_year = q.period_year AND a.period_month = q.period_month
AND a.hs_code IS NOT DISTINCT FROM q.hs_code AND a.month IS NOT DISTINCT FROM q.month
AND a.customs IS NOT DISTINCT FROM q.customs AND a.country IS NOT DISTINCT FROM q.country
AND a.year IS NOT DISTINCT FROM q.year
"""


def facts(
    source: str = "observations", masters: str = "hs_masters", also: str = ""
) -> str:
    """Return a query that builds trade facts from the observations in ``source``.

    ``also`` adds select expressions, which can use the aliases ``a`` (amount) and ``m`` (master).
    """
    return f"""
    WITH used AS ({split_labels(f"({filter_requested(source)})")} WHERE length(hs_code) = 9)
    SELECT a.dataset_id, a.period_year, a.period_month, c.region, a.country, a.year, a.month,
           a.customs, {blanks_as_null(*CHAPTER_LABELS)}, a.hs_code, {blanks_as_null(*LEVELS)},
           a.value AS amount, a.unit AS amount_unit, q.value AS quantity,
           nullif(m.unit2, '') AS quantity_unit, {also}
    FROM used a
    JOIN used q ON {PAIR_JOIN_CONDITION}
    LEFT JOIN {masters} m ON m.edition_year = a.period_year AND m.hs_code = a.hs_code
    LEFT JOIN countries c ON c.country IS NOT DISTINCT FROM a.country
    """
