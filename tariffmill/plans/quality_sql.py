"""DuckDB queries for the jobs in :mod:`tariffmill.plans.quality` that need no NFKC normalization."""

from tariffmill.plans.shared_sql import (
    AMOUNTS,
    DESTINATION,
    DATASET_PERIOD_LIST,
    IS_ASCII_CODE,
    WHITESPACE_PATTERN,
    number,
    split_labels,
)

LOOKUP_AUDIT = f"""
WITH entries AS (
    SELECT 'chapters' AS list_name, chapter_no AS entry,
           (section_no || section_name || chapter_name) IS NULL AS incomplete, false AS bad_year
    FROM chapters
    UNION ALL
    SELECT 'dataset_catalog', dataset_id, (category || year) IS NULL,
           NOT regexp_full_match(year, ' *[0-9]{{4}} *')
    FROM dataset_catalog
    UNION ALL
    SELECT 'countries', country, region IS NULL, false FROM countries
),
counted AS (SELECT *, count(entry) OVER (PARTITION BY list_name, entry) AS n FROM entries),
problems AS (
    SELECT list_name, entry, unnest([
        CASE WHEN entry IS NULL THEN 'no_key' END,
        CASE WHEN n > 1 THEN 'repeated' END,
        CASE WHEN regexp_matches(entry, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$') THEN 'padded' END,
        CASE WHEN incomplete THEN 'incomplete' END,
        CASE WHEN bad_year THEN 'bad_year' END
    ]) AS problem
    FROM counted
)
SELECT list_name, problem, entry, count(*) AS n_rows
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""

PAIRING_AUDIT = f"""
SELECT *, n_amounts * n_quantities AS n_pairs,
       CASE WHEN n_quantities = 0 THEN 'no_quantity' WHEN n_amounts = 0 THEN 'no_amount'
            ELSE 'multiplied' END AS problem
FROM (
    SELECT {DATASET_PERIOD_LIST}, hs_code, month, customs, country, year,
           count(*) FILTER (measure = '金額') AS n_amounts,
           count(*) FILTER (measure = '数量2') AS n_quantities
    FROM ({split_labels("observations")}) WHERE measure IN ('金額', '数量2') GROUP BY ALL
) WHERE NOT (n_amounts = 1 AND n_quantities = 1)
"""

OBSERVATION_QUARANTINE = f"""
WITH checked AS (
    SELECT obs_id, [reason FOR reason IN [
        CASE WHEN {IS_ASCII_CODE} THEN '' ELSE 'code' END,
        CASE WHEN measure_label IN (period_month || '月_金額', period_month || '月_数量1',
                                    period_month || '月_数量2') THEN '' ELSE 'measure' END,
        CASE WHEN time_code = period_year || '000000' THEN '' ELSE 'year' END,
        CASE WHEN customs <> '' THEN '' ELSE 'customs' END,
        CASE WHEN {DESTINATION} <> '' THEN '' ELSE 'country' END,
        CASE WHEN {number("value")} IS NOT NULL THEN '' ELSE 'value' END
    ] IF reason <> ''] AS reasons
    FROM observations
)
SELECT obs_id, reasons, count(*) AS n_copies FROM checked WHERE len(reasons) > 0 GROUP BY ALL
"""

UNKNOWN_CODES = f"""
WITH traded AS (
    SELECT period_year, hs_code, count(*) AS n_rows, sum(amount)::BIGINT AS amount
    FROM ({AMOUNTS}) GROUP BY ALL
)
SELECT period_year, hs_code, n_rows, amount,
       max(edition_year) FILTER (edition_year < period_year) AS last_listed,
       min(edition_year) FILTER (edition_year > period_year) AS next_listed
FROM traded LEFT JOIN hs_masters USING (hs_code)
GROUP BY ALL HAVING count(*) FILTER (edition_year = period_year) = 0
"""

UNIT_MISMATCHES = """
SELECT period_year, hs_code, unit AS reported_unit, unit2 AS master_unit, count(*) AS n_rows
FROM observations
JOIN (SELECT DISTINCT edition_year AS period_year, hs_code, unit2 FROM hs_masters)
    USING (period_year, hs_code)
WHERE measure_label = period_month || '月_数量2' AND nullif(unit, '') <> nullif(unit2, '')
GROUP BY ALL
"""

SUBTOTAL_RECONCILIATION = f"""
WITH amounts AS (
    SELECT DISTINCT obs_id, hs_code, {number("value")} AS amount,
           ({DATASET_PERIOD_LIST}, time_code, customs, country) AS context
    FROM observations WHERE measure_label = period_month || '月_金額' AND amount IS NOT NULL
),
details AS (SELECT *, hs_code[:4] AS heading FROM amounts WHERE length(hs_code) = 9)
SELECT s.obs_id, s.hs_code AS heading, s.amount AS subtotal, count(d.obs_id) AS n_details,
       coalesce(sum(d.amount), 0)::BIGINT AS detail_sum, subtotal - detail_sum AS difference
FROM amounts s
LEFT JOIN details d ON d.heading = s.hs_code AND d.context IS NOT DISTINCT FROM s.context
WHERE length(s.hs_code) = 4 GROUP BY s.obs_id, s.hs_code, s.amount
"""
