"""DuckDB queries for the jobs in :mod:`tariffmill.plans.editions`."""

from tariffmill.plans.shared_sql import (
    AMOUNTS,
    IS_ASCII_CODE,
    LEVEL_LIST,
    blanks_as_null,
)
from tariffmill.schemas import LEVELS

_LISTED = f"""
SELECT edition_year, hs_code, {blanks_as_null(*LEVELS, "unit2")}
FROM hs_masters WHERE {IS_ASCII_CODE}
"""

MASTER_EDITION_DIFF = f"""
WITH codes AS (
    SELECT edition_year, hs_code, list_sort(list(DISTINCT [{LEVEL_LIST}])) AS labels,
           list_sort(list(DISTINCT [unit2])) AS units
    FROM ({_LISTED}) GROUP BY ALL
),
earlier AS (SELECT * REPLACE (edition_year + 1 AS edition_year) FROM codes)
SELECT edition_year, hs_code,
       CASE WHEN e.labels IS NULL THEN 'added' WHEN c.labels IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN c.labels IS DISTINCT FROM e.labels END AS labels_changed,
       CASE WHEN change = 'changed' THEN c.units IS DISTINCT FROM e.units END AS unit_changed
FROM codes c FULL JOIN earlier e USING (edition_year, hs_code)
WHERE edition_year IN (SELECT edition_year FROM codes INTERSECT SELECT edition_year FROM earlier)
  AND (c.labels IS DISTINCT FROM e.labels OR c.units IS DISTINCT FROM e.units)
"""

CODE_HISTORY = f"""
WITH yearly AS (
    SELECT hs_code, edition_year, concat_ws(' > ', {LEVEL_LIST}) AS description, unit2
    FROM ({_LISTED})
    QUALIFY row_number() OVER (
        PARTITION BY hs_code, edition_year ORDER BY description, unit2 NULLS LAST
    ) = 1
),
marked AS (
    SELECT *, lag((edition_year + 1, description, unit2))
              OVER (PARTITION BY hs_code ORDER BY edition_year)
              IS DISTINCT FROM (edition_year, description, unit2) AS starts
    FROM yearly
),
runs AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY hs_code ORDER BY edition_year) AS run
    FROM marked
)
SELECT hs_code, min(edition_year) AS valid_from, max(edition_year) AS valid_to, description, unit2,
       max(edition_year) = (SELECT max(edition_year) FROM hs_masters) AS is_current
FROM runs GROUP BY hs_code, run, description, unit2
"""

CODE_SUCCESSORS = f"""
WITH labelled AS (
    SELECT edition_year, hs_code, ltrim(coalesce({", ".join(LEVELS[::-1])}, ''), '－') AS wording
    FROM ({_LISTED})
),
codes AS (
    SELECT edition_year, hs_code,
           list_distinct(flatten(list([wording[i:i + 1] FOR i IN range(1, length(wording))])))
               AS grams
    FROM labelled GROUP BY ALL
),
earlier AS (SELECT * REPLACE (edition_year + 1 AS edition_year) FROM codes),
retired AS (SELECT * FROM earlier ANTI JOIN codes USING (edition_year, hs_code)),
added AS (SELECT * FROM codes ANTI JOIN earlier USING (edition_year, hs_code)),
scored AS (
    SELECT r.edition_year, r.hs_code AS old_code, a.hs_code AS new_code,
           len(list_intersect(r.grams, a.grams)) / len(list_distinct(r.grams || a.grams))
               AS similarity
    FROM retired r JOIN added a ON a.edition_year = r.edition_year AND a.hs_code[:4] = r.hs_code[:4]
    WHERE list_has_any(r.grams, a.grams)
)
SELECT *, row_number() OVER (
    PARTITION BY edition_year, old_code ORDER BY similarity DESC, new_code
)::INTEGER AS rank
FROM scored
"""

CODE_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([old_code, new_code]) AS one, unnest([new_code, old_code]) AS other
    FROM ({CODE_SUCCESSORS}) WHERE similarity >= 0.3
),
reach AS (
    SELECT DISTINCT hs_code, hs_code AS reached FROM ({_LISTED})
    UNION
    SELECT hs_code, other FROM reach JOIN links ON one = reached
)
SELECT hs_code, min(reached) AS family, count(*) AS family_size FROM reach GROUP BY hs_code
"""

FAMILY_SERIES = f"""
SELECT coalesce(f.family, hs_code) AS family, country, period_year,
       sum(amount)::BIGINT AS amount, count(DISTINCT hs_code) AS n_codes
FROM ({AMOUNTS}) LEFT JOIN ({CODE_FAMILIES}) f USING (hs_code) GROUP BY ALL
"""

_YEARLY = f"""
SELECT period_year, hs_code, sum(amount)::BIGINT AS amount FROM ({AMOUNTS}) GROUP BY ALL
"""

CONCORDANCE_WEIGHTS = f"""
WITH yearly AS ({_YEARLY}),
links AS (
    SELECT s.*, coalesce(o.amount, 0) AS old_amount, coalesce(n.amount, 0) AS new_amount
    FROM ({CODE_SUCCESSORS}) s
    LEFT JOIN yearly o ON o.hs_code = old_code AND o.period_year = edition_year - 1
    LEFT JOIN yearly n ON n.hs_code = new_code AND n.period_year = edition_year
    WHERE rank = 1 OR similarity >= 0.3
),
parts AS (
    SELECT *, new_amount * CASE WHEN sum(old_amount) OVER merged > 0
                                THEN old_amount / sum(old_amount) OVER merged
                                ELSE similarity / sum(similarity) OVER merged END AS part
    FROM links WINDOW merged AS (PARTITION BY edition_year, new_code)
)
SELECT edition_year, old_code, new_code, similarity,
       CASE WHEN sum(part) OVER split > 0 THEN part / sum(part) OVER split
            ELSE similarity / sum(similarity) OVER split END AS weight,
       CASE WHEN sum(part) OVER split > 0 THEN 'trade' ELSE 'labels' END AS basis,
       old_amount, weight * old_amount AS carried_amount
FROM parts WINDOW split AS (PARTITION BY edition_year, old_code)
"""

RESTATED_EXPORTS = f"""
WITH sums AS ({_YEARLY}),
moved AS MATERIALIZED ({CONCORDANCE_WEIGHTS}),
parts AS (
    SELECT *, 0::DOUBLE AS earlier FROM sums
    UNION ALL SELECT edition_year, new_code, 0, carried_amount FROM moved
    SEMI JOIN sums ON period_year + 1 = edition_year AND hs_code = old_code
    UNION ALL SELECT period_year + 1, hs_code, 0, amount FROM sums
    ANTI JOIN moved ON period_year + 1 = edition_year AND hs_code = old_code
)
SELECT period_year, hs_code, sum(amount)::BIGINT AS amount, sum(earlier) AS previous,
       sum(amount) / nullif(sum(earlier), 0) AS growth_factor
FROM parts
WHERE period_year IN (SELECT period_year FROM sums INTERSECT SELECT period_year + 1 FROM sums)
GROUP BY ALL
"""
