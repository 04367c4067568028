"""DuckDB queries for the jobs in :mod:`tariffmill.plans.pages` that do not parse HTML."""

EDITION_PAGES = """
WITH expected AS (
    SELECT crawl_id, printf('%02d', n) AS chapter, edition_year,
           'https://tariff.example/export/' || edition_year
           || CASE WHEN edition_year >= 2022 THEN printf('_%02d_01', edition_month)
                   WHEN edition_year BETWEEN 2017 AND 2021 AND edition_month = 4 THEN '_4'
                   WHEN edition_year IN (2020, 2021) THEN '_1' ELSE '' END
           || '/data/print_'
           || CASE WHEN edition_year <= 2015 THEN 'e' || edition_year || '01' ELSE '' END
           || printf('j_%02d.htm', n) AS url
    FROM crawls JOIN range(1, 98) numbers(n) ON n BETWEEN first_chapter AND last_chapter
    WHERE edition_year >= 2010 AND edition_month BETWEEN 1 AND 12 AND n <> 77
)
SELECT e.*, (
    SELECT page_id FROM tariff_pages p
    WHERE p.crawl_id = e.crawl_id AND p.url = e.url AND content IS NOT NULL
    ORDER BY fetched_at DESC, page_id DESC LIMIT 1
) AS page_id
FROM expected e
"""

CRAWL_COVERAGE = f"""
WITH wanted AS ({EDITION_PAGES}),
needs AS (
    SELECT crawl_id, count(*) AS n_expected,
           list(chapter ORDER BY chapter) FILTER (page_id IS NULL) AS missing
    FROM wanted GROUP BY ALL
),
fetches AS (
    SELECT p.crawl_id, count(*) AS n_fetches, count(*) FILTER (content IS NULL) AS n_failed,
           count(*) FILTER (w.url IS NULL) AS n_stray
    FROM tariff_pages p LEFT JOIN wanted w ON w.crawl_id = p.crawl_id AND w.url = p.url
    GROUP BY ALL
)
SELECT crawl_id, edition_year >= 2010 AND edition_month BETWEEN 1 AND 12 AS is_valid,
       coalesce(n_expected, 0) AS n_expected, coalesce(missing, []) AS missing_chapters,
       coalesce(n_fetches, 0) AS n_fetches, coalesce(n_failed, 0) AS n_failed,
       coalesce(n_stray, 0) AS n_stray
FROM crawls LEFT JOIN needs USING (crawl_id) LEFT JOIN fetches USING (crawl_id)
"""

PAGE_CHANGES = """
WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_time AS is_new
    FROM tariff_pages WHERE content IS NOT NULL
    WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at, page_id)
),
numbered AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS n
    FROM marked
)
SELECT url, n::INTEGER AS version_no, min(page_id) FILTER (is_new) AS first_page_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_fetches,
       min(octet_length(content)) AS n_bytes, n = max(n) OVER (PARTITION BY url) AS is_latest
FROM numbered GROUP BY url, n
"""
