"""DuckDB statements that the queries of the same name are tested against."""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), common AS (
    SELECT line_key, true AS is_common FROM keyed WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY position) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counted AS (
    SELECT lang, size, phrase, count(*) AS f FROM (
        SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
            lambda start: array_to_string(words[start : start + size - 1], ' '))) AS phrase
        FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
), frequent AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counted WHERE f >= 30
), cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, array_to_string(words[start : start + width - 1], ' ') AS phrase, f
    FROM frequent, range(1, 4) starts(start), range(2, 4) widths(width)
    WHERE width < size AND start + width - 1 <= size
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts c
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE size = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM held h WHERE h.lang = c.lang AND h.phrase = c.phrase AND 100 * f >= 80 * a)
QUALIFY rank <= 2000
"""

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES = f"""
WITH terms AS (
    SELECT doc_id, {_TERMS_SQL} AS term FROM documents
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS all_terms FROM terms
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM terms GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // all_terms)))
    )::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 20
"""
