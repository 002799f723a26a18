"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# Base32-encode the digest: every 10 hex digits map to 8 Base32 characters.
ARCHIVE_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31)
        ] FOR digit IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    'ok' AS status
FROM ranked
"""

DOCUMENTS_WITHOUT_REPEATS = r"""
WITH texts AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) - 1 AS place, unnest(parts) AS line FROM texts),
passages AS (
    SELECT *, line || chr(10) || lead(line) OVER along || chr(10) || lead(line, 2) OVER along AS passage
    FROM lines
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT *, coalesce(regexp_matches(passage, '[^\x20\x09-\x0D]'), false)
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM passages
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed FROM repeats
),
runs AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM marked
    WHERE removed
),
spans AS (SELECT doc_id, {start: min(place)::INT, stop: (max(place) + 1)::INT} AS span FROM runs GROUP BY doc_id, run),
cuts AS (SELECT doc_id, list(span ORDER BY span) AS spans, sum(span.stop - span.start) AS n FROM spans GROUP BY doc_id),
remains AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, text, coalesce(cuts.spans, []) AS removed_spans, coalesce(n, 0)::BIGINT AS n_removed_lines
FROM texts LEFT JOIN remains USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""
