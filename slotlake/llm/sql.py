"""The results of some corpus queries, stated a second time in DuckDB's SQL.

The statements compare everything with everything, so they suit only small tables, with unique ids.
They share no code with the operators, and the tests compare the two.
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to,
       NULL::VARCHAR AS error
FROM payloads
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(number) OVER next AS numbers, list(line) OVER next AS contents
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line, true AS is_run
    FROM (SELECT *, generate_subscripts(numbers, 1) AS size FROM ahead)
    WHERE size = 3 OR length(array_to_string(contents[1:size], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY contents[1:size] ORDER BY doc_id, first_line) > 1
    UNION ALL
    SELECT doc_id, numbers[1], numbers[1], false
    FROM ahead
    WHERE regexp_matches(contents[1], '[\pL\pN]')
    QUALIFY count(*) OVER (PARTITION BY contents[1])
            >= (SELECT greatest(count(*) / 1000, 10) FROM documents)
        AND row_number() OVER (PARTITION BY contents[1] ORDER BY doc_id, numbers[1]) > 1
), deleted AS (
    SELECT doc_id, number, true AS is_deleted, bool_or(is_run) AS in_run
    FROM (SELECT *, unnest(range(first_line, last_line + 1)) AS number FROM later_runs)
    GROUP BY ALL
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_deleted IS NULL), '')
       END AS text,
       count(is_deleted) AS n_deleted_lines,
       coalesce(list(number::INTEGER ORDER BY number) FILTER (is_deleted), []) AS deleted_lines,
       coalesce(list(number::INTEGER ORDER BY number) FILTER (NOT in_run), []) AS boilerplate_lines
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[n], words[n + 1], words[n + 2])
        FOR n IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS own
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (own.n_shingles + other.n_shingles - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON target = links.doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(target) AS component_id
FROM reached
LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""
