WITH required AS (
    SELECT run_id, source, pos, ${item} AS item, unnest(CASE ${family}
        WHEN 'card' THEN ['name', 'date', 'hour', 'address', 'instructor', 'availability']
        WHEN 'grid' THEN ['status', 'details']
    END) AS field
    FROM (SELECT DISTINCT * FROM raw_items)
)
SELECT run_id, source, field, count(*) AS missing_count, list(pos ORDER BY pos)[:5] AS first_positions
FROM required
WHERE (item ->> field) IS NULL OR (source LIKE 'card-%' AND (item ->> field) = '')
GROUP BY run_id, source, field
