-- silver_classes after merging the batch `bronze`, with each row's action.
WITH incoming AS (${newest_classes}),
actions AS (
    SELECT class_id, s.source AS stored_source, s.first_seen_at AS stored_first_seen,
        CASE
            WHEN s.source IS NULL THEN 'inserted'
            WHEN i.source IS NOT NULL AND s.is_past THEN 'frozen'
            WHEN i.last_scraped_at > s.last_scraped_at THEN 'updated'
            WHEN i.source IS NULL AND s.source IN (SELECT source FROM bronze)
                AND s.start_ts > ${as_of} AND NOT s.is_cancelled THEN 'cancelled'
            ELSE 'unchanged'
        END AS action
    FROM silver_classes s FULL JOIN incoming i USING (class_id)
)
SELECT incoming.* REPLACE (
    coalesce(stored_source, source) AS source,
    coalesce(stored_first_seen, first_seen_at) AS first_seen_at
), action
FROM incoming JOIN actions USING (class_id)
WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT silver_classes.* REPLACE (
    if(action = 'cancelled', ${as_of}, last_updated_at) AS last_updated_at,
    if(action = 'cancelled', true, is_cancelled) AS is_cancelled
), action
FROM silver_classes JOIN actions USING (class_id)
WHERE action NOT IN ('inserted', 'updated')
