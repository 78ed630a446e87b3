WITH bronze AS (
    SELECT * EXCLUDE (class_id), class_id AS kept_id, raw_data AS raw FROM silver_classes
), keyed AS (
    SELECT * REPLACE (if(raw IS NULL OR source_snapshot_id IS NULL, kept_id, class_id) AS class_id)
    FROM (${identified})
)
SELECT class_id, source, ${payload}, min(first_seen_at) OVER copies AS first_seen_at, last_updated_at,
    last_scraped_at, is_cancelled, is_past, source_run_id, source_snapshot_id, raw_data, kept_id,
    count(*) OVER copies AS merged_rows
FROM keyed
WINDOW copies AS (PARTITION BY class_id)
QUALIFY row_number() OVER (copies ORDER BY last_scraped_at DESC, kept_id) = 1
