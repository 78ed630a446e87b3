-- The repaired winner of each class in each seven-day chunk.
WITH bronze AS (
    SELECT *, (SELECT min(scraped_at) FROM schedule_snapshots) AS origin
    FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id)
)
SELECT *, ((epoch_us(scraped_at) - epoch_us(origin)) // 604800000000)::INTEGER AS chunk_no
FROM (${repaired})
QUALIFY row_number() OVER (PARTITION BY class_id, chunk_no ORDER BY scraped_at DESC, id) = 1
