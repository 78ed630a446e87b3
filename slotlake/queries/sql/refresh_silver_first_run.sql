WITH bronze AS (
    FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id)
    WHERE scraped_at > ${as_of} - INTERVAL 24 HOUR
)
FROM (${newest_classes})
