WITH bronze AS (FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id))
FROM (${newest_classes})
