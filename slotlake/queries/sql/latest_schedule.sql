SELECT s.*
FROM schedule_snapshots s JOIN scrape_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY s.source, item_uid, start_ts ORDER BY started_at DESC, id) = 1
