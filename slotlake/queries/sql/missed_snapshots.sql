WITH bronze AS (
    FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id) WHERE scraped_at <= ${mark}
)
SELECT class_id, n.source,
    CASE WHEN s.source IS NULL THEN 'missing' WHEN s.is_past THEN 'frozen' ELSE 'stale' END AS gap,
    n.source_snapshot_id AS snapshot_id, n.last_scraped_at AS scraped_at
FROM (${newest_classes}) n LEFT JOIN silver_classes s USING (class_id)
WHERE s.source IS NULL OR s.last_scraped_at < n.last_scraped_at
