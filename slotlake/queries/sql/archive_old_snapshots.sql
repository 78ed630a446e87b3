WITH old AS (SELECT run_id FROM scrape_runs WHERE started_at < TIMESTAMPTZ '2025-06-16 00:00:00+00'),
stored AS (
    SELECT source, true AS is_run, run_id IN (FROM old) AS is_old FROM scrape_runs
    UNION ALL
    SELECT source, false, run_id IN (FROM old) FROM schedule_snapshots
)
SELECT source,
    count(*) FILTER (is_run AND NOT is_old) AS kept_runs,
    count(*) FILTER (is_run AND is_old) AS archived_runs,
    count(*) FILTER (NOT is_run AND NOT is_old) AS kept_snapshots,
    count(*) FILTER (NOT is_run AND is_old) AS archived_snapshots
FROM stored
GROUP BY source
