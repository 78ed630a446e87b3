WITH sized AS (
    SELECT run_id, r.source, started_at, count(id) AS snapshots
    FROM scrape_runs r LEFT JOIN schedule_snapshots USING (run_id)
    GROUP BY ALL
)
SELECT *,
    list_median((list(snapshots) FILTER (snapshots > 0) OVER (
        PARTITION BY source ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))[-10:]) AS usual_size,
    CASE WHEN snapshots = 0 THEN 'empty' WHEN snapshots < usual_size / 2 THEN 'short' ELSE 'ok' END AS verdict
FROM sized
