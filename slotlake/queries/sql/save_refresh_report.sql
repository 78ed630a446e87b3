WITH enlarged AS (
    FROM schedule_snapshots
    WHERE run_id IN (SELECT run_id FROM scrape_runs UNION SELECT run_id FROM raw_items)
    UNION ALL
    SELECT * REPLACE (
        (SELECT coalesce(max(id), 0) FROM schedule_snapshots) + row_number() OVER (ORDER BY id) AS id
    )
    FROM (${save_snapshots}) ANTI JOIN scrape_runs USING (run_id)
), bronze AS (FROM enlarged WHERE scraped_at > ${mark})
SELECT source, count(*) AS total_classes,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'frozen') AS frozen,
    count(*) FILTER (action = 'cancelled') AS cancelled,
    count(*) FILTER (start_ts > ${as_of} AND NOT is_cancelled) AS upcoming_classes
FROM (${refreshed})
GROUP BY source
