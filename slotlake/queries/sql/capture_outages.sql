WITH deliveries AS (
    SELECT DISTINCT source, scraped_at FROM schedule_snapshots WHERE scraped_at <= ${as_of}
), steps AS (
    SELECT source, scraped_at AS gap_start,
        lead(scraped_at) OVER (PARTITION BY source ORDER BY scraped_at) AS resumed_at
    FROM deliveries
    UNION ALL
    SELECT source, min(started_at), NULL
    FROM scrape_runs ANTI JOIN deliveries USING (source)
    WHERE started_at <= ${as_of}
    GROUP BY source
), gaps AS (
    SELECT source, gap_start, coalesce(resumed_at, ${as_of}) AS gap_end, resumed_at IS NULL AS ongoing
    FROM steps
)
SELECT *, (
    SELECT count(*) FROM silver_classes s
    WHERE s.source = gaps.source AND start_ts > gap_start AND start_ts <= gap_end
        AND is_cancelled IS NOT TRUE
) AS classes_affected
FROM gaps
WHERE gap_end > gap_start + INTERVAL 24 HOUR
