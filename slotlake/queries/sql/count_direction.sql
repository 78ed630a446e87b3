WITH bronze AS (FROM schedule_snapshots),
classes AS (
    SELECT source, first(spots_available ORDER BY scraped_at, id) AS first_count,
        first(spots_available ORDER BY scraped_at DESC, id) AS last_count
    FROM (${repaired})
    WHERE capacity > 0 AND spots_available IS NOT NULL AND scraped_at < start_ts
    GROUP BY source, start_ts, class_name, location
)
SELECT source, count(*) FILTER (last_count > first_count) AS rising,
    count(*) FILTER (last_count < first_count) AS falling,
    CASE WHEN rising >= 5 AND rising >= 2 * falling THEN 'booked'
        WHEN falling >= 5 AND falling >= 2 * rising THEN 'free' ELSE 'unknown' END AS count_means
FROM classes
GROUP BY source
