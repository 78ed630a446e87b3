WITH steps AS (
    SELECT *, count(*) OVER (PARTITION BY source, slot) AS slot_size FROM (${series_steps})
), picked AS (
    SELECT 'all' AS focus, * FROM steps
    UNION ALL
    SELECT 'recent', * FROM steps QUALIFY start_day >= max(start_day) OVER (PARTITION BY source) - 3
    UNION ALL
    SELECT 'popular', * FROM steps
    QUALIFY dense_rank() OVER (PARTITION BY source ORDER BY slot_size DESC, slot) <= 4
)
SELECT focus, id, source, start_ts, end_ts, instructor, step, scraped_at, spots_available
FROM picked
WHERE observations >= 2 AND step > -10
QUALIFY dense_rank() OVER (PARTITION BY focus, source ORDER BY start_ts, end_ts, instructor) <= 15
