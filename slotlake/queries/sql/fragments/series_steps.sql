-- Every snapshot of a series with its step, the series' size and its labels.
SELECT *,
    (1 - row_number() OVER (series ORDER BY scraped_at DESC, id))::INTEGER AS step,
    count(*) OVER series AS observations,
    timezone('UTC', start_ts)::DATE AS start_day,
    strftime(timezone('UTC', start_ts), '%H:%M - ') || strftime(timezone('UTC', end_ts), '%H:%M') AS slot
FROM schedule_snapshots
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND instructor IS NOT NULL
WINDOW series AS (PARTITION BY source, start_ts, end_ts, instructor)
