-- The repaired winner of each class on each capture day, and whether it was past by midnight.
WITH bronze AS (SELECT *, timezone('UTC', scraped_at)::DATE AS capture_day FROM schedule_snapshots)
SELECT *, coalesce(timezone('UTC', start_ts) < capture_day + 1, false) AS is_past
FROM (${repaired})
QUALIFY row_number() OVER (PARTITION BY class_id, capture_day ORDER BY scraped_at DESC, id) = 1
