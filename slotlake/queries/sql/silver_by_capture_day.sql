WITH chosen AS (
    FROM (${day_winners})
    QUALIFY row_number() OVER (
        PARTITION BY class_id ORDER BY CASE WHEN is_past THEN capture_day END NULLS LAST, capture_day DESC
    ) = 1
), capture_days AS (
    SELECT DISTINCT source, timezone('UTC', scraped_at)::DATE AS capture_day FROM schedule_snapshots
)
SELECT class_id, source, ${payload}, scraped_at AS last_scraped_at, id AS source_snapshot_id,
    NOT is_past AND EXISTS (
        FROM capture_days d
        WHERE d.source = c.source AND d.capture_day > c.capture_day
            AND d.capture_day + 1 < timezone('UTC', c.start_ts)
    ) AS is_cancelled,
    is_past
FROM chosen c
