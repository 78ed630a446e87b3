-- Follows every class through each capture day of its source.
WITH winners AS (${day_winners}),
timeline AS (
    SELECT class_id, capture_day, w.id IS NOT NULL AS is_seen, w.is_past, w.start_ts
    FROM (SELECT class_id, source, min(capture_day) AS first_day FROM winners GROUP BY ALL)
    JOIN (SELECT DISTINCT source, capture_day FROM winners) USING (source)
    LEFT JOIN winners w USING (class_id, capture_day)
    WHERE capture_day >= first_day
), states AS (
    SELECT *, bool_or(is_past) OVER earlier AS was_past,
        coalesce(
            NOT is_seen AND NOT was_past AND timezone('UTC', (
                last_value(CASE WHEN is_seen THEN [start_ts] END IGNORE NULLS) OVER earlier
            )[1]) > capture_day + 1,
            false
        ) AS is_missed,
        count(*) FILTER (is_seen) OVER earlier AS sightings
    FROM timeline
    WINDOW earlier AS (
        PARTITION BY class_id ORDER BY capture_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), flagged AS (
    SELECT *, coalesce(bool_or(is_missed) OVER (
        PARTITION BY class_id, sightings ORDER BY capture_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS was_cancelled
    FROM states
)
SELECT capture_day AS batch_date,
    count(*) FILTER (is_seen) AS processed,
    count(*) FILTER (sightings = 0) AS inserted,
    count(*) FILTER (is_seen AND NOT was_past) AS updated,
    count(*) FILTER (is_seen AND was_past) AS frozen,
    count(*) FILTER (is_missed AND NOT was_cancelled) AS cancelled,
    count(*) FILTER (is_seen AND was_cancelled) AS restored,
    (sum(inserted) OVER (ORDER BY capture_day))::BIGINT AS total_classes
FROM flagged
GROUP BY capture_day
