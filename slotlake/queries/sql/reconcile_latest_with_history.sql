WITH latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, start_ts, end_ts ORDER BY source_snapshot_id NULLS LAST, class_id
    ) AS place
    FROM silver_classes WHERE start_ts IS NOT NULL
), history AS (
    SELECT *, row_number() OVER (PARTITION BY source, start_ts, end_ts ORDER BY id) AS place
    FROM schedule_snapshots WHERE start_ts IS NOT NULL
), slots AS (
    SELECT coalesce(l.source, h.source) AS source, coalesce(l.start_ts, h.start_ts) AS start_ts,
        coalesce(l.end_ts, h.end_ts) AS end_ts,
        count(l.place) AS latest_count, count(h.place) AS history_count,
        list_filter([
            max('capacity') FILTER (l.capacity IS DISTINCT FROM h.capacity),
            max('class_name') FILTER (l.class_name IS DISTINCT FROM h.class_name),
            max('instructor') FILTER (l.instructor IS DISTINCT FROM h.instructor),
            max('location') FILTER (l.location IS DISTINCT FROM h.location),
            max('spots_available') FILTER (l.spots_available IS DISTINCT FROM h.spots_available),
            max('status') FILTER (l.status IS DISTINCT FROM h.status),
            max('url') FILTER (l.url IS DISTINCT FROM h.url)
        ], lambda name: name IS NOT NULL) AS differing
    FROM latest l FULL JOIN history h
        ON l.source = h.source AND l.start_ts = h.start_ts AND l.end_ts IS NOT DISTINCT FROM h.end_ts
        AND l.place = h.place
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (differing),
    CASE WHEN latest_count <> history_count THEN 'count_mismatch' WHEN len(differing) = 0 THEN 'match'
        ELSE 'differs' END AS verdict,
    if(latest_count = history_count, differing, []) AS differing_columns
FROM slots
