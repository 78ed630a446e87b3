WITH bronze AS (${imported_snapshots}),
classes AS (
    SELECT source, 100 * spots_available::DOUBLE / nullif(capacity, 0) AS fill
    FROM (${repaired})
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY scraped_at DESC, file_path, pos) = 1
)
SELECT source, count(*) AS total_classes, coalesce(avg(fill), 0) AS avg_fill_rate,
    coalesce(100 * avg((fill >= 100)::INTEGER), 0) AS fully_booked_pct, ${band} AS band
FROM classes
GROUP BY source
