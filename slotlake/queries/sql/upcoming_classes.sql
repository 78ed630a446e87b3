SELECT (row_number() OVER (ORDER BY start_ts, class_id))::INTEGER AS position,
    class_id, source, class_name, instructor, location, start_ts, spots_available, capacity, status,
    CASE WHEN capacity <> 0 AND spots_available IS NOT NULL THEN spots_available || '/' || capacity
        ELSE 'Unknown' END AS availability
FROM silver_classes
WHERE NOT is_cancelled AND start_ts > ${as_of} AND start_ts <= ${as_of} + INTERVAL 24 HOUR
QUALIFY position <= 20
