SELECT (row_number() OVER (ORDER BY start_ts, class_id))::INTEGER AS position,
    class_id, source, class_name, instructor, location, start_ts, end_ts, spots_available, capacity,
    status, is_cancelled
FROM silver_classes
WHERE start_ts > ${as_of} - INTERVAL 168 HOUR
    AND (class_name ILIKE '%Ri_e%o%' OR instructor ILIKE '%Ri_e%o%' OR location ILIKE '%Ri_e%o%')
QUALIFY position <= 50
