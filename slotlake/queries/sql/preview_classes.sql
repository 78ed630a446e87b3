SELECT (row_number() OVER (ORDER BY start_ts DESC, class_id))::INTEGER AS position,
    class_id, source, class_name, instructor, location, start_ts, capacity, spots_available, status
FROM (${dashboard_classes})
QUALIFY position <= 100
