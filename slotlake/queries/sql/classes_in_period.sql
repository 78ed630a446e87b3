SELECT class_id, source, class_name, instructor, location, start_ts, capacity, spots_available,
    is_cancelled, fill AS fill_pct,
    100 * (capacity::DOUBLE - spots_available) / nullif(capacity, 0) AS booking_rate
FROM (${dashboard_classes})
ORDER BY start_ts DESC, class_id
