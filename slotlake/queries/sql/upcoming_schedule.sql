SELECT id, source, class_name, location, start_ts, spots_available
FROM (${latest_schedule})
WHERE start_ts > ${as_of}
ORDER BY start_ts
