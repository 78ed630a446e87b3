SELECT class_name, location, count(*) AS occurrence_count,
    avg(100 * (capacity::DOUBLE - spots_available) / capacity) AS avg_booking_rate
FROM silver_classes
WHERE capacity > 0 AND start_ts > ${as_of} - to_hours(30 * 24)
GROUP BY class_name, location
ORDER BY avg_booking_rate DESC NULLS FIRST
