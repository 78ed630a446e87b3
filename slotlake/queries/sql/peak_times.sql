SELECT dayofweek(timezone('UTC', start_ts))::INTEGER AS day_of_week,
    hour(timezone('UTC', start_ts))::INTEGER AS hour_of_day, count(*) AS class_count,
    avg(100 * (capacity::DOUBLE - spots_available) / capacity) AS avg_booking_rate
FROM silver_classes
WHERE capacity > 0 AND start_ts > ${as_of} - to_hours(28 * 24)
GROUP BY 1, 2
