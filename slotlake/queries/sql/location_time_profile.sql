SELECT location, dayofweek(timezone('UTC', start_ts))::INTEGER AS day_of_week,
    hour(timezone('UTC', start_ts))::INTEGER AS hour_of_day, count(*) AS class_count,
    avg(100 * spots_available::DOUBLE / nullif(capacity, 0)) AS avg_availability_pct
FROM silver_classes
WHERE start_ts > ${as_of} AND NOT is_cancelled
GROUP BY 1, 2, 3
