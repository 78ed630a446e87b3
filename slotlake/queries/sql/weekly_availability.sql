SELECT date_trunc('week', timezone('UTC', start_ts))::DATE AS week_start, source,
    avg(100 * spots_available::DOUBLE / capacity) AS avg_availability_pct
FROM silver_classes
WHERE capacity > 0 AND start_ts > ${as_of} - to_hours(56 * 24)
GROUP BY 1, 2
