SELECT source, count(*) AS total_classes,
    avg(100 * spots_available::DOUBLE / capacity) AS avg_availability_pct,
    count(*) FILTER (spots_available = 0) AS fully_booked,
    count(*) FILTER (5 * spots_available::BIGINT > 4 * capacity::BIGINT) AS high_availability
FROM silver_classes
WHERE start_ts > ${as_of} AND NOT is_cancelled AND capacity > 0
GROUP BY source
