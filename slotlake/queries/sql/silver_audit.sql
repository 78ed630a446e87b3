SELECT source, count(*) AS total_classes,
    count(*) - count(class_name) AS missing_class_name,
    count(*) - count(start_ts) AS missing_start_time,
    count(*) - count(*) FILTER (capacity > 0) AS invalid_capacity,
    count(*) FILTER (spots_available < 0) AS negative_availability
FROM silver_classes
GROUP BY source
