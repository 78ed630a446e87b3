SELECT source, class_name, instructor, location, start_ts, end_ts, count(*) AS dup_count
FROM silver_classes
GROUP BY ALL
HAVING dup_count > 1
ORDER BY dup_count DESC
