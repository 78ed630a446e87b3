SELECT source, class_id, ${payload}
FROM silver_classes
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source ORDER BY start_ts DESC, class_id) = 1
