SELECT file_path, pos, source, raw ->> 'week_day' AS week_day, raw ->> 'date' AS date,
    raw ->> 'status' AS status,
    CASE WHEN json_type(raw, '$.details') = 'ARRAY' THEN raw ->> '$.details[*]' END AS details
FROM (${class_items})
WHERE source LIKE 'grid-%'
