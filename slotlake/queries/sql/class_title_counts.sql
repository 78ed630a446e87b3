SELECT source, title, count(*) AS classes,
    (row_number() OVER (PARTITION BY source ORDER BY classes DESC, title))::INTEGER AS position
FROM (${latest_snapshot_per_class})
WHERE title IS NOT NULL
GROUP BY source, title
