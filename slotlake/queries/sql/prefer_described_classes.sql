SELECT id, source, class_date, slot, detail AS instructor, title AS description, occupancy,
    count(*) OVER (PARTITION BY source, class_date, slot) AS slot_rows
FROM (${latest_snapshot_per_class})
WHERE source LIKE 'modal-%'
QUALIFY slot_rows = 1 OR title IS NOT NULL
