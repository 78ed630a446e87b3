SELECT id, source, item_uid,
    (row_number() OVER (PARTITION BY source, item_uid ORDER BY scraped_at DESC, id))::INTEGER AS recency,
    class_name, start_ts, spots_available, scraped_at
FROM schedule_snapshots
WHERE item_uid IS NOT NULL
