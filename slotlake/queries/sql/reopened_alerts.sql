WITH readings AS (
    FROM schedule_snapshots
    WHERE capacity > 0 AND spots_available IS NOT NULL AND scraped_at < start_ts
    QUALIFY id = min(id) OVER (PARTITION BY source, start_ts, class_name, location, scraped_at)
)
SELECT id, source, start_ts, class_name, location, lag(scraped_at) OVER same_class AS last_full_at,
    scraped_at AS opened_at, capacity::BIGINT - spots_available AS free_places
FROM readings
WINDOW same_class AS (PARTITION BY source, start_ts, class_name, location ORDER BY scraped_at)
QUALIFY spots_available < capacity AND lag(spots_available >= capacity) OVER same_class
