SELECT min(scraped_at) AS earliest, max(scraped_at) AS latest, count(*) AS total_records,
    count(*) FILTER (scraped_at > ${as_of} - INTERVAL 24 HOUR) AS last_day_records
FROM schedule_snapshots
