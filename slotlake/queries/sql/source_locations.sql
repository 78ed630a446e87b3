SELECT source, location, (row_number() OVER (PARTITION BY source ORDER BY location))::INTEGER AS position,
    count(*) OVER (PARTITION BY source) AS location_count
FROM (SELECT DISTINCT source, location FROM schedule_snapshots WHERE location <> '')
