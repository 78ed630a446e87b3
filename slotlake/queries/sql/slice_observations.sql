SELECT id, source, class_date, slot, instructor, location, occupancy, scraped_at
FROM (${observations})
WHERE occupancy = '1 / 1' AND class_date < DATE '2025-07-01'
