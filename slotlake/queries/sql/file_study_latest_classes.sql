WITH schedule_snapshots AS (
    SELECT file_path, pos, source, scraped_at, element::VARCHAR AS raw FROM (${file_items})
)
SELECT source, class_date, slot,
    item ->> (MAP {'list': 'class_name', 'card': 'name', 'modal': 'description'})[family] AS title,
    item ->> (MAP {'list': 'location', 'card': 'address', 'modal': 'instructor'})[family] AS detail,
    occupancy, scraped_at, file_path, count(*) OVER same_class AS observations
FROM (${observations})
WHERE family IN ('list', 'card', 'modal')
WINDOW same_class AS (PARTITION BY source, class_date, slot, title, detail)
QUALIFY row_number() OVER (same_class ORDER BY scraped_at DESC, file_path, pos) = 1
