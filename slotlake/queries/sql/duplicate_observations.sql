SELECT id, source, item ->> 'name' AS title, date_text, slot, instructor, scraped_at,
    count(*) OVER (PARTITION BY source, title, date_text, slot) AS group_size
FROM (${observations})
WHERE family = 'card'
QUALIFY group_size > 1
