WITH items AS (SELECT DISTINCT * FROM raw_items), resolved AS (${resolved})
SELECT id, run_id, source, item_uid, ${payload}, scraped_at, raw FROM (${normalized})
