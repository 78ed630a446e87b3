-- The bronze rows that importing the saved captures gives.
WITH items AS (${class_items}), resolved AS (${resolved})
SELECT file_path, pos, source, item_uid, ${payload}, scraped_at, raw FROM (${normalized})
