WITH items AS (SELECT DISTINCT * FROM raw_items)
SELECT id, source, item_uid, class_name, instructor, location, date_text, time_text, occupancy_text,
    status, url
FROM (${resolved})
