WITH items AS (SELECT DISTINCT * FROM raw_items),
resolved AS (
    SELECT * FROM (${resolved}) WHERE source NOT LIKE 'club-%'
    UNION ALL
    SELECT * REPLACE (
        nullif(item ->> 'ref', '') AS item_uid,
        coalesce(nullif(item ->> 'lesson', ''), 'Club Class') AS class_name,
        nullif(item ->> 'coach', '') AS instructor,
        nullif(item ->> 'room', '') AS location,
        item ->> 'day' AS date_text,
        item ->> 'slot' AS time_text,
        item ->> 'places' AS occupancy_text
    ) FROM (${resolved}) WHERE source LIKE 'club-%'
), bronze AS (${normalized})
SELECT id, source,
    CASE WHEN source LIKE 'club-%' THEN source || ':' || left(sha256(array_to_string(list_transform(
        [item ->> 'day', item ->> 'slot', item ->> 'lesson', item ->> 'room'],
        lambda v: trim(lower(coalesce(nullif(nullif(v, ''), '[]'), 'unknown')), ${blanks})
    ), '|')), 32) ELSE class_id END AS class_id,
    item_uid, class_name, instructor, location, start_ts, end_ts, capacity, spots_available
FROM (${identified})
