-- The rows of `items` with the common text columns.
WITH parsed AS (
    SELECT *, ${family} AS family, ${item} AS item FROM items
), listed AS (
    SELECT *, CASE WHEN json_array_length(item, '$.details') >= 6 THEN item -> 'details' END AS details
    FROM parsed
)
SELECT * EXCLUDE (family, details),
    list_filter(item ->> ['id', 'uid', 'external_id', 'slug'], lambda v: v <> '')[1] AS item_uid,
    coalesce(
        list_filter(CASE family
            WHEN 'grid' THEN [details ->> 0]
            WHEN 'card' THEN item ->> ['name', 'class_name', 'title', 'type']
            ELSE item ->> ['class_name', 'title', 'name', 'type']
        END, lambda v: v <> '')[1],
        CASE family WHEN 'modal' THEN 'Group Class' WHEN 'grid' THEN 'ROW Class' END
    ) AS class_name,
    list_filter(
        CASE family WHEN 'grid' THEN [details ->> 3] ELSE item ->> ['instructor', 'teacher'] END,
        lambda v: v <> ''
    )[1] AS instructor,
    coalesce(
        list_filter(CASE family
            WHEN 'grid' THEN [details ->> 4]
            WHEN 'card' THEN item ->> ['address', 'location', 'studio']
            ELSE item ->> ['location', 'studio', 'address']
        END, lambda v: v <> '')[1],
        CASE family WHEN 'modal' THEN 'Unknown Location' WHEN 'grid' THEN 'ROW Studio' END
    ) AS location,
    list_filter(item ->> ['date', 'start_date'], lambda v: v <> '')[1] AS date_text,
    list_filter(
        CASE family WHEN 'grid' THEN [details ->> 1] ELSE item ->> ['time', 'start_time', 'hour'] END,
        lambda v: v <> ''
    )[1] AS time_text,
    list_filter(
        [CASE family WHEN 'grid' THEN details ->> 5 END]
            || (item ->> ['availability', 'available', 'spots_available', 'free_spots']),
        lambda v: v <> ''
    )[1] AS occupancy_text,
    list_filter(item ->> ['status', 'booking_status', 'state'], lambda v: v <> '')[1] AS status,
    list_filter(item ->> ['url', 'link'], lambda v: v <> '')[1] AS url
FROM listed
