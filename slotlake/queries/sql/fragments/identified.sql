-- The rows of `bronze` with class_key and class_id.
WITH parsed AS (
    SELECT *, ${family} AS family, ${item} AS item FROM bronze
), keyed AS (
    SELECT *, array_to_string(list_transform(
        CASE family
            WHEN 'list' THEN ['date', 'time', 'class_name', 'location']
            WHEN 'modal' THEN ['date', 'time', 'instructor', 'description']
            WHEN 'card' THEN ['name', 'date', 'hour', 'address', 'instructor']
            WHEN 'grid' THEN ['week_day', 'details']
            ELSE ['class_name', 'start_ts', 'location']
        END,
        lambda name: trim(lower(coalesce(
            nullif(nullif(item ->> name, ''), '[]'),
            nullif(CASE name
                WHEN 'class_name' THEN class_name
                WHEN 'instructor' THEN instructor
                WHEN 'location' THEN location
                WHEN 'start_ts' THEN strftime(timezone('UTC', start_ts), '%Y-%m-%d %H:%M:%S+00:00')
            END, ''),
            'unknown'
        )), ${blanks})
    ), '|') AS class_key
    FROM parsed
)
SELECT *, source || ':' || left(sha256(class_key), 32) AS class_id FROM keyed
