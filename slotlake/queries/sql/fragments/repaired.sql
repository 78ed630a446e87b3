-- The rows of `bronze` with their class_id, after both repairs.
WITH texts AS (
    SELECT *,
        CASE WHEN regexp_full_match(item ->> 'date', '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(item ->> 'date', '%d/%m/%Y')::DATE END AS day_first,
        try_strptime(
            year(timezone('UTC', scraped_at)) || '-' || list_position(
                CASE family WHEN 'list' THEN ${english_months} ELSE ${dutch_months} END,
                lower(regexp_extract(item ->> 'date', ${day_and_word}, 2))
            ) || '-' || regexp_extract(item ->> 'date', ${day_and_word}, 1),
            '%Y-%m-%d'
        )::DATE AS worded,
        list_transform(
            string_split(item ->> 'time', ' - '),
            lambda part: try_strptime(regexp_extract(part, ${clock}, 1), '%H:%M')::TIME
        ) AS clocks,
        CASE WHEN regexp_full_match(item ->> '$.details[1]', '(?i)\d\d?:\d\d?( [AP]M)?')
            THEN try_strptime(item ->> '$.details[1]', ['%I:%M %p', '%H:%M'])::TIME END AS grid_clock,
        CASE WHEN coalesce(capacity, 0) = 0 THEN list_transform(
            CASE family
                WHEN 'list' THEN string_split(item ->> 'availability', ' / ')
                WHEN 'modal' THEN string_split(item ->> 'capacity', ' / ')
                WHEN 'grid' THEN string_split(item ->> '$.details[5]', '/')
            END,
            lambda part: TRY_CAST(regexp_extract(part, ${integer}, 1) AS INTEGER)
        ) END AS counts
    FROM (${identified})
), found AS (
    SELECT *,
        CASE
            WHEN start_ts IS NOT NULL THEN NULL
            WHEN family = 'grid'
                THEN [day_first + grid_clock, day_first + grid_clock + INTERVAL 50 MINUTE]
            WHEN len(clocks) <> 2 THEN NULL
            WHEN family = 'modal' THEN [worded + clocks[1], worded + clocks[2]]
            WHEN family = 'list'
                THEN [coalesce(day_first, worded) + clocks[1], coalesce(day_first, worded) + clocks[2]]
        END AS times,
        coalesce(list_count(times) = 2, false) AS times_repaired,
        len(counts) = 2 AND counts[2] IS NOT NULL AS has_capacity,
        if(has_capacity, counts[2], capacity) AS new_capacity,
        if(has_capacity, coalesce(counts[1], spots_available), spots_available) AS new_count
    FROM texts
)
SELECT * REPLACE (
        if(times_repaired, timezone('UTC', times[1]), start_ts) AS start_ts,
        if(times_repaired, timezone('UTC', times[2]), end_ts) AS end_ts,
        new_capacity AS capacity,
        new_count AS spots_available
    ),
    new_capacity IS DISTINCT FROM found.capacity
        OR new_count IS DISTINCT FROM found.spots_available AS counts_repaired
FROM found
