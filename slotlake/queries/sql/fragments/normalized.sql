-- The rows of `resolved` with their times and counts parsed.
WITH parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
            THEN try_strptime(date_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS class_day,
        list_transform(
            string_split(time_text, ' - '),
            lambda part: try_strptime(regexp_extract(part, ${clock}, 1), '%H:%M')::TIME
        ) AS slot_clocks,
        list_transform(
            string_split(replace(occupancy_text, ' of ', '/'), '/'),
            lambda part: TRY_CAST(regexp_extract(part, ${integer}, 1) AS INTEGER)
        ) AS numbers
    FROM resolved
)
SELECT * EXCLUDE (item, class_day, slot_clocks, numbers),
    timezone('UTC', class_day + slot_clocks[1]) AS start_ts,
    timezone('UTC', class_day + slot_clocks[2]) AS end_ts,
    CASE WHEN len(numbers) = 2 AND list_count(numbers) = 2 THEN numbers[2] END AS capacity,
    CASE WHEN len(numbers) = 2 AND list_count(numbers) = 2 THEN numbers[1] END AS spots_available
FROM parts
